"""Builders for small text tables. All generated data is synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.blocks import TextBlock

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key document counts score predicted kept host line lines node leader piece draw shard length start offset "
    "sequence_id fingerprint component_id guess features fold tokens vector digest conv depth window _salt _place a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\x0b\x0c\r ",
    "word",
    "two Words",
    "a\u00a0b\u2003c d",
    "ÉÉ 😀 中文\x00x\x1c",
    "\n\nx\n\nx\n",
]


def generate_text(
    random: Random, num_words: int, syllables: str = "ta ki mo ren sul va pe dor ni lu"
) -> str:
    """Generate sentences of random pseudo-words."""
    words = [
        "".join(random.choices(syllables.split(), k=random.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (random.random() < 0.1) for word in words).capitalize()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text_block(texts: list[str]) -> TextBlock:
    return TextBlock.of(pa.array(texts, pa.string()))


def documents(spark, texts: list[str | None], source: str | None = "site") -> DataFrame:
    return spark.createDataFrame(
        [(doc_id, text, source) for doc_id, text in enumerate(texts)], DOCUMENT_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
