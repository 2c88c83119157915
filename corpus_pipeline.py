"""Pipeline that classifies, cleans, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. Every stage except the
last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.line_frequency import apply_quality_rules
from kerbline.llm.packing import pack_documents
from kerbline.llm.queries import load_byte_level_encoder, train_quality_model
from kerbline.llm.rule_ensemble import filter_by_quality_score
from kerbline.llm.simhash import drop_near_duplicates
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import TableFolder


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset of `docs` and drop the documents it rejects.

    Documents with null or blank text are always dropped. If no document has a label, all others are kept.
    """
    return filter_by_quality_score(
        docs, train_quality_model(docs, TableFolder(spark, sf_dir).read("labels"))
    )


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, and drop documents that are null, short, repetitive or lose too much text.

    Null sources are treated as one source. If present, `n_chars` is recomputed from the cleaned text.
    """
    cleaned_docs = apply_quality_rules(docs)
    if "n_chars" not in cleaned_docs.columns:
        return cleaned_docs
    return cleaned_docs.withColumn(
        "n_chars", F.length("text").cast(cleaned_docs.schema["n_chars"].dataType)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id (nulls last) in each group."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence.

    Null or empty text produces one chunk containing only the end token id. Other input columns are dropped.
    """
    chunks = pack_documents(docs, load_byte_level_encoder())
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", classify),
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage to read.

    An empty table passes through every stage and produces an empty result.
    """
    docs = TableFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
