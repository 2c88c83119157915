"""Encode and decode DataFrames with a SentencePiece model that is compiled once and broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.frames import named
from kerbline.llm.piece_model import PieceModel
from kerbline.llm.piece_transducer import PieceTransducer
from kerbline.llm.tokens import TokenColumns


def compile_model(path: str) -> PieceTransducer:
    """Compile a model file into a transducer. The file only needs to be accessible from the driver."""
    return PieceTransducer(PieceModel.read(path))


def encode_documents(
    docs: DataFrame,
    transducer: PieceTransducer,
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Encode each row without a shuffle, returning `doc_id`, `ids`, `n_tokens`, and whether the ids decode to the text.

    Texts are not truncated. Null or empty text has no ids and counts as a successful `round_trip`. Null and duplicate
    document ids pass through, other columns are ignored, and empty input returns no rows.
    """
    tokens = TokenColumns(docs.sparkSession, transducer).encode_and_check(
        named(text_column)
    )
    encoded = docs.select(named(id_column).alias("doc_id"), tokens.alias("tokens"))
    n_tokens = F.array_size("tokens.ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "tokens.ids", n_tokens, "tokens.round_trip")


def decode_documents(
    encoded: DataFrame,
    transducer: PieceTransducer,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's token ids, returning `doc_id` and `text`.

    Null arrays decode to an empty string. Control, null and out-of-vocabulary ids are skipped, and byte pieces
    that form invalid UTF-8 become U+FFFD.
    """
    text = TokenColumns(encoded.sparkSession, transducer).decode(named(ids_column))
    return encoded.select(named(id_column).alias("doc_id"), text.alias("text"))
