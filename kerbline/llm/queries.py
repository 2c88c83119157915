"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.chat_trees import (
    build_prefix_trees,
    digest_conversations,
    decode_turns,
)
from kerbline.llm.embedding_dedup import find_near_duplicate_vectors
from kerbline.llm.html_extraction import extract_main_text, fit_extractor
from kerbline.llm.language_id import fit_language_model, identify_languages
from kerbline.llm.line_frequency import evaluate_documents
from kerbline.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_documents,
    assign_chunks_to_sequences,
    compute_num_shards,
)
from kerbline.llm.rule_ensemble import RuleEnsemble, fit_quality_model, score_documents
from kerbline.llm.sentence_pieces import compile_model, encode_documents
from kerbline.llm.simhash import find_near_duplicate_groups
from kerbline.llm.tokens import ByteLevelEncoder, resolve_tokenizer_path
from kerbline.llm.url_filter import (
    ALLOW,
    BLOCK,
    fit_url_model,
    classify_urls,
    label_urls,
)
from kerbline.sources.tables import TableFolder

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Folds held out from training, as (remainder, modulus) of the CRC-32 of the document id cast to a string.
QUALITY_FOLD = (0, 5)
LANGUAGE_FOLD = (2, 4)

# URL allow/block rules for the crawl, keyed by host and path prefix.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def in_fold(remainder: int, modulus: int) -> Column:
    """Return a predicate that is true when a row's `doc_id` belongs to the given held-out fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def load_byte_level_encoder(tokenizer_dir: str | None = None) -> ByteLevelEncoder:
    """Load the tokenizer used for sequence packing and chat formatting."""
    return ByteLevelEncoder(
        resolve_tokenizer_path(BYTE_LEVEL_VOCABULARY, tokenizer_dir)
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Train the quality classifier, excluding labels in the held-out fold."""
    return fit_quality_model(docs, labels.filter(~in_fold(*QUALITY_FOLD)))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its removed boilerplate, and whether it passes the quality rules."""
    return evaluate_documents(TableFolder(spark, data_dir).read("documents")).drop(
        "document"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out."""
    tables = TableFolder(spark, data_dir)
    docs = tables.read("documents")
    scored = score_documents(docs, train_quality_model(docs, tables.read("labels")))
    return scored.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum in place of its token ids."""
    docs = TableFolder(spark, data_dir).read("documents")
    chunks = chunk_documents(docs, load_byte_level_encoder(tokenizer_dir))
    digests = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_chunks_to_sequences(digests, compute_num_shards(docs))


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into padded sequences of token ids, each with its chunk metadata."""
    docs = TableFolder(spark, data_dir).read("documents")
    return assemble_sequences(
        pack_documents(docs, load_byte_level_encoder(tokenizer_dir))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(TableFolder(spark, data_dir).read("documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(TableFolder(spark, data_dir).read("embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out fold."""
    docs = TableFolder(spark, data_dir).read("documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~in_fold(*LANGUAGE_FOLD)))
    )
    return predictions.select(
        "doc_id",
        in_fold(*LANGUAGE_FOLD).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Training labels come from the URL rules and a word list."""
    pages = TableFolder(spark, data_dir).read("pages")
    return classify_urls(pages, URL_RULES, fit_url_model(label_urls(pages, URL_RULES)))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, and whether they decode back to the original text."""
    transducer = compile_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_documents(TableFolder(spark, data_dir).read("documents"), transducer)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = TableFolder(spark, data_dir).read("pages")
    return extract_main_text(pages, fit_extractor(pages))


def chat_tree_nodes(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Convert all conversations to prefix tree nodes with token ids, positions, loss mask and attention intervals."""
    conversations = TableFolder(spark, data_dir).read("conversations")
    return build_prefix_trees(
        conversations, load_byte_level_encoder(tokenizer_dir)
    ).nodes


def compute_chat_digests(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode conversations as prefix trees, decode them from the tokens, and compute a digest of each."""
    encoder = load_byte_level_encoder(tokenizer_dir)
    return digest_conversations(
        decode_turns(build_prefix_trees(conversations, encoder), encoder)
    )
