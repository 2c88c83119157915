"""Quality rules: remove lines repeated across a host's documents, and reject documents that lose too much text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.frames import named, quote_identifier, row_key
from kerbline.llm.statistics import compute_text_statistics
from kerbline.operators.joins import lookup_join
from kerbline.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents."""

    # A line is removed if it appears in more than this many of a host's documents, regardless of host size.
    max_line_documents: int = 10
    # Minimum word count, both before and after line removal.
    min_words: int = 10
    max_removed_percent: int = 50
    max_repeat_percent: int = 20


def evaluate_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """For each input row, return text statistics, quality flags and a `document` struct of the row with cleaned text.

    Lines are normalised to lowercase letters and digits for comparison; a line with neither is never removed. Each
    line counts once per document, and exact duplicate texts count as one document, so that a copied article is not
    treated as boilerplate and deduplication still has a copy to keep.

    `base_failed` means the original text is too short or too repetitive. `depleted` means line removal dropped too
    many words or left too few. A document is `kept` if neither flag is set.

    Null or empty text has no words, fails the base rules and is left unchanged. Null hosts are grouped as one host.
    Rows with a null or duplicate id are each evaluated on their own text. Text is never truncated. Other columns,
    regardless of name, appear only inside `document`. Empty input produces empty output.
    """
    text = named(text_column).cast("string")
    host = named(host_column)
    rows = docs.select(
        row_key(named(id_column), host, text).alias("key"),
        F.xxhash64(host).alias("host"),
        text.alias("text"),
        F.struct("*").alias("document"),
    )
    removals = _find_lines_to_remove(rows, thresholds)

    # Column pruning keeps the text out of this join unless the caller selects `document`.
    with_stats = rows.select(
        "key", "document", compute_text_statistics("text").alias("counts")
    ).join(removals, "key", "left")
    metrics = with_stats.select(
        F.col("key.id").alias("doc_id"),
        *(
            f"counts.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("bigint")
        .alias("n_removed_lines"),
        F.expr(
            "coalesce(aggregate(removed, 0L, (total, line) -> total + line.words), 0L) AS n_removed_words"
        ),
        F.split(F.col("document")[text_column], "\n").alias("lines"),
        "removed",
        "document",
    )
    n_words = F.col("n_words")
    n_removed = F.col("n_removed_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    too_few_remaining = (n_words - n_removed < thresholds.min_words) | (
        100 * n_removed > thresholds.max_removed_percent * n_words
    )
    depleted = (n_removed > 0) & too_few_remaining
    cleaned_text = F.when(
        n_removed > 0, _remove_lines(F.col("lines"), F.col("removed.number"))
    )
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        *("n_removed_lines", "n_removed_words"),
        F.col("document")
        .withField(
            quote_identifier(text_column),
            cleaned_text.otherwise(F.col("document")[text_column]),
        )
        .alias("document"),
    )


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds(), **columns: str
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with their original columns and boilerplate lines removed."""
    return (
        evaluate_documents(docs, thresholds, **columns)
        .filter("kept")
        .select("document.*")
    )


def _find_lines_to_remove(rows: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the line numbers and word counts of each affected row's boilerplate. Shuffles hashes rather than text."""
    exploded = rows.select(
        "key",
        "host",
        F.xxhash64("text").alias("copy"),
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    normalised = F.regexp_replace(F.lower("line"), r"[^\p{L}\p{M}\p{N}]+", "")
    hashed = exploded.filter(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumns(
        {
            "words": F.regexp_count("line", F.lit(WORD_PATTERN)),
            "line": F.xxhash64("host", normalised),
        }
    )
    lines = materialize(hashed, "lines")
    frequent_lines = materialize(
        _find_frequent_lines(lines, thresholds), "frequent-lines"
    )
    matched_lines = lookup_join(
        lines.select("key", "number", "words", "line"),
        frequent_lines,
        ["line"],
        salt_by=["key", "number"],
    )
    return matched_lines.groupBy("key").agg(
        F.collect_set(F.struct("number", "words")).alias("removed")
    )


def _find_frequent_lines(lines: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the hashes of lines whose per-host document frequency exceeds `max_line_documents`.

    The distinct count runs in two stages, the first also keyed by document, so a hot host or line causes no skew.
    """
    doc_frequencies = lines.groupBy("host", "line").agg(
        F.count_distinct("copy").alias("documents")
    )
    return doc_frequencies.filter(
        F.col("documents") > thresholds.max_line_documents
    ).select("line")


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), line_numbers
    )
    return F.array_join(
        F.transform(remaining, lambda line_number: lines[line_number]), "\n"
    )
