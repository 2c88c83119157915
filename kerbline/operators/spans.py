"""Group closely spaced samples into spans with a `start` and an `end` (gaps and islands).

Each series is first aggregated in parallel within time blocks, and only the resulting partial spans are merged
per key. `agg_exprs` are applied at every level, so each must alias its result to its input column, as in
`sum(n) AS n` or `min_by(speed, start) AS speed`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions.timestamps import seconds_interval, time_bucket

BLOCK_SECONDS = 1800


def find_activity_spans(
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_seconds: int,
    agg_exprs: Sequence[str] = (),
) -> DataFrame:
    """Return the maximal spans in which consecutive samples are at most `max_gap_seconds` apart."""
    point_spans = samples.withColumns(
        {"start": F.col(time_col), "end": F.col(time_col)}
    )
    # Samples in a bucket of `max_gap_seconds` always belong to one span, so they can be pre-aggregated without a sort.
    buckets = _aggregate_spans(
        point_spans.withColumn("_slot", time_bucket(F.col(time_col), max_gap_seconds)),
        [*keys, "_slot"],
        agg_exprs,
    )
    blocks = buckets.withColumn("_block", time_bucket(F.col("start"), BLOCK_SECONDS))
    partial_spans = merge_spans(blocks, [*keys, "_block"], max_gap_seconds, agg_exprs)
    return merge_spans(partial_spans, keys, max_gap_seconds, agg_exprs)


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    agg_exprs: Sequence[str] = (),
) -> DataFrame:
    """Merge spans with the same key that overlap or are at most `max_gap_seconds` apart."""
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    continues_span = F.col("start") - prev_max_end <= seconds_interval(max_gap_seconds)
    return _aggregate_spans(
        _label_span_groups(spans, window, continues_span), [*keys, "_chain"], agg_exprs
    ).drop("_chain")


def find_flagged_spans(
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    flag: Column,
    max_gap_seconds: int,
    agg_exprs: Sequence[str] = (),
) -> DataFrame:
    """Return the maximal spans of consecutive samples for which `flag` is true.

    An unflagged sample or a gap longer than `max_gap_seconds` ends a span. Samples must be unique on key and time.
    """
    max_gap = seconds_interval(max_gap_seconds)
    block = time_bucket(F.col(time_col), max(BLOCK_SECONDS, max_gap_seconds))
    window = Window.partitionBy(*keys, "_block").orderBy("start")
    point_spans = samples.withColumns(
        {
            "start": F.col(time_col),
            "end": F.col(time_col),
            "_flag": flag,
            "_block": block,
        }
    )
    point_spans = point_spans.withColumns(
        {
            "_opens_block": F.lag("start").over(window).isNull(),
            "_closes_block": F.lead("start").over(window).isNull(),
        }
    )
    continues_span = F.lag("_flag").over(window) & (
        F.col("start") - F.lag("end").over(window) <= max_gap
    )
    partial_spans = _aggregate_spans(
        _label_span_groups(point_spans, window, continues_span).filter("_flag"),
        [*keys, "_block", "_chain"],
        [
            *agg_exprs,
            "max(_opens_block) AS _opens_block",
            "max(_closes_block) AS _closes_block",
        ],
    )

    # Only spans at a block boundary can cross blocks. Group those under a null block; the rest keep their own.
    partial_spans = partial_spans.withColumn(
        "_block", F.expr("if(_opens_block OR _closes_block, NULL, _block)")
    )
    continues_span = (
        F.col("_opens_block")
        & F.lag("_closes_block").over(window)
        & (F.col("start") - F.lag("end").over(window) <= max_gap)
    )
    merged = _aggregate_spans(
        _label_span_groups(partial_spans, window, continues_span),
        [*keys, "_block", "_chain"],
        agg_exprs,
    )
    return merged.drop("_block", "_chain")


def _label_span_groups(
    spans: DataFrame, window: WindowSpec, continues_span: Column
) -> DataFrame:
    """Label each span with its group's start time. A new group begins wherever `continues_span` is not true."""
    with_group_starts = spans.withColumn(
        "_chain", F.when(continues_span, None).otherwise(F.col("start"))
    )
    return with_group_starts.withColumn("_chain", F.max("_chain").over(window))


def _aggregate_spans(
    spans: DataFrame, keys: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    return spans.groupBy(*keys).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *map(F.expr, agg_exprs)
    )
