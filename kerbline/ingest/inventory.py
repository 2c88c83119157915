"""Audit a landing store from its object listing, without opening any data files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.json_text import is_object, parse_json_object
from kerbline.ingest.store_files import DATA_FILE_PATTERN, MARKER_NAME

_PARTITION_STATE_EXPR = """CASE WHEN NOT has_marker THEN 'unfinished'
                 WHEN marker_parts IS NULL THEN 'bad_marker'
                 WHEN marker_parts != file_count OR marker_records != file_rows THEN 'mismatch'
                 ELSE 'complete' END"""


def summarize_folders(objects: DataFrame) -> DataFrame:
    """Return one row per folder `prefix` with its file and row counts, marker presence and the marker's counts."""
    marker_counts = parse_json_object(
        F.col("body"), "part_count bigint, record_count bigint"
    )
    classified_objects = (
        objects.filter("contains(object_key, '/')")
        .withColumn("name", F.substring_index("object_key", "/", -1))
        .withColumns(
            {
                "prefix": F.expr("left(object_key, length(object_key) - length(name))"),
                "is_data": F.col("name").rlike(rf"^{DATA_FILE_PATTERN}\z"),
                "is_marker": F.col("name") == MARKER_NAME,
            }
        )
        .withColumn(
            "claim",
            F.when(F.col("is_marker") & is_object(F.col("body")), marker_counts),
        )
    )
    return classified_objects.groupBy("prefix").agg(
        F.expr("count_if(is_data) AS file_count"),
        F.expr("coalesce(sum(row_count) FILTER (WHERE is_data), 0) AS file_rows"),
        F.expr("bool_or(is_marker) AS has_marker"),
        F.expr(
            "max(claim.part_count) FILTER (WHERE claim.record_count IS NOT NULL) AS marker_parts"
        ),
        F.expr(
            "max(claim.record_count) FILTER (WHERE claim.part_count IS NOT NULL) AS marker_records"
        ),
    )


def get_marked_prefixes(objects: DataFrame) -> DataFrame:
    """Return the `prefix` of every partition that has a completion marker, regardless of the marker's contents."""
    markers = objects.filter(F.col("object_key").endswith(f"/{MARKER_NAME}"))
    return markers.selectExpr(
        f"left(object_key, length(object_key) - {len(MARKER_NAME)}) AS prefix"
    )


def audit(objects: DataFrame) -> DataFrame:
    """Classify each partition as `complete`, `unfinished`, `bad_marker` or `mismatch` (files and marker disagree)."""
    partitions = summarize_folders(objects).filter("has_marker OR file_count > 0")
    count_columns = ("file_count", "file_rows", "marker_parts", "marker_records")
    return partitions.selectExpr(
        "prefix", *count_columns, f"{_PARTITION_STATE_EXPR} AS state"
    )


def get_unmarked_units(units: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the work units whose partition has no marker, with its data file count as `leftover_files`."""
    folder_stats = summarize_folders(objects).select(
        "prefix", "has_marker", "file_count"
    )
    unmarked = units.join(folder_stats, "prefix", "left").filter(
        "has_marker IS NOT TRUE"
    )
    return unmarked.selectExpr(
        *units.columns, "coalesce(file_count, 0) AS leftover_files"
    )


def classify_restart_actions(
    units: DataFrame, objects: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return the action a restart took on each unit's partition, given `objects` before it and `manifest` after it."""
    folders_before = summarize_folders(objects).select("prefix", "has_marker")
    newly_completed = manifest.join(get_marked_prefixes(objects), "prefix", "left_anti")
    completions = newly_completed.select(
        "prefix", "record_count", "part_count", "completed_at"
    )
    action_expr = """CASE WHEN has_marker THEN 'skipped' WHEN completed_at IS NULL THEN 'pending'
                     WHEN NOT has_marker THEN 'rewritten' ELSE 'written' END"""
    joined = (
        units.select("prefix")
        .distinct()
        .join(folders_before, "prefix", "left")
        .join(completions, "prefix", "left")
    )
    return joined.selectExpr(
        "prefix",
        f"{action_expr} AS action",
        "record_count",
        "part_count",
        "completed_at",
    )


def classify_takeover_states(
    objects_before: DataFrame, objects_after: DataFrame
) -> DataFrame:
    """Classify each non-empty folder by comparing the object listings before and after a store takeover."""
    folders_before = summarize_folders(objects_before).selectExpr(
        "prefix", "has_marker AS was_marked"
    )
    state_expr = """CASE WHEN was_marked THEN 'adopted' WHEN NOT has_marker THEN 'unfinished'
                    WHEN NOT was_marked THEN 'rewritten' ELSE 'written' END"""
    return (
        summarize_folders(objects_after)
        .join(folders_before, "prefix", "left")
        .selectExpr("prefix", f"{state_expr} AS state")
    )
