"""Incrementally refresh the fastest-lap mart by recomputing only the sessions affected by new loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY
from kerbline.operators.joins import lookup_join
from kerbline.operators.rows import union_by_name
from kerbline.plans.laps import build_fastest_lap_mart
from kerbline.plans.staging import SECTOR_TIMES
from kerbline.sources.batch_log import BatchLog
from kerbline.sources.schemas import TIMESTAMP
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import TableFolder

# The staging models that the mart is built from.
MART_INPUTS = ("stg_laps", "stg_sessions", "stg_stints")

MART_COLUMNS = {
    "session_id": "bigint",
    "session_type": "string",
    "driver_number": "bigint",
    "lap_number": "bigint",
    **dict.fromkeys(("lap_duration", *SECTOR_TIMES), "double"),
    "compound": "string",
    "tyre_age": "bigint",
    "rn": "bigint",
    "time_start": TIMESTAMP,
}


def open_mart_log(output: TableFolder) -> BatchLog:
    """Open the mart's batch log, versioned per session. An empty version is a tombstone with a null `driver_number`."""

    def keep_latest_version(df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy("session_id").orderBy(F.desc("version"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    schema = {**MART_COLUMNS, "version": "bigint"}
    return BatchLog(
        output.spark,
        f"{output.root}/current_fastest_laps",
        schema,
        ["session_id"],
        keep_latest_version,
    )


def mart_rows(mart: BatchLog) -> DataFrame:
    """Return the current mart snapshot, excluding tombstones."""
    return mart.read().filter("driver_number IS NOT NULL").drop("version")


def refresh_mart(
    mart: BatchLog, inputs: Mapping[str, DataFrame], new_rows: Mapping[str, DataFrame]
) -> None:
    """Recompute every session in `new_rows` from `inputs`. Both mappings are keyed by staging model name.

    A session's old rows are removed even if its new result is empty, e.g. when a new fastest lap starts a stint.
    """
    session_ids = union_by_name(df.select("session_id") for df in new_rows.values())
    affected = materialize(
        session_ids.filter("session_id IS NOT NULL").distinct(), "touched"
    )
    laps = lookup_join(
        inputs["stg_laps"],
        affected,
        ["session_id"],
        salt_by=["lap_number"],
        how="left_semi",
    )
    recomputed = affected.join(
        build_fastest_lap_mart(laps, inputs["stg_sessions"], inputs["stg_stints"]),
        "session_id",
        "left",
    )
    version = mart.last_batch() + 1
    mart.append(
        recomputed.withColumn("version", F.lit(version).cast("bigint")), version
    )


def diff_marts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two mart snapshots and classify each car's rows as inserted, deleted, updated or unchanged."""
    snapshots = old.selectExpr("*", "true AS is_old").unionByName(
        new.selectExpr("*", "false AS is_old")
    )
    row_counts = snapshots.groupBy(*MART_COLUMNS).agg(
        F.expr("count_if(is_old) AS old"), F.expr("count_if(!is_old) AS new")
    )
    change_type = """CASE WHEN sum(old) = 0 THEN 'inserted' WHEN sum(new) = 0 THEN 'deleted'
                     WHEN bool_and(old = new) THEN 'unchanged' ELSE 'updated' END"""
    return row_counts.groupBy(*CAR_KEY).agg(
        F.expr(f"{change_type} AS change"),
        F.expr("sum(old) AS old_rows"),
        F.expr("sum(new) AS new_rows"),
        F.expr("max(lap_duration) FILTER (WHERE old > 0) AS old_lap_duration"),
        F.expr("max(lap_duration) FILTER (WHERE new > 0) AS new_lap_duration"),
    )
