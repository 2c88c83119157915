"""Entry points that merge the loads in `data_dir` into stored tables.

Jobs that take a `cutoff` backfill a missing target table from earlier loads, then merge the loads from the cutoff
onwards. If `output_dir` is omitted, they write to a new directory in the shared scratch space.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.timestamps import utc_literal
from kerbline.merges.current import (
    open_current_table,
    find_lap_time_changes,
    merge_fetched_laps,
)
from kerbline.merges.refresh import (
    MART_INPUTS,
    diff_marts,
    mart_rows,
    refresh_mart,
    open_mart_log,
)
from kerbline.plans.models import ModelCatalog
from kerbline.sources.tables import TableFolder

BACKFILL_CUTOFF = datetime(2025, 7, 1)


def upsert_laps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = BACKFILL_CUTOFF,
) -> DataFrame:
    """Upsert laps into the current-state table, replacing earlier versions of reloaded laps."""
    return _backfill_and_upsert(
        TableFolder(spark, data_dir), "laps", output_dir, cutoff
    )


def upsert_car_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = BACKFILL_CUTOFF,
) -> DataFrame:
    """Upsert car telemetry samples into the current-state table, deduplicating them and applying corrections."""
    return _backfill_and_upsert(
        TableFolder(spark, data_dir), "car_telemetry", output_dir, cutoff
    )


def merge_lap_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge fetched laps into raw laps and write the result, updating provisional times and inserting missing laps."""
    tables = TableFolder(spark, data_dir)
    merged = merge_fetched_laps(tables.read("laps"), tables.read("api_responses"))
    return TableFolder.for_output(spark, output_dir).replace("merged_laps", merged)


def refresh_fastest_laps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = BACKFILL_CUTOFF,
) -> DataFrame:
    """Refresh the stored fastest-lap mart with the loads since `cutoff`, and report how each car's entry changed."""
    models = ModelCatalog(spark, data_dir)
    mart = open_mart_log(TableFolder.for_output(spark, output_dir))
    is_backfill = _loaded_before(cutoff)
    if mart.last_batch() < 0:
        backfill_inputs = {
            name: models[name].filter(is_backfill) for name in MART_INPUTS
        }
        refresh_mart(mart, backfill_inputs, new_rows=backfill_inputs)
    previous_snapshot = mart_rows(mart)
    refresh_mart(
        mart,
        models,
        new_rows={name: models[name].filter(~is_backfill) for name in MART_INPUTS},
    )
    return diff_marts(previous_snapshot, mart_rows(mart))


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every lap and sector time that a reload corrected."""
    return find_lap_time_changes(TableFolder(spark, data_dir).read("laps"))


def _loaded_before(cutoff: datetime) -> Column:
    """Return a null-safe `time_loaded < cutoff` predicate, so its negation includes rows with no load time."""
    return F.col("time_loaded").isNotNull() & (
        F.col("time_loaded") < utc_literal(cutoff)
    )


def _backfill_and_upsert(
    source: TableFolder, table: str, output_dir: str | None, cutoff: datetime
) -> DataFrame:
    df = source.read(table)
    output = TableFolder.for_output(source.spark, output_dir)
    target = open_current_table(output, table)
    if target.last_batch() < 0:
        target.append(df.filter(_loaded_before(cutoff)))
    target.append(df.filter(~_loaded_before(cutoff)))
    return target.read()
