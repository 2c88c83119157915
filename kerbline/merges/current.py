"""Current-state tables holding the latest version of each raw row, and change detection between versions."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.keys import all_not_null
from kerbline.ingest.responses import parse_typed_records
from kerbline.operators.rows import first_per_key, latest_per_key
from kerbline.plans.staging import SECTOR_TIMES
from kerbline.sources.batch_log import BatchLog
from kerbline.sources.schemas import RAW_KEYS, RAW_TABLES
from kerbline.sources.tables import TableFolder

LAP_KEY = RAW_KEYS["laps"]


def open_current_table(output: TableFolder, table: str) -> BatchLog:
    """Open the current-state table for a raw table. Appends upsert by key, keeping the latest load.

    Appends are idempotent, and batches may arrive out of order.
    """
    keys = RAW_KEYS[table]
    root = f"{output.root}/current_{table}"
    return BatchLog(
        output.spark, root, RAW_TABLES[table], keys, partial(latest_per_key, keys=keys)
    )


def merge_fetched_laps(laps: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge API responses into raw laps, returning one row per lap with its `action`: kept, updated or inserted.

    Fetched records use `run_dt` as their load time and take precedence over stored rows on ties.
    """
    records = parse_typed_records(responses, "laps", keep=["response_id", "run_dt"])
    fetched = first_per_key(
        records.selectExpr(
            "fields.*", "run_dt AS time_loaded", "response_id", "record_index"
        ).filter(all_not_null(LAP_KEY)),
        LAP_KEY,
        [F.desc("time_loaded"), F.desc("response_id"), F.desc("record_index")],
    )
    row_struct = F.struct(*RAW_TABLES["laps"])
    joined = (
        latest_per_key(laps, LAP_KEY)
        .select(*LAP_KEY, row_struct.alias("stored"))
        .join(
            fetched.select(*LAP_KEY, row_struct.alias("fetched")), list(LAP_KEY), "full"
        )
    )
    action = """CASE WHEN stored IS NULL THEN 'inserted'
                     WHEN fetched IS NULL OR fetched.time_loaded < stored.time_loaded THEN 'kept' ELSE 'updated' END"""
    merged = joined.selectExpr(
        f"{action} AS action", "if(action = 'kept', stored, fetched) AS winner"
    )
    return merged.select("winner.*", "action")


def find_lap_time_changes(laps: DataFrame) -> DataFrame:
    """Return one row for each lap or sector time that changed since the lap's previous load."""
    time_columns = ("lap_duration", *SECTOR_TIMES)
    previous = F.lag(F.struct("time_loaded", *time_columns)).over(
        Window.partitionBy(*LAP_KEY).orderBy("time_loaded")
    )
    reloads = (
        latest_per_key(laps, [*LAP_KEY, "time_loaded"])
        .withColumn("previous", previous)
        .filter("previous IS NOT NULL")
    )
    stack_args = ", ".join(
        f"'{name}', previous.time_loaded, previous.{name}, {name}"
        for name in time_columns
    )
    unpivoted = reloads.selectExpr(
        "session_key AS session_id",
        "driver_number",
        "lap_number",
        "time_loaded",
        f"stack({len(time_columns)}, {stack_args}) AS (column_name, previous_loaded, old_value, new_value)",
    )
    return unpivoted.filter("old_value IS DISTINCT FROM new_value")
