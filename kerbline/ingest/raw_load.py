"""Load the landing store's complete partitions into the eight raw tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.json_text import get_json_number
from kerbline.ingest.landing import LandingStore
from kerbline.ingest.responses import RAW_TABLE_BY_ENDPOINT
from kerbline.ingest.settings import DIMENSION_ENDPOINTS
from kerbline.ingest.worklist import PARTITION, WEEK_PARTITION_COLUMNS, partition_prefix
from kerbline.operators.rows import union_by_name
from kerbline.plans.staging import QUALIFYING_TIMES
from kerbline.session import run_concurrently
from kerbline.sources.schemas import RAW_TABLES, TIMESTAMP
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import TableFolder

LOAD_LOG_TABLE = "loaded_partitions"
LOAD_LOG_COLUMNS = {"prefix": "string", "marked_at": TIMESTAMP}

THIRD_PRACTICE = "PRACTICE 3"

# The column summed for each feed as a control total, to verify that its values were loaded.
_MEASUREMENT_COLUMNS = {"car_telemetry": "speed", "car_location": "x"}


def load_raw_tables(store: LandingStore, raw_folder: TableFolder) -> DataFrame:
    """Incrementally load the raw tables from the store and return the newly loaded partitions.

    Raw tables are partitioned by landing week. A week with a new partition is overwritten in full before the
    load log is updated, so neither a rerun nor an interruption between the two steps creates duplicate rows.
    """
    load_log = raw_folder.read_or_empty(LOAD_LOG_TABLE, LOAD_LOG_COLUMNS).withColumn(
        "is_loaded", F.lit(True)
    )
    manifest = materialize(
        store.manifest().join(load_log, list(LOAD_LOG_COLUMNS), "left"), "manifest"
    )
    changed_weeks = (
        manifest.filter("is_loaded IS NULL").select(*WEEK_PARTITION_COLUMNS).distinct()
    )
    partitions_to_load = materialize(
        manifest.join(changed_weeks, list(WEEK_PARTITION_COLUMNS), "left_semi"), "due"
    )

    endpoint_dfs = store.read(
        [*RAW_TABLE_BY_ENDPOINT, "session_result"], partitions_to_load
    )
    tables = {
        table: endpoint_dfs[endpoint]
        for endpoint, table in RAW_TABLE_BY_ENDPOINT.items()
    }
    write_raw_tables(
        {
            **tables,
            **split_results(endpoint_dfs["session_result"], endpoint_dfs["sessions"]),
        },
        raw_folder,
    )
    new_partitions = partitions_to_load.filter("is_loaded IS NULL").select(
        *LOAD_LOG_COLUMNS
    )
    raw_folder.append(LOAD_LOG_TABLE, new_partitions)
    return new_partitions


def loaded_partitions(raw_folder: TableFolder) -> DataFrame:
    """Return the loaded row count per landing partition, plus the earliest timestamp and measurement sum for feeds."""
    endpoint_by_table = {
        table: endpoint for endpoint, table in RAW_TABLE_BY_ENDPOINT.items()
    }

    def read_with_partition_keys(table: str) -> DataFrame:
        endpoint = endpoint_by_table.get(table, "session_result")
        measurement_column = _MEASUREMENT_COLUMNS.get(table)
        return raw_folder.read(
            table, {**RAW_TABLES[table], "landing_week": "string"}
        ).selectExpr(
            f"'{endpoint}' AS endpoint",
            *(
                f"split_part(landing_week, '_', {index}) AS {name}"
                for index, name in enumerate(WEEK_PARTITION_COLUMNS, 1)
            ),
            "session_key",
            *([] if endpoint in DIMENSION_ENDPOINTS else ["driver_number"]),
            *(
                ["date", f"{measurement_column} AS reading"]
                if measurement_column
                else []
            ),
        )

    agg_exprs = (
        "count(*) AS loaded_rows",
        "min(date) AS min_date",
        "try_sum(reading) AS reading_sum",
    )
    partition_stats = (
        union_by_name(map(read_with_partition_keys, RAW_TABLES))
        .groupBy(*PARTITION)
        .agg(*map(F.expr, agg_exprs))
    )
    return partition_stats.withColumn("prefix", partition_prefix()).drop(*PARTITION)


def split_results(results: DataFrame, sessions: DataFrame) -> dict[str, DataFrame]:
    """Split results by target raw table: third practice has a single duration, and qualifying an array of three."""
    join_keys = [*WEEK_PARTITION_COLUMNS, "session_key"]
    third_practice = sessions.filter(
        F.upper("session_name") == THIRD_PRACTICE
    ).selectExpr(*join_keys, "true AS practice")
    # Each result is a separate file, so materialize once to avoid rescanning the small files for each table.
    flagged_results = materialize(
        results.join(third_practice, join_keys, "left"), "results"
    )
    duration = F.col("duration")
    qualifying_columns = {
        name: get_json_number(duration, f"$[{index}]")
        for index, name in enumerate(QUALIFYING_TIMES)
    }
    return {
        "session_result": flagged_results.filter("practice IS NULL")
        .withColumns(qualifying_columns)
        .drop("duration"),
        "fp3_result": flagged_results.filter("practice").withColumn(
            "duration", get_json_number(duration, "$")
        ),
    }


def write_raw_tables(tables: Mapping[str, DataFrame], raw_folder: TableFolder) -> None:
    """Write DataFrames keyed by raw table name, overwriting the landing week partitions they contain."""
    write_tasks = [
        partial(
            raw_folder.replace_partitions,
            table,
            df.selectExpr(*_get_raw_columns(table)),
            ["landing_week"],
        )
        for table, df in tables.items()
    ]
    run_concurrently(raw_folder.spark, write_tasks)


def _get_raw_columns(table: str) -> Sequence[str]:
    """Return the select expressions for a raw table.

    Keys come from the partition, but a session keeps its own year rather than that of the run.
    """
    source_columns = {"time_loaded": "completed_at", "year": "record_year"}
    columns = [
        f"{source_columns.get(name, name)} AS {name}" for name in RAW_TABLES[table]
    ]
    return [*columns, "concat_ws('_', year, ingestion_week) AS landing_week"]
