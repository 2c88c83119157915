"""Data quality entry points for the raw tables in `data_dir` and the models built from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY
from kerbline.operators.rows import union_by_name
from kerbline.plans.models import COMPARED_DRIVERS, ModelCatalog
from kerbline.quality import diagnostics
from kerbline.quality.checks import (
    find_orphan_keys,
    find_duplicate_keys,
    run_checks,
    find_violating_rows,
)
from kerbline.quality.quarantine import split_samples
from kerbline.quality.suite import (
    cars_without_entry,
    build_check_suite,
    find_unmatched_positions,
)
from kerbline.sources.schemas import RAW_TABLES
from kerbline.sources.tables import TableFolder


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drivers: Sequence[int] = COMPARED_DRIVERS,
) -> DataFrame:
    """Build the warehouse, run the check suite on it and the raw tables, and return one row per check."""
    models = ModelCatalog(spark, data_dir, drivers)
    models.build(TableFolder.for_output(spark, output_dir))
    return run_checks(models, build_check_suite(drivers))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    return run_checks(
        ModelCatalog(spark, data_dir), _get_checks_by_name("not_null")
    ).select("model", "column_name", "failures")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate surrogate keys with their natural keys (session, driver and load time)."""
    models = ModelCatalog(spark, data_dir)
    duplicates = find_duplicate_keys(models, _get_checks_by_name("unique"))
    # The session dimension has no load time, so look it up in staging by surrogate key.
    load_times = (
        models["stg_sessions"]
        .selectExpr("session_sk", "time_loaded AS session_loaded")
        .distinct()
    )
    return duplicates.join(load_times, "session_sk", "left").selectExpr(
        "model",
        "column_name",
        *CAR_KEY,
        "coalesce(time_loaded, session_loaded) AS time_loaded",
        "coalesce(session_sk, driver_sk) AS surrogate_key",
        "row_count",
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate composite keys in the staging models and marts."""
    duplicates = find_duplicate_keys(
        ModelCatalog(spark, data_dir), _get_checks_by_name("unique_combination")
    )
    item_number_expr = "coalesce(lap_number, stint_number) AS item_number"
    return duplicates.selectExpr(
        "model", *CAR_KEY, item_number_expr, "time", "time_loaded", "row_count"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's orphan session IDs, which reference a session that was never loaded."""
    orphan_keys = find_orphan_keys(
        ModelCatalog(spark, data_dir), _get_checks_by_name("relationships")
    )
    return orphan_keys.selectExpr("model", "value AS session_id", "row_count")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that are not among a column's accepted values, with their row counts."""
    violations = find_violating_rows(
        ModelCatalog(spark, data_dir), _get_checks_by_name("accepted_values")
    )
    return violations.groupBy("model", "column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per session that violate a bound, range or cross-column constraint."""
    violations = find_violating_rows(
        ModelCatalog(spark, data_dir),
        _get_checks_by_name("expression"),
        keep=["session_id"],
    )
    return violations.groupBy("model", "column_name", "session_id").agg(
        F.count("*").alias("row_count")
    )


def laps_without_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cars that have laps in a session but no matching driver record."""
    return cars_without_entry(ModelCatalog(spark, data_dir))


def telemetry_location_mismatch(
    spark: SparkSession, data_dir: str, drivers: Sequence[int] = COMPARED_DRIVERS
) -> DataFrame:
    """List the mart samples whose position is incomplete or belongs to another session."""
    return find_unmatched_positions(ModelCatalog(spark, data_dir, drivers), drivers)


def quarantine_car_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write car telemetry as accepted and quarantined rows, and return the latter with their rejection reasons."""
    raw = TableFolder(spark, data_dir)
    output = TableFolder.for_output(spark, output_dir)
    _, quarantined = split_samples(
        raw.read("car_telemetry"), raw.read("sessions"), output
    )
    return quarantined


def fastest_lap_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the mart keeps, duplicates or drops each driver's fastest lap."""
    models = ModelCatalog(spark, data_dir)
    return diagnostics.diagnose_fastest_lap_losses(
        models["stg_laps"], models["stg_sessions"], models["stg_stints"]
    )


def feed_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure row loss and fan-out per car when joining telemetry to location on the exact timestamp."""
    models = ModelCatalog(spark, data_dir)
    return diagnostics.feed_match_rates(
        models["stg_car_telemetry"], models["stg_car_location"]
    )


def feed_gaps(
    spark: SparkSession, data_dir: str, min_gap_seconds: int = 5
) -> DataFrame:
    """List the gaps in each car's telemetry and location feeds."""
    return diagnostics.feed_gaps(
        _union_feeds(ModelCatalog(spark, data_dir)), min_gap_seconds
    )


def distinct_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's row count with its approximate distinct sample count to show duplication from reloads."""
    return diagnostics.estimate_distinct_samples(
        _union_feeds(ModelCatalog(spark, data_dir))
    )


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure raw table freshness: when each session was first loaded and how long updates kept arriving."""
    models = ModelCatalog(spark, data_dir)
    load_times = union_by_name(
        models[table].selectExpr(
            f"'{table}' AS raw_table", "session_key AS session_id", "time_loaded"
        )
        for table, columns in RAW_TABLES.items()
        if "time_loaded" in columns
    )
    return diagnostics.compute_load_delays(load_times, models.current("sessions"))


def official_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile official qualifying times with timed laps to detect deleted lap times and missing laps."""
    models = ModelCatalog(spark, data_dir)
    return diagnostics.reconcile_official_times(
        models.current("session_result"), models.current("laps")
    )


def _get_checks_by_name(check_name: str) -> list:
    return [check for check in build_check_suite() if check.check_name == check_name]


def _union_feeds(models: ModelCatalog) -> DataFrame:
    feeds = ("car_telemetry", "car_location")
    return union_by_name(
        models[f"stg_{feed}"].selectExpr(f"'{feed}' AS feed", *CAR_KEY, "time")
        for feed in feeds
    )
