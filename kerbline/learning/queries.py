"""Entry points that fit a model to the raw tables in `data_dir` and return its results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.analysis import driving, pace
from kerbline.functions.keys import CAR_KEY
from kerbline.learning import anomalies, gears, qualifying, ratings, styles, tyres
from kerbline.plans.models import ModelCatalog
from kerbline.sources.scratch import materialize

# Models predict from this season onwards and are trained only on earlier seasons.
FIRST_PREDICTED_SEASON = 2025


def driver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate drivers from head-to-head finishing results; twice the rating means two-to-one odds of finishing ahead."""
    models = ModelCatalog(spark, data_dir)
    return ratings.fit_ratings(
        ratings.get_classified_entries(
            models.current("session_result"), models.current("drivers")
        )
    )


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tyre degradation, in seconds lost per lap, for each compound and circuit."""
    models = ModelCatalog(spark, data_dir)
    return tyres.estimate_degradation(
        models.current("laps"), models.current("stint"), models.current("sessions")
    )


def predict_qualifying_time(
    spark: SparkSession, data_dir: str, first_season: int = FIRST_PREDICTED_SEASON
) -> DataFrame:
    """Predict each driver's qualifying time from third practice and return it alongside the actual time."""
    models = ModelCatalog(spark, data_dir)
    practice_times = pace.get_best_practice_times(models["stg_fp3_result"])
    qualifying_times = pace.get_best_qualifying_times(
        models["stg_session_result"], models["stg_sessions"]
    )
    return qualifying.predict_times(
        practice_times, qualifying_times, models["stg_sessions"], first_season
    )


def infer_gear(
    spark: SparkSession, data_dir: str, first_season: int = FIRST_PREDICTED_SEASON
) -> DataFrame:
    """Infer each sample's gear from its speed and RPM, for imputing faulty readings."""
    controls = ModelCatalog(spark, data_dir).current("car_telemetry")
    is_training = F.col("time") < F.make_date(
        F.lit(first_season), F.lit(1), F.lit(1)
    ).cast("timestamp_ntz")
    predictions = gears.predict_gears(
        controls.filter(~is_training),
        gears.fit_gear_model(controls.filter(is_training)),
    )
    return predictions.select(*CAR_KEY, "time", "n_gear", "predicted_gear")


def driving_style_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 3
) -> DataFrame:
    """Cluster drivers' sessions into styles by throttle and brake usage relative to the session average."""
    models = ModelCatalog(spark, data_dir)
    lap_statistics = driving.compute_lap_statistics(
        models.current("car_telemetry"), models.current("laps")
    )
    return styles.cluster_styles(styles.style_points(lap_statistics), clusters)


def anomalous_laps(
    spark: SparkSession, data_dir: str, min_score: float = 4
) -> DataFrame:
    """Return laps that are outliers for their circuit, with the most anomalous measure and its likely cause."""
    models = ModelCatalog(spark, data_dir)
    inputs = [
        models.current(table)
        for table in ("car_telemetry", "car_location", "laps", "sessions")
    ]
    lap_measures = materialize(anomalies.compute_lap_measures(*inputs), "lap-measures")
    return anomalies.detect_anomalous_laps(
        lap_measures, anomalies.fit_baseline_profiles(lap_measures), min_score
    )
