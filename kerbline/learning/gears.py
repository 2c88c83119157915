"""Infer the gear from speed and engine RPM, whose ratio is constant within each gear."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.sources.scratch import materialize

RUNNING_CONDITION = "speed > 0 AND rpm > 0"
IN_GEAR_CONDITION = "n_gear BETWEEN 1 AND 8"

# Bin ratios in 2% steps and speeds in 20 km/h steps. Both are capped, which limits the model to 401 x 26 bins.
_FEATURES = (
    "greatest(0, least(400, floor(50 * ln(rpm / speed)))) AS ratio_step",
    "least(25, speed DIV 20) AS speed_step",
)

# Join keys in fallback order. The prediction is the most frequent gear for the first key that matches training data.
_FALLBACK_KEYS = (("ratio_step", "speed_step"), ("ratio_step",), ("speed_step",))


def fit_gear_model(controls: DataFrame) -> DataFrame:
    """Build a frequency table of observed gears per ratio bin and speed bin."""
    labelled = controls.filter(
        f"{RUNNING_CONDITION} AND {IN_GEAR_CONDITION}"
    ).selectExpr(*_FEATURES, "n_gear")
    return materialize(labelled.groupBy(*labelled.columns).count(), "gear-model")


def predict_gears(controls: DataFrame, model: DataFrame) -> DataFrame:
    """Return samples with positive speed and RPM, adding `predicted_gear` (null only if the model is empty)."""
    mode_expr = "max_by(n_gear, struct(count, -n_gear))"

    def count_gears(*keys: str) -> DataFrame:
        return model.groupBy(*keys, "n_gear").agg(F.sum("count").alias("count"))

    samples = controls.filter(RUNNING_CONDITION).selectExpr("*", *_FEATURES)
    candidate_cols = [f"_guess_{i}" for i in range(len(_FALLBACK_KEYS))]
    for candidate_col, join_keys in zip(candidate_cols, _FALLBACK_KEYS):
        lookup = (
            count_gears(*join_keys)
            .groupBy(*join_keys)
            .agg(F.expr(mode_expr).alias(candidate_col))
        )
        samples = samples.join(F.broadcast(lookup), list(join_keys), "left")
    prediction = F.coalesce(
        *candidate_cols, count_gears().selectExpr(mode_expr).scalar()
    )
    return samples.select(*controls.columns, prediction.alias("predicted_gear"))
