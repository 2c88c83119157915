"""Predict qualifying times from third practice (FP3)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.analysis.pace import ENTRANT_KEY
from kerbline.sources.scratch import materialize

# Drivers run different programmes in practice, so each driver's time is shrunk towards the field median.
OWN_TIME_WEIGHT = 0.6


def predict_times(
    practice: DataFrame, qualifying: DataFrame, sessions: DataFrame, first_season: int
) -> DataFrame:
    """Predict qualifying times from `first_season` onwards.

    Expects the output of `get_best_practice_times` and `get_best_qualifying_times` for all seasons. The prediction is
    practice pace multiplied by the median ratio of qualifying time to pace in earlier seasons. Medians are robust to
    wet sessions and aborted runs. Falls back to the practice time if there is no training data.
    """
    field_median = F.median("practice_time").over(Window.partitionBy("meeting_id"))
    pace = F.col("practice_time") * OWN_TIME_WEIGHT + field_median * (
        1 - OWN_TIME_WEIGHT
    )
    seasons = sessions.groupBy("meeting_id").agg(F.max("year").alias("season"))
    with_pace = (
        practice.withColumn("pace", pace)
        .join(qualifying, list(ENTRANT_KEY))
        .join(seasons, "meeting_id")
    )
    entrants = materialize(with_pace, "entrants")

    # An exact median stores one count per distinct value. Rounding to six decimals limits the cardinality
    # and is still finer than the timing resolution.
    ratio_expr = "exp(median(round(ln(qualifying_time / pace), 6)))"
    fitted_ratio = (
        entrants.filter(F.col("season") < first_season).selectExpr(ratio_expr).scalar()
    )
    prediction = F.coalesce(F.col("pace") * fitted_ratio, "practice_time").alias(
        "predicted_time"
    )
    to_predict = entrants.filter(F.col("season") >= first_season)
    return to_predict.select(
        *ENTRANT_KEY, "practice_time", "qualifying_time", prediction
    )
