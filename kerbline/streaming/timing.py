"""Streaming job that maintains the live timing board."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY, all_not_null
from kerbline.operators.rows import first_per_key
from kerbline.plans import staging
from kerbline.plans.laps import get_timed_sessions
from kerbline.sources.batch_log import BatchLog
from kerbline.streaming.history import build_range_filter
from kerbline.streaming.job import AggregatingJob

BOARD_COLUMNS = {
    **dict.fromkeys((*CAR_KEY, "lap_number"), "bigint"),
    "lap_duration": "double",
    "position": "bigint",
    "gap_seconds": "double",
}


class TimingBoard(AggregatingJob):
    """Maintains each driver's best lap, position and gap in every practice and qualifying session.

    Each micro-batch re-ranks the sessions it affects and appends only the rows that changed.
    """

    name = "timing_board"

    @property
    def table(self) -> BatchLog:
        columns = {**BOARD_COLUMNS, "batch_id": "bigint"}
        return self.stored(
            self.name,
            columns,
            CAR_KEY,
            lambda df: first_per_key(df, CAR_KEY, [F.desc("batch_id")]),
        )

    def changes(self) -> DataFrame:
        laps = staging.laps(self.follow("laps")).filter(
            all_not_null([*CAR_KEY, "lap_number"])
        )
        return laps.filter("lap_duration > 0").select(
            *CAR_KEY, "lap_number", "lap_duration"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        timed_sessions = get_timed_sessions(
            staging.sessions(self.source.read("sessions"))
        )
        laps = _get_best_lap_per_car(batch).join(
            timed_sessions, "session_id", "left_semi"
        )
        current_board = self.result()
        if batch_id:
            current_board = current_board.filter(
                build_range_filter(batch, "session_id")
            )
        changed_rows = _rank_best_laps(
            laps.unionByName(current_board.select(*laps.columns))
        ).subtract(current_board)
        self.table.append(
            changed_rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")


def _get_best_lap_per_car(laps: DataFrame) -> DataFrame:
    return first_per_key(laps, CAR_KEY, ["lap_duration", "lap_number"])


def _rank_best_laps(laps: DataFrame) -> DataFrame:
    window = Window.partitionBy("session_id").orderBy("lap_duration")
    return _get_best_lap_per_car(laps).withColumns(
        {
            "position": F.rank().over(window).cast("bigint"),
            "gap_seconds": F.round(
                F.col("lap_duration") - F.min("lap_duration").over(window), 3
            ),
        }
    )
