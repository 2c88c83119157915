"""The catalog of models built from a folder of raw tables, and the job that publishes them."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.keys import CAR_KEY
from kerbline.operators.rows import latest_per_key
from kerbline.plans.laps import build_fastest_lap_mart
from kerbline.plans.staging import STAGING_MODELS
from kerbline.plans.telemetry import build_telemetry_mart
from kerbline.session import run_concurrently
from kerbline.sources.schemas import RAW_KEYS, RAW_TABLES
from kerbline.sources.tables import TableFolder

# The two drivers the viewer compares by default. The first driver's lap is used to draw the track.
COMPARED_DRIVERS = (81, 4)


def telemetry_mart_name(driver: int) -> str:
    """Return the name of the table holding a driver's telemetry with track positions."""
    return f"fct_telemetry_{int(driver)}"


def write_mart(warehouse: TableFolder, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a mart and register it as a temp view with the same name.

    Samples are clustered by session, car and time, so each session spans few files and lookups can skip the rest.
    """
    if "time" in rows.columns:
        rows = rows.repartitionByRange(*CAR_KEY, "time").sortWithinPartitions(
            *CAR_KEY, "time"
        )
    elif "session_id" in rows.columns:
        rows = rows.sortWithinPartitions("session_id")
    written_mart = warehouse.replace(name, rows)
    written_mart.createOrReplaceTempView(name)
    return written_mart


class ModelCatalog(Mapping[str, DataFrame]):
    """Mapping of names to DataFrames for the raw tables in `data_dir`, their staging models and the marts.

    Each model's plan is built lazily on first access. Once a mart has been written, its name resolves to the stored
    table. There is one telemetry mart for each of `drivers`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        drivers: Sequence[int] = COMPARED_DRIVERS,
    ):
        self.raw = TableFolder(spark, data_dir)
        self.telemetry_marts = [telemetry_mart_name(driver) for driver in drivers]
        self.marts = ["dim_sessions", "fct_fastest_lap", *self.telemetry_marts]
        self.views = [model.view for model in STAGING_MODELS.values()]
        self._planned: dict[str, DataFrame] = {}
        self._plans: dict[str, Callable[[], DataFrame]] = {
            **{table: partial(self.raw.read, table) for table in RAW_TABLES},
            **{
                model.view: partial(self._stage, table)
                for table, model in STAGING_MODELS.items()
            },
            "dim_sessions": lambda: self["stg_sessions"].drop(
                "country_id", "time_loaded"
            ),
            "fct_fastest_lap": lambda: build_fastest_lap_mart(
                self["stg_laps"], self["stg_sessions"], self["stg_stints"]
            ),
            **{
                telemetry_mart_name(driver): partial(self.telemetry, [driver])
                for driver in drivers
            },
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._planned:
            self._planned[name] = self._plans[name]()
        return self._planned[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._plans)

    def __len__(self) -> int:
        return len(self._plans)

    def current(self, table: str) -> DataFrame:
        """Return the staging model for a raw table, deduplicated to the latest version of each row."""
        return STAGING_MODELS[table].shape(latest_per_key(self[table], RAW_KEYS[table]))

    def telemetry(self, drivers: Sequence[int] | None = None) -> DataFrame:
        """Return samples from moving cars with their track positions, for the given drivers (default: all)."""
        # The feeds compress so well that Spark's file-size estimate would lead it to broadcast millions of rows.
        return build_telemetry_mart(
            self["stg_car_telemetry"], self["stg_car_location"].hint("merge"), drivers
        )

    def publish_view(self, name: str) -> DataFrame:
        """Register a model as a temp view with the same name and return it."""
        self[name].createOrReplaceTempView(name)
        return self[name]

    def write_marts(
        self, warehouse: TableFolder, names: Sequence[str]
    ) -> list[DataFrame]:
        """Overwrite the named marts concurrently and return the written tables."""
        writes = [
            partial(write_mart, warehouse, name, self._plans[name]()) for name in names
        ]
        written_marts = run_concurrently(warehouse.spark, writes)
        self._planned.update(zip(names, written_marts))
        return written_marts

    def build(self, warehouse: TableFolder) -> None:
        """Register the staging models as temp views, then overwrite every mart."""
        for name in self.views:
            self.publish_view(name)
        self.write_marts(warehouse, self.marts)

    def use_marts_of(self, warehouse: TableFolder) -> None:
        """Resolve mart names to the tables written to `warehouse` by an earlier build."""
        self._planned.update({name: warehouse.read(name) for name in self.marts})

    def _stage(self, table: str) -> DataFrame:
        return STAGING_MODELS[table].shape(self[table])
