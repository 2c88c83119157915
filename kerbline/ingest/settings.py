"""Configuration for ingestion runs."""

from dataclasses import dataclass

# Dimensions are fetched once per session, facts once per session and driver.
DIMENSION_ENDPOINTS = ("sessions", "drivers")
FACT_ENDPOINTS = ("car_data", "location", "laps", "stints", "session_result")


@dataclass(frozen=True)
class IngestSettings:
    """Lookback window, drivers, endpoints and per-file row limit for an ingestion run."""

    lookback_days: int = 7
    drivers: tuple[int, ...] = (1, 81)
    max_rows_per_file: int = 30_000
    dimension_endpoints: tuple[str, ...] = DIMENSION_ENDPOINTS
    fact_endpoints: tuple[str, ...] = FACT_ENDPOINTS

    def __post_init__(self):
        if unknown := set(self.dimension_endpoints) - set(DIMENSION_ENDPOINTS):
            raise ValueError(f"Not dimension endpoints: {sorted(unknown)}")
        if unknown := set(self.fact_endpoints) - set(FACT_ENDPOINTS):
            raise ValueError(f"Not fact endpoints: {sorted(unknown)}")
        if self.lookback_days < 0 or self.max_rows_per_file < 1:
            raise ValueError(
                "The look-back must not be negative, and a file must hold at least one row"
            )
        if not self.units_per_session:
            raise ValueError("There is nothing to ingest")

    @property
    def units_per_session(self) -> list[tuple[str, int | None]]:
        """The distinct (endpoint, driver) pairs to ingest for each session, one per partition."""
        dimensions = [(endpoint, None) for endpoint in self.dimension_endpoints]
        facts = [
            (endpoint, int(driver))
            for endpoint in self.fact_endpoints
            for driver in self.drivers
        ]
        return list(dict.fromkeys(dimensions + facts))


DEFAULT_SETTINGS = IngestSettings()
