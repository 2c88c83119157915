"""Builders for small input tables. All generated data is synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kerbline.sources.schemas import INPUT_TABLES

# This time falls in the America/New_York daylight saving gap.
START_TIME = datetime(2025, 3, 9, 2, 30)
LOAD_TIME = datetime(2025, 3, 16)
RELOAD_TIME = datetime(2025, 9, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    assert set(rows_by_table) <= set(INPUT_TABLES)
    for name, columns in INPUT_TABLES.items():
        assert all(set(row) <= set(columns) for row in rows_by_table.get(name, []))
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def has_same_rows(df: DataFrame, expected) -> bool:
    return Counter(map(tuple, df.collect())) == Counter(expected)


def timestamp_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


def _make_base_record(session_key, driver_number) -> dict:
    return {
        "session_key": session_key,
        "meeting_key": 1,
        "driver_number": driver_number,
        "time_loaded": LOAD_TIME,
    }


def session(key, kind="Qualifying", **other) -> dict:
    venue = {
        "circuit_key": 7,
        "circuit_short_name": "Ring",
        "country_key": 3,
        "country_code": "XX",
        "location": "Town",
    }
    times = {
        "date_start": START_TIME,
        "date_end": timestamp_at(3600),
        "year": 2025,
        "time_loaded": LOAD_TIME,
    }
    return (
        {
            "session_key": key,
            "meeting_key": 1,
            "session_type": kind,
            "session_name": kind,
        }
        | venue
        | times
        | other
    )


def driver(session_key, number, name="Ada Apex", **other) -> dict:
    return (
        _make_base_record(session_key, number)
        | {"full_name": name, "name_acronym": "ADA", "team_name": "Kerb Racing"}
        | other
    )


def lap(
    session_key, car, number, duration, start=0, sectors=(1.0, 1.0, 1.0), **other
) -> dict:
    sector_durations = {
        f"duration_sector_{sector}": seconds
        for sector, seconds in enumerate(sectors, 1)
    }
    fields = {
        "lap_number": number,
        "lap_duration": duration,
        "date_start": timestamp_at(start),
    }
    return _make_base_record(session_key, car) | fields | sector_durations | other


def stint(session_key, car, first_lap, last_lap, age=0, **other) -> dict:
    fields = {
        "stint_number": 1,
        "lap_start": first_lap,
        "lap_end": last_lap,
        "compound": "SOFT",
        "tyre_age_at_start": age,
    }
    return _make_base_record(session_key, car) | fields | other


def result(session_key, car, position, **other) -> dict:
    return (
        _make_base_record(session_key, car)
        | {"position": position, "number_of_laps": 10}
        | other
    )


def control(session_key, car, offset_seconds, speed=200, **other) -> dict:
    readings = {
        "speed": speed,
        "rpm": 10_000,
        "n_gear": 5,
        "throttle": 100,
        "brake": 0,
        "drs": 0,
    }
    return (
        _make_base_record(session_key, car)
        | {"date": timestamp_at(offset_seconds)}
        | readings
        | other
    )


def position(session_key, car, offset_seconds, x, y, **other) -> dict:
    return (
        _make_base_record(session_key, car)
        | {"date": timestamp_at(offset_seconds), "x": x, "y": y, "z": 0}
        | other
    )


def make_requests(*requests: dict) -> list[dict]:
    return [
        {"request_id": index, "requested_at": START_TIME} | request
        for index, request in enumerate(requests)
    ]


def responses(*specs: tuple) -> list[dict]:
    """Build numbered rows from (run_dt, endpoint, session_key, car, body[, status]); string bodies are kept as is."""
    return [
        {
            "response_id": index,
            "run_dt": run_dt,
            "endpoint": endpoint,
            "session_key": session_key,
            "driver_number": car,
            "status": status[0] if status else 200,
            "payload": (
                body
                if body is None or isinstance(body, str)
                else json.dumps(body, default=datetime.isoformat)
            ),
        }
        for index, (run_dt, endpoint, session_key, car, body, *status) in enumerate(
            specs
        )
    ]


def make_traced_lap_tables(
    paths: dict[tuple[int, int], list[tuple]],
) -> dict[str, list[dict]]:
    """Build input tables with a fastest lap per (session, car) from (x, y, speed) samples one second apart.

    Sessions start an hour apart because the join between the telemetry and location feeds ignores the session.
    """
    start_offsets = {key: 3600 * key for key, _ in paths}
    samples = [
        (car_key, *sample)
        for car_key, path in paths.items()
        for sample in enumerate(path, start_offsets[car_key[0]])
    ]
    return {
        "sessions": [session(key) for key in start_offsets],
        "laps": [
            lap(*car_key, 2, float(len(path)), start_offsets[car_key[0]])
            for car_key, path in paths.items()
        ],
        "stint": [stint(*car_key, 1, 3) for car_key in paths],
        "car_telemetry": [
            control(*car_key, offset, speed)
            for car_key, offset, (_, _, speed) in samples
        ],
        "car_location": [
            position(*car_key, offset, x, y) for car_key, offset, (x, y, _) in samples
        ],
    }
