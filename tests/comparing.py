"""Compare Spark results against DuckDB reference queries."""

import math
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern), hive_partitioning=False).create_view(
                path.stem
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, allow_empty: bool = False
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to within 1e-9.

    Empty results fail unless `allow_empty` is set, since they would match trivially.
    """
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert actual.num_rows or allow_empty

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(actual_value, expected_value), (
                name,
                actual.slice(i, 1).to_pylist(),
                expected.slice(i, 1).to_pylist(),
            )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference SQL from its sibling `sql` module, or None if it has no SQL equivalent."""
    return getattr(
        import_module(query.__module__.replace(".queries", ".sql")),
        query.__name__.upper(),
        None,
    )
