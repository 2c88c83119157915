"""Data quality check types and the queries that find their violations. `models` maps model names to DataFrames."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.rows import union_by_name
from kerbline.session import run_concurrently
from kerbline.sources.scratch import materialize

ModelRows = Mapping[str, DataFrame]

# Columns that identify a check in every result.
CHECK_ID = ("model", "check_name", "column_name")
WHOLE_ROW = "*"

# Aggregating this many keys uses tens of megabytes of memory per task.
KEYS_PER_TASK = 250_000

# Number of most frequent keys tracked per model, to detect hot keys with too many rows for one task.
TRACKED_KEYS = 1000


@dataclass(frozen=True)
class Check:
    """Base class for checks, identified by model, check name and column."""

    model: str
    check_name: str
    column_name: str

    @property
    def id(self) -> tuple[str, str, str]:
        """The values of the `CHECK_ID` columns."""
        return self.model, self.check_name, self.column_name


@dataclass(frozen=True)
class RowCheck(Check):
    """Fails for each row matching `where` for which `rule` is false. A null result passes."""

    rule: str
    where: str = "true"

    @property
    def violated(self) -> str:
        """The SQL predicate that matches failing rows."""
        return f"({self.where}) AND NOT ({self.rule})"


@dataclass(frozen=True)
class UniqueKeyCheck(Check):
    """Fails for each duplicate value of `key` among the rows matching `where`."""

    key: tuple[str, ...]
    where: str = "true"
    shown: tuple[str, ...] = ()


@dataclass(frozen=True)
class ForeignKeyCheck(Check):
    """Fails for each row whose non-null value is missing from the referenced column of the `parent` model."""

    parent: str
    parent_column: str


@dataclass(frozen=True)
class Assertion(Check):
    """Fails for each row that `find` returns."""

    find: Callable[[ModelRows], DataFrame]


def not_null(model: str, *columns: str) -> list[RowCheck]:
    """Create a not-null check for each column."""
    return [
        RowCheck(model, "not_null", column, f"{column} IS NOT NULL")
        for column in columns
    ]


def accepted_values(
    model: str, column: str, values: Iterable[str | int], where: str = "true"
) -> RowCheck:
    """Create a check that a column contains only the listed values or null."""
    return RowCheck(
        model,
        "accepted_values",
        column,
        f"{column} IN ({', '.join(map(_to_sql_literal, values))})",
        where,
    )


def expression(
    model: str, column: str, condition: str, where: str = "true"
) -> RowCheck:
    """Create a check that a column satisfies a SQL condition, such as `>= lap_start`, in rows matching `where`."""
    return RowCheck(model, "expression", column, f"{column} {condition}", where)


def unique(model: str, column: str, stands_for: Sequence[str] = ()) -> UniqueKeyCheck:
    """Create a uniqueness check that ignores nulls. Violations also report the natural key columns in `stands_for`."""
    return UniqueKeyCheck(
        model, "unique", column, (column,), f"{column} IS NOT NULL", tuple(stands_for)
    )


def unique_combination(model: str, *columns: str) -> UniqueKeyCheck:
    """Create a uniqueness check on a composite key, treating nulls as equal."""
    return UniqueKeyCheck(model, "unique_combination", WHOLE_ROW, columns)


def relationship(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> ForeignKeyCheck:
    """Create a foreign key check against the parent model. `parent_column` defaults to `column`."""
    return ForeignKeyCheck(
        model, "relationships", column, parent, parent_column or column
    )


def find_violating_rows(
    models: ModelRows, checks: Sequence[RowCheck], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per failing row and check, with the `value` as a string and the columns in `keep`."""
    return _with_check_names(
        _find_violating_rows(models, dict(enumerate(checks)), keep), checks
    )


def find_duplicate_keys(
    models: ModelRows, checks: Sequence[UniqueKeyCheck]
) -> DataFrame:
    """Return one row per check and duplicate key, with its `row_count`. Other checks' key columns are null."""
    return _with_check_names(
        _find_duplicate_keys(models, dict(enumerate(checks))), checks
    )


def find_orphan_keys(models: ModelRows, checks: Sequence[ForeignKeyCheck]) -> DataFrame:
    """Return one row per check and `value` missing from the parent model, with its `row_count`."""
    return _with_check_names(_find_orphan_keys(models, dict(enumerate(checks))), checks)


def run_checks(models: ModelRows, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its `failures` count and `passed` flag. A failed check does not stop the others."""
    if len({check.id for check in checks}) < len(checks):
        raise ValueError(
            "Two checks have the same model, name and column, so their failures would be mixed"
        )

    # Adaptive query execution replans after every stage, so run each check type as a separate, smaller query.
    spark = next(iter(models.values())).sparkSession
    checks_by_kind = _group_checks(dict(enumerate(checks)), type)
    failure_counts = run_concurrently(
        spark,
        [
            partial(_count_failures, models, kind, group)
            for kind, group in checks_by_kind.items()
        ],
    )
    zero_counts = spark.range(0, len(checks), numPartitions=1).selectExpr(
        "id AS _check", "0L AS failures"
    )
    totals = (
        union_by_name([*failure_counts, zero_counts])
        .groupBy("_check")
        .agg(F.sum("failures").alias("failures"))
    )
    return _with_check_names(totals, checks).withColumn(
        "passed", F.col("failures") == 0
    )


def _count_failures(
    models: ModelRows, kind: type, checks: Mapping[int, Check]
) -> DataFrame:
    """Count failures per check: one per duplicate key for uniqueness checks, otherwise one per violating row."""
    find_duplicates = partial(_find_duplicate_keys, measure_first=True)
    finders = {
        RowCheck: _find_violating_rows,
        UniqueKeyCheck: find_duplicates,
        ForeignKeyCheck: _find_orphan_keys,
        Assertion: _find_assertion_failures,
    }
    failures = F.sum("row_count") if kind is ForeignKeyCheck else F.count("*")
    return materialize(
        finders[kind](models, checks).groupBy("_check").agg(failures.alias("failures")),
        "failures",
    )


def _find_violating_rows(
    models: ModelRows, checks: Mapping[int, RowCheck], keep: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all row checks in a single scan per model, filtering out rows that pass every check during the scan."""

    def scan_model(model: str, group: Mapping[int, RowCheck]) -> DataFrame:
        failed_indexes = ", ".join(
            f"if({check.violated}, {index}, NULL)" for index, check in group.items()
        )
        values = ", ".join(f"string({check.column_name})" for check in group.values())
        failing_rows = models[model].filter(
            " OR ".join(f"({check.violated})" for check in group.values())
        )
        return failing_rows.selectExpr(
            *keep, f"array({failed_indexes}) AS _failed", f"array({values}) AS _values"
        )

    rows = union_by_name(
        scan_model(model, group)
        for model, group in _group_checks(checks, attrgetter("model")).items()
    )
    violations = rows.selectExpr(
        "*", "posexplode_outer(_failed) AS (_place, _check)"
    ).filter("_check IS NOT NULL")
    return violations.selectExpr("_check", *keep, "_values[_place] AS value")


def _find_duplicate_keys(
    models: ModelRows, checks: Mapping[int, UniqueKeyCheck], measure_first: bool = False
) -> DataFrame:
    """Find duplicate keys for all checks with one final shuffle, keeping tasks balanced regardless of model size.

    `measure_first` adds an extra scan of the keys to identify large models and pre-aggregate them in bounded partitions.
    """
    profiles = _profile_large_models(models, checks) if measure_first else {}

    def get_key_counts(index: int, check: UniqueKeyCheck) -> DataFrame:
        df = models[check.model].filter(check.where)
        df = df.selectExpr(
            *check.key, *(f"{column} AS _{column}" for column in check.shown)
        )
        if index in profiles:
            return _find_duplicate_candidates(df, check.key, *profiles[index])
        return df.withColumn("row_count", F.lit(1))

    keys = list(
        dict.fromkeys(column for check in checks.values() for column in check.key)
    )
    report_columns = list(
        dict.fromkeys(column for check in checks.values() for column in check.shown)
    )
    key_counts = union_by_name(
        get_key_counts(index, check).withColumn("_check", F.lit(index))
        for index, check in checks.items()
    )
    examples = (F.min(f"_{column}").alias(f"_{column}") for column in report_columns)
    total = F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count")
    duplicates = (
        key_counts.groupBy("_check", *keys)
        .agg(total, *examples)
        .filter("row_count > 1")
    )
    report_exprs = {
        column: (
            F.coalesce(column, f"_{column}") if column in keys else F.col(f"_{column}")
        )
        for column in report_columns
    }
    return duplicates.withColumns(report_exprs).select(
        "_check", *dict.fromkeys(keys + report_columns), "row_count"
    )


def _profile_large_models(
    models: ModelRows, checks: Mapping[int, UniqueKeyCheck]
) -> dict[int, tuple[int, list[int]]]:
    """Return the partition count and hot key hashes for each check with too many rows for one task."""
    hashes = union_by_name(
        models[check.model]
        .filter(check.where)
        .select(F.lit(index), F.xxhash64(*check.key))
        .toDF("_check", "_hash")
        for index, check in checks.items()
    )
    top_k = F.expr(f"approx_top_k(_hash, {TRACKED_KEYS}, {TRACKED_KEYS})")
    stats = (
        hashes.groupBy("_check")
        .agg(F.count("*").alias("size"), top_k)
        .filter(F.col("size") > KEYS_PER_TASK)
    )
    return {
        index: (
            math.ceil(row_count / KEYS_PER_TASK),
            [key_hash for key_hash, count in top_hashes if count > KEYS_PER_TASK],
        )
        for index, row_count, top_hashes in stats.collect()
    }


def _find_duplicate_candidates(
    df: DataFrame, key: Sequence[str], num_partitions: int, hot_hashes: list[int]
) -> DataFrame:
    """Aggregate `row_count` and the minimum of each non-key column by key, dropping keys known to be unique.

    Rows are repartitioned first: keys are expected to be unique, so map-side aggregation would hold a whole input
    split in memory and barely reduce the shuffle. Hot keys are salted, so the caller must sum their partial counts.
    """
    aggregates = [
        F.count("*").alias("row_count"),
        *(F.min(name).alias(name) for name in df.columns if name not in key),
    ]
    if not hot_hashes:
        return (
            df.repartition(num_partitions, *key)
            .groupBy(*key)
            .agg(*aggregates)
            .filter("row_count > 1")
        )
    salted = df.withColumn(
        "_salt", F.when(F.xxhash64(*key).isin(hot_hashes), F.spark_partition_id())
    )
    partial_counts = (
        salted.repartition(num_partitions, *key, "_salt")
        .groupBy(*key, "_salt")
        .agg(*aggregates)
    )
    return partial_counts.filter("row_count > 1 OR _salt IS NOT NULL").drop("_salt")


def _find_orphan_keys(
    models: ModelRows, checks: Mapping[int, ForeignKeyCheck]
) -> DataFrame:
    """Find orphan foreign keys, aggregating by value before the join so that a skewed value is looked up once."""

    def find_orphans(
        parent: str, parent_column: str, group: Mapping[int, ForeignKeyCheck]
    ) -> DataFrame:
        values = union_by_name(
            models[check.model].selectExpr(
                f"{index} AS _check", f"{check.column_name} AS value"
            )
            for index, check in group.items()
        )
        value_counts = (
            values.filter("value IS NOT NULL")
            .groupBy("_check", "value")
            .agg(F.count("*").alias("row_count"))
        )
        parent_keys = (
            models[parent]
            .selectExpr(f"{parent_column} AS value", "true AS _known")
            .distinct()
        )
        # Avoid an anti-join, which Spark would push below the aggregation and repeat for every model.
        return (
            value_counts.join(parent_keys, "value", "left")
            .filter("_known IS NULL")
            .drop("_known")
        )

    return union_by_name(
        find_orphans(*parent, group)
        for parent, group in _group_checks(
            checks, attrgetter("parent", "parent_column")
        ).items()
    )


def _find_assertion_failures(
    models: ModelRows, checks: Mapping[int, Assertion]
) -> DataFrame:
    return union_by_name(
        check.find(models).selectExpr(f"{index} AS _check")
        for index, check in checks.items()
    )


def _with_check_names(results: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Replace the check index in `_check` with the `CHECK_ID` columns."""
    literal_lists = (
        ", ".join(map(_to_sql_literal, values))
        for values in zip(*(check.id for check in checks))
    )
    id_exprs = (
        f"array({values})[int(_check)] AS {name}"
        for name, values in zip(CHECK_ID, literal_lists)
    )
    return results.selectExpr(*id_exprs, "* EXCEPT (_check)")


def _group_checks(checks: Mapping[int, Check], key: Callable) -> dict:
    groups: dict = {}
    for index, check in checks.items():
        groups.setdefault(key(check), {})[index] = check
    return groups


def _to_sql_literal(value: str | int) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)
