import json
from datetime import UTC, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbline.functions import json_text, timestamps
from kerbline.functions.keys import surrogate_key
from tests.building import START_TIME

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)


def evaluate(spark, column_fn, values) -> list:
    values = list(values)
    data_type = {str: "string", float: "double", datetime: "timestamp_ntz"}[
        type(values[0])
    ]
    result_df = spark.createDataFrame(zip(values), f"value {data_type}").select(
        column_fn(F.col("value"))
    )
    return [value for (value,) in result_df.collect()]


def test_parse_utc_converts_to_utc_and_returns_null_for_invalid_input(spark):
    expected = {
        "2025-03-09T02:30:00Z": START_TIME,
        "2025-03-09 02:30:00": START_TIME,
        "2025-03-09T02:30": START_TIME,
        "2025-03-09T08:00:00+05:30": START_TIME,
        "2025-03-08T21:30-05:00": START_TIME,
        "2025-03-09T02:30:00.250000+00:00": START_TIME + timedelta(milliseconds=250),
        **dict.fromkeys(["2025", "02:30:00", "2025-13-09T02:30:00Z", "now", "", None]),
    }
    assert evaluate(spark, timestamps.parse_utc, expected) == list(expected.values())


@few_examples
@given(
    st.lists(st.datetimes(datetime(1950, 1, 1), datetime(2100, 1, 1)), min_size=20),
    st.integers(-12 * 60, 14 * 60),
)
def test_timestamp_parsing_and_formatting_match_python(
    spark, datetimes, offset_minutes
):
    datetimes = [
        *datetimes,
        START_TIME,
        datetime(2024, 12, 30),
        datetime(2027, 1, 1, 7, 5, 1, 999_999),
    ]
    utc_datetimes = [dt.replace(tzinfo=UTC) for dt in datetimes]
    local_iso_strings = [
        dt.astimezone(timezone(timedelta(minutes=offset_minutes))).isoformat()
        for dt in utc_datetimes
    ]

    assert evaluate(spark, timestamps.parse_utc, local_iso_strings) == datetimes
    assert evaluate(spark, timestamps.iso_text, datetimes) == [
        dt.isoformat() for dt in utc_datetimes
    ]
    assert evaluate(spark, timestamps.iso_week, datetimes) == [
        f"{dt:%G-W%V}" for dt in datetimes
    ]
    assert evaluate(spark, timestamps.clock_text, datetimes) == [
        f"{dt:%H:%M:%S.%f}"[:-3] for dt in datetimes
    ]


def test_add_seconds_preserves_fractions_and_returns_null_on_overflow(spark):
    start = timestamps.utc_literal(START_TIME)
    end_times = evaluate(
        spark,
        lambda seconds: timestamps.add_seconds(start, seconds),
        [75.6, -0.5, 1e300, None],
    )
    assert end_times == [
        START_TIME + timedelta(seconds=75.6),
        START_TIME - timedelta(seconds=0.5),
        None,
        None,
    ]


def test_array_elements_requires_single_valid_json_array(spark):
    # Synthetic response bodies, intentionally invalid.
    invalid_bodies = [
        '[{"a": 1}',
        '{"a": 1}',
        "null",
        "",
        None,
        "['a']",
        "[NaN]",
        "[1,]",
    ]
    invalid_bodies += [f"[1]{suffix}" for suffix in (" [2]", ",[2]", "]", " x")]
    assert evaluate(spark, json_text.array_elements, invalid_bodies) == [None] * len(
        invalid_bodies
    )
    assert evaluate(spark, json_text.array_elements, [" [ ]\n", '[{"a":1},null]']) == [
        [],
        ['{"a":1}', None],
    ]


@few_examples
@given(st.lists(st.lists(JSON_VALUES, max_size=4), min_size=10))
def test_array_elements_preserves_element_count(spark, arrays):
    parsed_arrays = evaluate(spark, json_text.array_elements, map(json.dumps, arrays))
    assert list(map(len, parsed_arrays)) == list(map(len, arrays))


def test_get_json_number_returns_null_for_quoted_numbers(spark):
    json_strings = ["[81.5]", "[80]", '["81.5"]', "[null]", "[]", "81.5", None]
    assert evaluate(
        spark, lambda column: json_text.get_json_number(column, "$[0]"), json_strings
    ) == [81.5, 80.0, *[None] * 5]


def test_surrogate_keys_are_deterministic_and_unique_per_input(spark):
    pairs = [
        (1, 23),
        (12, 3),
        (1, None),
        (None, 1),
        (None, None),
        (-1, 1),
        (1, -1),
        (1, None),
    ]
    keys = [
        key
        for (key,) in spark.createDataFrame(pairs, "a long, b long")
        .select(surrogate_key("a", "b"))
        .collect()
    ]
    assert None not in keys
    assert len(set(keys)) == len(set(pairs)) == len(set(zip(pairs, keys)))
