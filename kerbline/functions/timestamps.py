"""Arithmetic and formatting for timestamps, which are stored as `timestamp_ntz` in UTC.

Nothing here depends on the session time zone. That rules out `date_format`, `unix_timestamp` and
`timestampdiff`, which convert through local time and mishandle timestamps in the daylight saving gap.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Regex components of an ISO 8601 date-time.
_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def utc_literal(moment: datetime) -> Column:
    """Convert a Python datetime to a UTC timestamp literal. Naive datetimes are assumed to be UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 date-time to UTC, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because Spark's cast also accepts a bare year or time of day.
    """

    def parse_with_offset(zoned_text: Column) -> Column:
        return F.expr(_EPOCH) + F.unix_micros(
            zoned_text.try_cast("timestamp")
        ) * F.expr("INTERVAL 1 MICROSECOND")

    return (
        F.when(
            text.rlike(
                f"^{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}$"
            ),
            parse_with_offset(text),
        )
        .when(
            text.rlike(f"^{_DATE_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?$"),
            text.try_cast("timestamp_ntz"),
        )
        .when(
            text.rlike(f"^{_DATE_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}$"),
            parse_with_offset(
                F.regexp_replace(text, _DATE_HOUR_MINUTE_PATTERN, "$0:00")
            ),
        )
    )


def seconds_interval(seconds: Column | float) -> Column:
    """Convert seconds to an interval, rounded to the nearest microsecond. Return null on overflow."""
    return F.make_dt_interval(secs=F.lit(seconds).try_cast("decimal(18,6)"))


def add_seconds(moment: Column, seconds: Column | float) -> Column:
    """Add seconds to a timestamp, preserving fractional seconds."""
    return F.try_add(moment, seconds_interval(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return (end - start).cast("decimal(20,6)").cast("double")


def epoch_seconds(moment: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (moment - F.expr(_EPOCH)).cast("bigint")


def time_bucket(moment: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    origin = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.floor((moment - origin).cast("bigint") / bucket_seconds)


def iso_week(moment: Column) -> Column:
    """Return an ISO week label such as `2026-W01`. Near New Year, the ISO year can differ from the calendar year."""
    return F.format_string(
        "%d-W%02d", F.extract(F.lit("YEAROFWEEK"), moment), F.weekofyear(moment)
    )


def format_timestamp_millis(moment: Column) -> Column:
    """Format a timestamp as `2025-03-09 07:05:01.250`, truncating to milliseconds."""
    whole_seconds, fraction = _split_fraction(moment)
    return F.concat(whole_seconds, F.lit("."), F.rpad(fraction, 3, "0"))


def clock_text(moment: Column) -> Column:
    """Format the time of day as `07:05:01.250`."""
    return F.substring_index(format_timestamp_millis(moment), " ", -1)


def iso_text(moment: Column) -> Column:
    """Format a timestamp as `2025-12-28T06:00:00+00:00`, adding six fractional digits unless they are all zero."""
    whole_seconds, fraction = _split_fraction(moment)
    micros = F.when(fraction == "", "").otherwise(
        F.concat(F.lit("."), F.rpad(fraction, 6, "0"))
    )
    return F.concat(F.translate(whole_seconds, " ", "T"), micros, F.lit("+00:00"))


def _split_fraction(moment: Column) -> tuple[Column, Column]:
    text = moment.cast("string")
    return F.substring_index(text, ".", 1), F.split_part(text, F.lit("."), F.lit(2))
