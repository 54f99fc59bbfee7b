"""Timestamp arithmetic, parsing and formatting, always in UTC."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_LENIENT_INSTANT_PATTERN = (
    r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?"
)
_ZONE_PATTERN = r"( ?(UTC|GMT|Z|[+-][0-9]{2}:[0-9]{2}))"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def floor_time(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def ceil_time(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(F.unix_seconds(instant), DAY).cast("int"))


def collect_epoch_days(date_col: Column | str) -> Column:
    """Aggregate the distinct dates as epoch days, which avoid the year limits of Python dates."""
    return F.collect_set(F.unix_date(date_col))


def is_in_epoch_days(date_col: str, epoch_days: Iterable[int]) -> Column:
    """Return true if the date is among the days from :func:`collect_epoch_days`. Supports partition pruning."""
    return F.col(date_col).isin(
        [F.expr(f"date_from_unix_date({day})") for day in epoch_days]
    )


def utc_hour(instant: Column | str) -> Column:
    return F.pmod(floor_div(F.unix_seconds(instant), HOUR), F.lit(24)).cast("int")


def format_instant(instant: Column | str, quote: str = "") -> Column:
    """Format a timestamp for JSON, as in ``2015-05-01 13:05:00``. Fractional seconds are truncated.

    ``date_format`` is faster, but uses the session time zone. The optimizer eliminates the unused branch.
    """
    since_epoch = F.expr("INTERVAL 1 SECOND") * F.unix_seconds(instant)
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.when(
        F.expr("current_timezone() IN ('UTC', 'Etc/UTC', 'GMT')"),
        F.date_format(instant, f"{quote}yyyy-MM-dd HH:mm:ss{quote}"),
    ).otherwise(F.concat(F.lit(quote), timestamp_ntz.cast("string"), F.lit(quote)))


def format_rfc3339(instant: Column | str) -> Column:
    """Format a timestamp for message envelopes, as in ``2015-05-01T13:05:00+00:00``."""
    return F.concat(
        F.replace(format_instant(instant), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )


def is_datetime(text: Column | str, pattern: str = "yyyy-M-d H:m:s") -> Column:
    """Return true if the string is a valid timestamp matching ``pattern``, otherwise false (including for null)."""
    return F.try_to_timestamp(text, F.lit(pattern)).isNotNull()


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def _parse_as_utc(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def parse_instant(text: Column) -> Column:
    """Parse a UTC timestamp in the exact format of :func:`format_instant`, returning null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), _parse_as_utc(text)
    )


def parse_lenient_instant(text: Column) -> Column:
    """Parse a loosely formatted timestamp, returning null if invalid.

    Zero padding is optional, ``T`` may separate date and time, and ``UTC``, ``Z`` or an offset may follow.
    The time zone defaults to UTC.
    """
    return F.when(
        text.rlike(rf"\A{_LENIENT_INSTANT_PATTERN}\z"), _parse_as_utc(text)
    ).when(
        text.rlike(rf"\A{_LENIENT_INSTANT_PATTERN}{_ZONE_PATTERN}\z"),
        text.try_cast("timestamp"),
    )
