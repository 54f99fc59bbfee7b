"""Validation of local ``HHMM`` times and their conversion to timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blocktime.functions.instants import DAY, add_seconds

MORNING, MIDDAY, EVENING = DAY_PARTS = ("morning", "midday", "evening")


def is_hhmm(local_time: Column | str) -> Column:
    """Return true for exactly four ASCII digits, otherwise false (including for null). The range is not checked."""
    return F.coalesce(F.rlike(local_time, F.lit(r"\A[0-9]{4}\z")), F.lit(False))


def day_part(time_col: str) -> Column:
    """Bucket a valid ``HHMM`` time into morning (before 1100), midday (through 1659) or evening."""
    return (
        F.when(F.col(time_col) < "1100", MORNING)
        .when(F.col(time_col) <= "1659", MIDDAY)
        .otherwise(EVENING)
    )


def hhmm_to_instant(
    date_col: str, time_col: str, utc_offset: Column | int = 0
) -> Column:
    """Convert a local date and ``HHMM`` time, ``utc_offset`` seconds ahead of UTC, to a timestamp.

    The time is treated as a duration since the start of the date, so ``2400`` is the following midnight.
    Returns null if the time is not in ``HHMM`` format or the offset is null.
    """
    hhmm = F.when(is_hhmm(time_col), F.col(time_col).cast("int"))
    # Equivalent to 3600 * HH + 60 * MM, given hhmm = 100 * HH + MM.
    seconds_since_midnight = hhmm * 36 + hhmm % 100 * 24
    return F.timestamp_seconds(
        F.unix_date(date_col).cast("bigint") * DAY - utc_offset + seconds_since_midnight
    )


def roll_overnight(instant: Column, departure: Column) -> Column:
    """Add one day to a timestamp that precedes the departure. Leave it unchanged if the departure is null."""
    return F.when(instant < departure, add_seconds(instant, DAY)).otherwise(instant)
