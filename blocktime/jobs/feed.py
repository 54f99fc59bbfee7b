"""Feed job: publish a time range of stored events, one feed per event type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from blocktime.errors import JobSetupError
from blocktime.functions.instants import parse_lenient_instant
from blocktime.operators.events import feed_messages
from blocktime.operators.frames import single_row_df
from blocktime.runtime import job_settings
from blocktime.sources.bus import Bus, FileBus

# Sentinel for an open-ended range, in microseconds since the epoch (over 100,000 years).
_UNBOUNDED_MICROS = 2**62


def _parse_epoch_micros(spark: SparkSession, text: str) -> int:
    (micros,) = (
        single_row_df(spark)
        .select(F.unix_micros(parse_lenient_instant(F.lit(text).cast("string"))))
        .first()
    )
    if micros is None:
        raise JobSetupError(f"{text!r} is not a time like '2015-05-01 00:00:00 UTC'")
    return micros


def _time_range_from_micros(
    start_micros: int, end_micros: int
) -> tuple[Column, Column]:
    if start_micros > end_micros:
        raise JobSetupError("the time range starts after its end")
    return F.timestamp_micros(F.lit(start_micros)), F.timestamp_micros(
        F.lit(end_micros)
    )


def parse_time(spark: SparkSession, text: str) -> Column:
    """A text such as ``2015-05-01 00:00:00 UTC`` as a timestamp constant. Refuses what does not parse."""
    return F.timestamp_micros(F.lit(_parse_epoch_micros(spark, text)))


def parse_time_range(
    spark: SparkSession, start: str, end: str
) -> tuple[Column, Column]:
    """Parse both bounds of a range as in :func:`parse_time`. Raise if ``start`` is after ``end``."""
    return _time_range_from_micros(
        _parse_epoch_micros(spark, start), _parse_epoch_micros(spark, end)
    )


def export_feed(
    spark: SparkSession, event_table: str, start: str, end: str, bus: Bus
) -> None:
    """Publish the events of completed flights from ``start`` (inclusive) to ``end`` (exclusive)."""
    time_range = parse_time_range(spark, start, end)
    with job_settings(spark):
        bus.publish(feed_messages(spark.table(event_table), *time_range))


def publish_range(
    spark: SparkSession,
    event_table: str,
    start: str | None,
    end: str | None,
    bus: FileBus,
) -> None:
    """Like :func:`export_feed`, but append to a live bus; see :meth:`FileBus.append`. None means unbounded."""
    start_ts, end_ts = _time_range_from_micros(
        -_UNBOUNDED_MICROS if start is None else _parse_epoch_micros(spark, start),
        _UNBOUNDED_MICROS if end is None else _parse_epoch_micros(spark, end),
    )
    with job_settings(spark):
        bus.append(feed_messages(spark.table(event_table), start_ts, end_ts), start_ts)
