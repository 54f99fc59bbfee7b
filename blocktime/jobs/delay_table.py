"""Writers for the delay table: streaming, historical backfill, and repair of events the stream missed.

All three use the same upsert rule: the table has one row per airport and window, and a row is only replaced by
one with a higher event count. They can therefore run in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import Tables
from blocktime.functions.instants import (
    add_seconds,
    collect_epoch_days,
    is_in_epoch_days,
    utc_date,
)
from blocktime.jobs.feed import parse_time_range
from blocktime.operators.correction import assess_flights, corrected_flights
from blocktime.operators.delays import (
    DELAY_FIELDS,
    WINDOW_SECONDS,
    delay_windows,
    gate_events,
)
from blocktime.operators.events import flight_events
from blocktime.operators.messages import parse_messages, filter_valid_messages
from blocktime.operators.zones import ZoneLookup
from blocktime.runtime import cached, checkpoint_reliably, job_settings
from blocktime.schemas import DELAY_WINDOW, GATE_EVENT_TYPES
from blocktime.sources.bus import Bus
from blocktime.sources.layouts import DELAYS
from blocktime.sources.tables import (
    TableUpdater,
    append_batch,
    clustered_for,
    read_table,
    replace_where,
    require_partitioned,
)

# Batch ids that distinguish backfill and repair rows from those written by the streaming job.
BACKFILL_BATCH = "backfill"
REPAIR_BATCH = "repair"

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

_WINDOW_KEY = ["airport", "window_start"]


def compute_windows_from_flights(flights: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Compute the same delay windows as the correction, feed and streaming jobs, without the JSON round trip."""
    corrected = corrected_flights(assess_flights(flights, zones))
    return delay_windows(
        gate_events(flight_events(corrected, GATE_EVENT_TYPES, with_payload=False))
    )


def compute_windows_from_messages(messages: DataFrame) -> DataFrame:
    """Compute delay windows from a batch of bus messages, without dropping late data."""
    gate_messages = messages.filter(F.col("event_type").isin(*GATE_EVENT_TYPES))
    return delay_windows(
        filter_valid_messages(parse_messages(gate_messages, DELAY_FIELDS)),
        "notify_time",
    )


def _read_existing_windows(windows: DataFrame, table: str) -> DataFrame:
    (epoch_days,) = windows.agg(collect_epoch_days(utc_date("window_start"))).first()
    return (
        TableUpdater.of(windows.sparkSession, table)
        .read()
        .filter(is_in_epoch_days("window_date", epoch_days))
    )


def merge_windows(windows: DataFrame, table: str, batch_id: str) -> DataFrame:
    """Upsert windows into the delay table and return their keys with ``action`` and ``recovered``.

    A window is ``inserted`` under ``batch_id`` if it is new, ``updated`` if its event count exceeds the existing
    row's, and otherwise ``kept``. ``recovered`` is the increase in the event count. No rows are deleted, and
    only partitions containing a changed window are rewritten. ``windows`` is evaluated twice.
    """
    existing = _read_existing_windows(windows, table)
    partition_key = F.struct("batch_id", "window_date")
    existing_counts = existing.select(
        *_WINDOW_KEY, "batch_id", F.col("num_flights").alias("counted")
    )
    recovered = F.greatest(F.col("num_flights") - F.zeroifnull("counted"), F.lit(0))
    action = (
        F.when(F.col("counted").isNull(), INSERTED)
        .when(recovered > 0, UPDATED)
        .otherwise(KEPT)
    )
    classified = checkpoint_reliably(
        windows.join(existing_counts, _WINDOW_KEY, "left").select(
            *DELAY_WINDOW,
            F.when(action == INSERTED, batch_id)
            .otherwise(F.col("batch_id"))
            .alias("batch_id"),
            utc_date("window_start").alias("window_date"),
            action.alias("action"),
            recovered.alias("recovered"),
        )
    )
    upserts = classified.filter(F.col("action") != KEPT).drop("action", "recovered")
    affected_partitions = upserts.select(partition_key.alias("touched")).distinct()
    partition_rows = existing.join(
        affected_partitions, partition_key == F.col("touched"), "left_semi"
    )
    unchanged = partition_rows.join(
        upserts.select(_WINDOW_KEY), _WINDOW_KEY, "left_anti"
    )
    merged = unchanged.unionByName(upserts, allowMissingColumns=True)
    TableUpdater.of(windows.sparkSession, table).replace_partitions(merged)
    return classified.select(*_WINDOW_KEY, "action", "recovered")


def append_windows(windows: DataFrame, table: str, batch_id: str) -> None:
    """Append a micro-batch's windows, or upsert them if another writer has rows for the same dates."""
    is_same_writer = (
        F.col("batch_id").startswith(batch_id.rpartition("-")[0]).eqNullSafe(True)
    )
    with cached(windows):
        if _read_existing_windows(windows, table).filter(~is_same_writer).isEmpty():
            append_batch(windows, table, batch_id)
        else:
            merge_windows(windows, table, batch_id)


def backfill_delays(spark: SparkSession, tables: Tables, zones: ZoneLookup) -> None:
    """Overwrite any previous backfill with windows from all raw flights, upserting those stored by other writers."""
    table = require_delay_table(spark, tables.delays)
    is_backfill = F.col("batch_id").eqNullSafe(BACKFILL_BATCH)
    with job_settings(spark), cached(
        compute_windows_from_flights(spark.table(tables.flights), zones)
    ) as windows:
        other_keys = checkpoint_reliably(
            TableUpdater.of(spark, table)
            .read()
            .filter(~is_backfill)
            .select(_WINDOW_KEY)
        )
        backfill_rows = windows.join(other_keys, _WINDOW_KEY, "left_anti").withColumn(
            "batch_id", F.lit(BACKFILL_BATCH)
        )
        replace_where(clustered_for(backfill_rows, table), table, is_backfill)
        if not other_keys.isEmpty():
            merge_windows(
                windows.join(other_keys, _WINDOW_KEY, "left_semi"),
                table,
                BACKFILL_BATCH,
            )


def repair_delays(
    spark: SparkSession,
    bus: Bus,
    table: str,
    time_range: tuple[str, str] | None = None,
    drained: bool = False,
) -> DataFrame:
    """Recompute windows from bus messages, including late ones, and upsert them with :func:`merge_windows`.

    If ``time_range`` is given, only windows starting within it are recomputed. Windows after the last one the
    stream closed are skipped unless the stream is ``drained``. Counts never decrease, so this is safe even if
    the bus no longer retains old messages.
    """
    require_delay_table(spark, table)
    with job_settings(spark):
        messages, window_filter, start_micros = (
            bus.history(spark),
            F.lit(True),
            F.unix_micros("window_start"),
        )
        if time_range:
            start, end = parse_time_range(spark, *time_range)
            messages = messages.filter(
                F.col("notify_time").between(start, add_seconds(end, WINDOW_SECONDS))
            )
            window_filter = (F.col("window_start") >= start) & (
                F.col("window_start") < end
            )
        if not drained:
            streamed = read_table(spark, table).filter(
                ~F.col("batch_id").isin(BACKFILL_BATCH, REPAIR_BATCH)
            )
            window_filter &= start_micros <= F.lit(
                streamed.agg(F.max(start_micros)).first()[0]
            )
        with cached(
            compute_windows_from_messages(messages).filter(window_filter)
        ) as windows:
            return merge_windows(windows, table, REPAIR_BATCH)


def require_delay_table(spark: SparkSession, table: str) -> str:
    for column in DELAYS.partitioned_by:
        require_partitioned(spark, table, by=column)
    return table
