"""Shared query lifecycle and watermark handling for streaming jobs.

Watermarks follow the bus clock (``publish_time``), never event time alone, so a single message with a
far-future event time cannot cause all subsequent messages to be treated as late.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blocktime.config import StreamOptions, Until
from blocktime.functions.instants import DAY, add_seconds
from blocktime.operators.frames import single_row_df
from blocktime.operators.messages import parse_messages, filter_valid_messages
from blocktime.runtime import job_settings, session_settings
from blocktime.sources import storage
from blocktime.sources.bus import Bus
from blocktime.sources.tables import append_batch, require_partitioned

log = logging.getLogger(__name__)

# Use RocksDB for jobs whose state grows with the backlog, so state does not have to fit in the executor heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Sentinel in epoch seconds, thousands of years after any timestamp with a four-digit year.
_END_OF_TIME = 2**39

# Spark's initial watermark is the epoch, so it treats pre-epoch timestamps as late. Windows therefore use
# timestamps shifted forward by roughly ten thousand years. Shifting by whole days preserves window alignment.
SHIFTED_TIME = "shifted_time"
_SHIFT_SECONDS = 4_000_000 * DAY


class Output(NamedTuple):
    """A streaming query definition. ``write`` receives each micro-batch with an ID that is stable across retries."""

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, str], None]
    settings: Mapping[str, str] = {}


def append_to(spark: SparkSession, table: str) -> Callable[[DataFrame, str], None]:
    """Return a ``write`` callback for :class:`Output` that appends each batch to an existing table exactly once."""
    require_partitioned(spark, table, by="batch_id")
    return lambda batch_df, batch_id: append_batch(batch_df, table, batch_id)


def _start(output: Output, options: StreamOptions) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint cannot overwrite an old one's batches.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        output.write(batch_df, f"{query_id}-{batch_number:09d}")
        log.info("%s: wrote micro-batch %d", output.name, batch_number)

    writer = output.rows.writeStream.foreachBatch(write_batch)
    if options.until == Until.STOPPED:
        writer = writer.trigger(processingTime=as_interval(options.interval))
    else:
        writer = writer.trigger(availableNow=True)
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(options.state_partitions)}
        if options.state_partitions
        else {}
    )
    with session_settings(
        output.rows.sparkSession, {**output.settings, **shuffle_conf}
    ):
        return writer.option(
            "checkpointLocation", f"{options.checkpoint}/{output.name}"
        ).start()


def run_outputs(
    outputs: Sequence[Output],
    options: StreamOptions,
    on_interval: Callable[[], None] | None = None,
) -> list[StreamingQuery]:
    """Run the queries concurrently and return them after they terminate. If one fails, all are stopped."""
    with job_settings(outputs[0].rows.sparkSession), ExitStack() as stack:
        queries = []
        for output in outputs:
            queries.append(_start(output, options))
            stack.callback(queries[-1].stop)
        active_queries = queries
        while active_queries:
            poll_timeout = options.interval.total_seconds() / len(active_queries)
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(poll_timeout)
            ]
            if active_queries and on_interval:
                on_interval()
    return queries


def as_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def unshift_time(timestamp: Column | str) -> Column:
    """Convert a ``SHIFTED_TIME`` window boundary back to its actual timestamp."""
    return add_seconds(timestamp, -_SHIFT_SECONDS)


def _union(streams: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )


class Subscription:
    """A job's bus subscription, with one stream per channel and a clock that drives the watermark.

    The clock advances with the channels' publish times and with ticks that the job writes to its checkpoint
    directory: heartbeats while it runs, and a final far-future tick when it is drained.
    """

    def __init__(
        self,
        spark: SparkSession,
        bus: Bus,
        channels: Sequence[str],
        options: StreamOptions,
    ):
        self.spark, self.options = spark, options
        self._bus, self._channel_names = bus, channels
        self._channels = [bus.subscribe(spark, channel) for channel in channels]
        self._tick_folder: str | None = None

    def messages(self) -> DataFrame:
        """Return the union of raw messages from all subscribed channels."""
        messages_df = _union(self._channels)
        return (
            messages_df.repartition(self.options.parsing_tasks)
            if self.options.parsing_tasks
            else messages_df
        )

    def usable(self, fields: Iterable[str] = ()) -> DataFrame:
        """Return valid messages with their ``airport`` and the requested payload fields."""
        parsed_df = parse_messages(self.messages(), fields)
        return filter_valid_messages(parsed_df, self.options.strict).drop(
            "event_data", "reason"
        )

    def closed_until(self) -> Column:
        """Return the cutoff up to which windows had closed at publish time, or null if lateness is unbounded."""
        lateness = self.options.allowed_lateness
        return (
            F.lit(None).cast("timestamp")
            if lateness is None
            else _subtract_duration(F.col("publish_time"), lateness)
        )

    def in_time_for(self, window_column: str) -> Column:
        """Return whether a message was published before the window closed, regardless of micro-batch boundaries."""
        return F.coalesce(
            self.closed_until() < unshift_time(f"{window_column}.end"), F.lit(True)
        )

    def with_watermark(self, rows: DataFrame, time_column: str) -> DataFrame:
        """Derive the event-time column ``SHIFTED_TIME`` from ``time_column`` and watermark it by the bus clock.

        Spark uses the minimum watermark across a query's branches. Each channel's clock is an extra branch whose
        rows are dropped after updating the watermark, so the watermark never advances past any channel.
        """

        def shift_time(column_name: str) -> Column:
            return add_seconds(column_name, _SHIFT_SECONDS).alias(SHIFTED_TIME)

        self._tick_folder = f"{self.options.checkpoint}/ticks"
        storage.make_folder(self.spark, self._tick_folder)
        ticks_df = self.spark.readStream.schema("instant timestamp").parquet(
            self._tick_folder
        )
        watermark_delay = as_interval(self.options.allowed_lateness or timedelta(0))
        wrapped_df = rows.select(
            shift_time(time_column), F.struct("*").alias("message")
        )
        clock_dfs = [
            clock_df.select(shift_time("instant"))
            for clock_df in self._clocks(ticks_df)
        ]
        branches = [
            _union([wrapped_df, ticks_df.select(shift_time("instant"))]),
            *clock_dfs,
        ]
        watermarked_df = _union(
            branch.withWatermark(SHIFTED_TIME, watermark_delay) for branch in branches
        )
        # Drop clock rows with a generator. A filter, here or downstream, would be pushed below the watermarks.
        return watermarked_df.select(
            SHIFTED_TIME,
            F.inline(F.when(F.col("message").isNotNull(), F.array("message"))),
        )

    def _clocks(self, ticks_df: DataFrame) -> list[DataFrame]:
        """Return, for each channel, a stream of timestamps up to which it is considered complete."""
        if self.options.allowed_lateness is None:
            return [ticks_df]
        timeout = self.options.idle_timeout

        def get_progress(channel_df: DataFrame, lag: timedelta) -> DataFrame:
            return channel_df.select(
                _subtract_duration(F.col("publish_time"), lag).alias("instant")
            )

        def build_clock(channel_df: DataFrame) -> DataFrame:
            other_dfs = (
                []
                if timeout is None
                else [df for df in self._channels if df is not channel_df]
            )
            return _union(
                [
                    get_progress(channel_df, timedelta(0)),
                    ticks_df,
                    *(get_progress(df, timeout) for df in other_dfs),
                ]
            )

        return [build_clock(channel_df) for channel_df in self._channels]

    def _tick(self, timestamp: Column) -> None:
        with job_settings(self.spark):
            single_row_df(self.spark).select(timestamp.alias("instant")).write.mode(
                "append"
            ).parquet(self._tick_folder)

    def _heartbeat(self) -> None:
        self._tick(_subtract_duration(F.current_timestamp(), self.options.idle_timeout))

    def run(self, *outputs: Output) -> None:
        """Run the job's queries until the ``options.until`` stop condition is met."""
        options = self.options
        has_windows = self._tick_folder is not None
        if has_windows and options.allowed_lateness is not None:
            # Messages must be ordered across channels that share a clock, or they would be silently dropped.
            channel_names = self._channel_names
            for channel_group in (
                zip(channel_names) if options.idle_timeout is None else [channel_names]
            ):
                self._bus.require_order(self.spark, channel_group)
        if has_windows and options.until == Until.DRAINED:
            self._drain(outputs)
        else:
            heartbeat_enabled = (
                has_windows and options.heartbeat and options.until == Until.STOPPED
            )
            run_outputs(
                outputs, options, self._heartbeat if heartbeat_enabled else None
            )

    def _drain(self, outputs: Sequence[Output]) -> None:
        if self._bus.throttled:
            # Process the backlog first so the final tick is not read before messages in later micro-batches.
            run_outputs(outputs, self.options)
        self._tick(F.timestamp_seconds(F.lit(_END_OF_TIME)))
        for query in run_outputs(outputs, self.options):
            if any(
                operator.numRowsTotal > 0
                for operator in query.lastProgress.stateOperators
            ):
                raise RuntimeError(
                    "the job was drained, but some of its windows were not closed"
                )


def _subtract_duration(timestamp: Column, by: timedelta) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) - by // timedelta(microseconds=1)
    )
