"""Live airport board: one row per airport, with delay statistics for its most recent hour of traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.config import StreamOptions
from blocktime.functions.instants import add_seconds, floor_time
from blocktime.operators.delays import (
    DELAY_FIELDS,
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    delay_statistics_columns,
    totals_of_events,
    merge_delay_totals,
)
from blocktime.schemas import DELAY_TOTALS, GATE_EVENT_TYPES
from blocktime.sources.bus import Bus
from blocktime.sources.tables import TableUpdater, require_tables
from blocktime.streaming.runner import Output, Subscription

_SLICE_COLUMNS = ("last_notify_time", *DELAY_TOTALS)


def update_board(board: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge a batch of valid messages into the board and return the result.

    Each row stores partial aggregates for up to twelve five-minute slices in its window. The window only moves
    forward, so older slices can be dropped, and a late message is merged into its slice.
    """
    new_slices = messages.groupBy(
        "airport", floor_time("notify_time", SLIDE_SECONDS)
    ).agg(F.max("notify_time").alias("last_notify_time"), *totals_of_events())
    merge_aggs = [
        F.max("last_notify_time").alias("last_notify_time"),
        *merge_delay_totals(),
    ]
    latest_slice = F.max("slice_start").over(Window.partitionBy("airport"))
    return (
        new_slices.select("airport", *_SLICE_COLUMNS)
        .unionByName(board.select("airport", F.inline("slices")))
        .groupBy(
            "airport",
            floor_time("last_notify_time", SLIDE_SECONDS).alias("slice_start"),
        )
        .agg(*merge_aggs)
        .withColumn(
            "window_start", add_seconds(latest_slice, SLIDE_SECONDS - WINDOW_SECONDS)
        )
        .filter(F.col("slice_start") >= F.col("window_start"))
        .groupBy("airport", "window_start")
        .agg(*merge_aggs, F.collect_list(F.struct(*_SLICE_COLUMNS)).alias("slices"))
        .select(
            "airport",
            "window_start",
            *delay_statistics_columns(),
            "last_notify_time",
            "slices",
        )
    )


def run_airport_board(
    spark: SparkSession, bus: Bus, table: str, options: StreamOptions
) -> None:
    """Keep the board in ``table`` up to date. The last micro-batch ID is stored to make retries idempotent."""
    require_tables(spark, table)

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        updater = TableUpdater(
            batch.sparkSession, table, f"{options.checkpoint}/journal"
        )
        board = updater.read()
        if board.filter(F.col("batch_id") == batch_id).isEmpty():
            updater.replace_partitions(
                update_board(board, batch).withColumn("batch_id", F.lit(batch_id))
            )

    subscription = Subscription(spark, bus, GATE_EVENT_TYPES, options)
    required_columns = (
        "airport",
        "notify_time",
        "event_type",
        "event_time",
        *DELAY_FIELDS,
    )
    subscription.run(
        Output(
            "board",
            subscription.usable(DELAY_FIELDS).select(*required_columns),
            write_batch,
        )
    )
