"""Plans that run each streaming job to completion on a dataset's recorded input and return the final table."""

import math
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import JobConfig, Mode, StreamOptions, Until
from blocktime.jobs.delay_table import repair_delays
from blocktime.jobs.feed import export_feed, parse_time, publish_range
from blocktime.jobs.locations import load_zones
from blocktime.jobs.main import run
from blocktime.jobs.retention import compute_daily_statistics, expire_events
from blocktime.models.arrivals import fit_arrival_delay
from blocktime.operators.delays import WINDOW_SECONDS
from blocktime.plans.batch import (
    FEED_END,
    FEED_START,
    FILE_DELIVERIES,
    correction_config,
)
from blocktime.plans.dataset import Workspace
from blocktime.schemas import DELAY_WINDOW, GATE_EVENT_TYPES
from blocktime.sources import layouts, storage
from blocktime.sources.bus import Bus, FileBus
from blocktime.sources.files import PADDED_LINE_FEED
from blocktime.sources.tables import read_table
from blocktime.streaming.accuracy import prediction_scores, run_prediction_accuracy
from blocktime.streaming.board import run_airport_board
from blocktime.streaming.dedup import run_message_dedup
from blocktime.streaming.delays import run_delay_alerts, run_delay_windows
from blocktime.streaming.flight_files import run_flight_files
from blocktime.streaming.hourly import run_feed_health, run_taxi_quantiles
from blocktime.streaming.intake import run_archive, run_dead_letters, run_recorder
from blocktime.streaming.pairing import run_flight_pairing
from blocktime.streaming.prediction import run_arrival_prediction
from blocktime.streaming.sessions import run_airport_sessions
from blocktime.streaming.status import current_status, run_flight_status

IDLE_CHANNEL_LATENESS = timedelta(minutes=1)
IDLE_CHANNEL_TIMEOUT = timedelta(minutes=5)
MESSAGE_DELIVERIES = 4
EXPIRY_CUTOFFS = "2015-06-02 00:00:00 UTC", "2015-06-04 00:00:00 UTC"

_WINDOW_KEY = ["airport", "window_start"]
_SingleTableJob = Callable[[SparkSession, Bus, str, StreamOptions], None]


def _replay(
    workspace: Workspace, job: _SingleTableJob, layout: layouts.Layout, **options
) -> DataFrame:
    table = workspace.table("output", layout)
    job(workspace.spark, workspace.data.bus(), table, workspace.replay(**options))
    return workspace.rows(table)


def stream_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full delay job, including the archive and dead-letter sinks, and return the delay table."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables(**layouts.STREAMING_LAYOUTS)
    run(
        spark,
        JobConfig(
            Mode.STREAMING, tables, bus=workspace.data.bus(), stream=workspace.replay()
        ),
    )
    return workspace.rows(tables.delays)


def flights_to_delay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the correction, feed and delay jobs in sequence, and return the delay table."""
    workspace = Workspace(spark, data_dir)
    config = correction_config(workspace, **layouts.STREAMING_LAYOUTS)
    bus = FileBus(workspace.path("feeds"))
    run(spark, config)
    export_feed(spark, config.tables.events, FEED_START, FEED_END, bus)
    run(spark, replace(config, mode=Mode.STREAMING, bus=bus, stream=workspace.replay()))
    return workspace.rows(config.tables.delays)


def stream_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed archive of all valid departure and arrival events."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables(
        archive=layouts.ARCHIVE, dead_letters=layouts.DEAD_LETTERS
    )
    run_archive(spark, workspace.data.bus(), tables, workspace.replay())
    return workspace.rows(tables.archive).drop("event_date")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid messages from all channels with their rejection reasons."""
    return _replay(Workspace(spark, data_dir), run_dead_letters, layouts.DEAD_LETTERS)


def stream_delays_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay table with zero allowed lateness: each window drops messages published after its end."""
    return _replay(
        Workspace(spark, data_dir),
        run_delay_windows,
        layouts.DELAYS,
        allowed_lateness=timedelta(0),
    )


def _split_by_publish_order(messages: DataFrame, deliveries: int) -> list[DataFrame]:
    """Split messages by publish time into consecutive batches of roughly equal size."""
    publish_secs = F.unix_seconds("publish_time")
    (quantiles,) = messages.agg(
        F.percentile_approx(
            publish_secs, [i / deliveries for i in range(1, deliveries)]
        )
    ).first()
    bounds = [-math.inf, *(quantiles or ()), math.inf]
    return [
        messages.filter((publish_secs > lower) & (publish_secs <= upper))
        for lower, upper in pairwise(bounds)
    ]


def stream_delays_idle_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay table with one minute of allowed lateness and a five-minute idle channel timeout.

    Messages are delivered in four batches, in publish order. ``dropped_late`` counts the late messages dropped
    from a window; a window with only late messages has ``num_flights`` 0. ``published_without`` names the channel
    that had not yet reached the window's end when the window was emitted.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.table("delays", layouts.DELAYS)
    missed_table = workspace.table("missed", layouts.MISSED)
    bus = FileBus(workspace.path("bus"))
    lagging_channel = F.when(F.lit(False), "")
    options = workspace.replay(
        allowed_lateness=IDLE_CHANNEL_LATENESS, idle_timeout=IDLE_CHANNEL_TIMEOUT
    )
    messages = workspace.data.read("feed_messages").filter(
        F.col("event_type").isin(*GATE_EVENT_TYPES)
    )
    for batch in _split_by_publish_order(messages, MESSAGE_DELIVERIES):
        batch.write.mode("append").parquet(bus.path)
        run_delay_windows(
            spark, bus, table, replace(options, until=Until.CAUGHT_UP), missed_table
        )
        (last_batch_id,) = read_table(spark, table).agg(F.max("batch_id")).first()
        lagging_channel = lagging_channel.when(
            F.col("batch_id") <= F.lit(last_batch_id),
            _lagging_channel(bus.history(spark)),
        )
    run_delay_windows(spark, bus, table, options, missed_table)
    late_counts = (
        workspace.rows(missed_table)
        .groupBy(_WINDOW_KEY)
        .agg(F.sum("dropped_late").alias("dropped_late"))
    )
    emitted_windows = read_table(spark, table).select(
        *DELAY_WINDOW, lagging_channel.alias("published_without")
    )
    return emitted_windows.join(late_counts, _WINDOW_KEY, "full").fillna(
        0, ["num_flights", "dropped_late"]
    )


def _lagging_channel(messages: DataFrame) -> Column:
    """Return a column naming the slowest channel if its latest publish time precedes the window's end, else null."""
    max_publish_times = dict(
        messages.groupBy("event_type")
        .agg(F.max(F.unix_seconds("publish_time")))
        .collect()
    )
    publish_time, slowest_channel = min(
        (max_publish_times.get(channel, -math.inf), channel)
        for channel in GATE_EVENT_TYPES
    )
    return F.when(
        F.unix_seconds("window_start") + WINDOW_SECONDS > publish_time, slowest_channel
    )


def delay_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream with zero allowed lateness, repair the delay table, and return it joined with the repair report."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("delays", layouts.DELAYS)
    bus = workspace.data.bus()
    run_delay_windows(
        spark, bus, table, workspace.replay(allowed_lateness=timedelta(0))
    )
    report = repair_delays(spark, bus, table, drained=True)
    return workspace.rows(table).join(report, _WINDOW_KEY, "left")


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per continuous period in which an airport's hourly mean departure delay is at least 30 minutes."""
    return _replay(Workspace(spark, data_dir), run_delay_alerts, layouts.ALERTS)


def stream_airport_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport board, which holds the latest one-hour traffic window for each airport."""
    return _replay(
        Workspace(spark, data_dir), run_airport_board, layouts.AIRPORT_BOARD
    ).drop("slices")


def stream_airport_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's session windows, split on inactivity gaps longer than 30 minutes."""
    return _replay(Workspace(spark, data_dir), run_airport_sessions, layouts.SESSIONS)


def stream_flight_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each departure joined to its arrival, or marked overdue if unmatched."""
    return _replay(Workspace(spark, data_dir), run_flight_pairing, layouts.OUTCOMES)


def stream_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most advanced status that each flight has reached."""
    status_updates = _replay(
        Workspace(spark, data_dir), run_flight_status, layouts.FLIGHT_STATUS
    )
    return current_status(status_updates).drop("publish_time", "message_id", "channel")


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed, with redelivered and republished messages removed."""
    deduplicated = _replay(
        Workspace(spark, data_dir), run_message_dedup, layouts.CLEANED_FEED
    )
    return deduplicated.select("event_type", "notify_time", "event_data")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, redelivery, invalid message and lag metrics per channel and hour."""
    return _replay(Workspace(spark, data_dir), run_feed_health, layouts.FEED_HEALTH)


def stream_taxi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxi-out time quantiles per origin and hour."""
    return _replay(
        Workspace(spark, data_dir), run_taxi_quantiles, layouts.TAXI_QUANTILES
    )


def stream_arrival_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the flights, then predict the arrival delay for every take-off event on the bus."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("predictions", layouts.PREDICTIONS)
    model_path = workspace.path("model")
    fit_arrival_delay(workspace.data.read("flights")).save(spark, model_path)
    run_arrival_prediction(
        spark, workspace.data.bus(), table, workspace.replay(), model_path
    )
    return workspace.rows(table).drop("publish_time")


def stream_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model and baseline error per carrier and day. The baseline uses the departure delay as its prediction."""
    workspace = Workspace(spark, data_dir)
    fit_arrival_delay(workspace.data.read("flights")).save(
        spark, workspace.path("model")
    )
    job = partial(run_prediction_accuracy, model_path=workspace.path("model"))
    return prediction_scores(_replay(workspace, job, layouts.PREDICTION_ERRORS))


def event_archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the messages in two batches, expire old events after each, and return the daily statistics."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables(
        archive=layouts.ARCHIVE, dead_letters=layouts.DEAD_LETTERS
    )
    totals_table = workspace.table("totals", layouts.DAILY_TOTALS)
    bus = FileBus(workspace.path("bus"))
    is_first_batch = F.col("publish_time") < parse_time(spark, EXPIRY_CUTOFFS[0])
    for batch_filter, cutoff in zip((is_first_batch, ~is_first_batch), EXPIRY_CUTOFFS):
        workspace.data.read("feed_messages").filter(batch_filter).write.mode(
            "append"
        ).parquet(bus.path)
        run_archive(spark, bus, tables, workspace.replay())
        expire_events(spark, tables.archive, totals_table, cutoff)
    return compute_daily_statistics(spark, tables.archive, totals_table)


def event_bus_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored events to one bus in three time ranges, and return the messages consumed by each read."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("received", layouts.RECEIVED)
    bus = FileBus(workspace.path("bus"))
    for start, end in pairwise((None, FEED_START, FEED_END, None)):
        publish_range(
            spark, workspace.data.table_name("stored_events"), start, end, bus
        )
        run_recorder(spark, bus, table, workspace.replay())
    read_no = F.substring_index("batch_id", "-", -1).cast("bigint") + 1
    received = read_table(spark, table).withColumnRenamed("event_type", "channel")
    return received.select(
        "channel", "message_id", "notify_time", "event_data", read_no.alias("read_no")
    )


def stream_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files in three micro-batches, and return the event table."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables(**layouts.INCREMENTAL_LOAD_LAYOUTS)
    zones = load_zones(
        spark,
        JobConfig(tables=tables, location_csv=workspace.text_file("location_lines")),
    )
    input_dir = workspace.delivery_folder()
    files_per_batch = math.ceil(storage.count_files(spark, input_dir) / FILE_DELIVERIES)
    options = StreamOptions(workspace.path("checkpoint"), Until.CAUGHT_UP)
    run_flight_files(
        spark, input_dir, zones, tables, options, files_per_batch, PADDED_LINE_FEED
    )
    return workspace.rows(tables.events)
