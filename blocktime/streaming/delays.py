"""Mean delays per airport over a one-hour window that slides every five minutes, and delay alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import StreamOptions, Tables
from blocktime.functions.instants import add_seconds, floor_time
from blocktime.jobs.delay_table import append_windows, require_delay_table
from blocktime.operators.delays import (
    DELAY_FIELDS,
    SLIDE_SECONDS,
    sliding_window,
    delay_statistics_columns,
    totals_of_events,
    merge_delay_totals,
)
from blocktime.schemas import DELAY_TOTALS, GATE_EVENT_TYPES
from blocktime.sources.bus import Bus
from blocktime.streaming.intake import intake_output
from blocktime.streaming.runner import (
    SHIFTED_TIME,
    STATE_ON_DISK,
    Output,
    Subscription,
    append_to,
    unshift_time,
)

DEFAULT_ALERT_MINUTES = 30.0


def _with_open_windows(subscription: Subscription) -> DataFrame:
    """Return valid messages, each assigned to the windows that contain ``counts_from`` and start by ``last_start``."""
    messages = subscription.usable(DELAY_FIELDS).withColumns(
        {
            "counts_from": floor_time(
                F.greatest("notify_time", subscription.closed_until()), SLIDE_SECONDS
            ),
            "last_start": floor_time("notify_time", SLIDE_SECONDS),
        }
    )
    if subscription.options.idle_timeout is None:
        return messages
    # An idle timeout may close any number of a message's windows before it is read, so emit one row per window.
    return (
        messages.select("*", sliding_window("counts_from"))
        .filter(F.col("window.start") <= F.col("last_start"))
        .withColumns(
            {
                "counts_from": add_seconds("window.end", -SLIDE_SECONDS),
                "last_start": F.col("window.start"),
            }
        )
        .drop("window")
    )


def closed_windows(subscription: Subscription) -> DataFrame:
    """Emit delay statistics once per airport and ``window`` (in shifted time), when the window closes.

    Messages are windowed by envelope timestamp. A late message still counts in whichever of its twelve windows
    remain open. Messages with the same open windows are pre-aggregated, and only these partial aggregates are
    expanded into the sliding windows, when the earliest of those windows closes.
    """
    slice_window = F.window(SHIFTED_TIME, f"{SLIDE_SECONDS} seconds").alias("slice")
    return (
        subscription.with_watermark(_with_open_windows(subscription), "counts_from")
        .groupBy("airport", "last_start", slice_window)
        .agg(*totals_of_events())
        .select("airport", "last_start", *DELAY_TOTALS, sliding_window("slice"))
        .filter(unshift_time("window.start") <= F.col("last_start"))
        .groupBy("airport", "window")
        .agg(*merge_delay_totals())
        .select("airport", "window", *delay_statistics_columns())
    )


def _delay_output(subscription: Subscription, table: str) -> Output:
    require_delay_table(subscription.spark, table)
    windows = (
        closed_windows(subscription)
        .withColumn("window_start", unshift_time("window.start"))
        .drop("window")
    )
    return Output(
        "delays",
        windows,
        lambda batch, batch_id: append_windows(batch, table, batch_id),
        STATE_ON_DISK,
    )


def run_delay_job(
    spark: SparkSession, bus: Bus, tables: Tables, options: StreamOptions
) -> None:
    """Archive departures and arrivals, quarantine invalid messages, and append closed windows."""
    subscription = Subscription(spark, bus, GATE_EVENT_TYPES, options)
    subscription.run(
        intake_output(subscription, tables), _delay_output(subscription, tables.delays)
    )


def _missed_output(subscription: Subscription, table: str) -> Output:
    append = append_to(subscription.spark, table)

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        late_df = batch.select("*", sliding_window("notify_time")).filter(
            F.col("window.end") <= F.col("closed_until")
        )
        per_window = late_df.groupBy(
            "airport", F.col("window.start").alias("window_start")
        )
        append(per_window.agg(F.count("*").alias("dropped_late")), batch_id)

    df = subscription.usable().select(
        "airport", "notify_time", subscription.closed_until().alias("closed_until")
    )
    return Output(
        "missed",
        df.filter(floor_time("closed_until", SLIDE_SECONDS) > F.col("notify_time")),
        write_batch,
    )


def run_delay_windows(
    spark: SparkSession,
    bus: Bus,
    table: str,
    options: StreamOptions,
    missed_table: str | None = None,
) -> None:
    """Append each closed window to the delay table, without archiving the messages.

    ``missed_table`` records, per micro-batch, how many messages were published too late for each window. Its
    totals equal what a repair would recover, provided the bus delivers messages in publish order.
    """
    subscription = Subscription(spark, bus, GATE_EVENT_TYPES, options)
    missed_outputs = (
        [_missed_output(subscription, missed_table)] if missed_table else []
    )
    subscription.run(_delay_output(subscription, table), *missed_outputs)


def run_delay_alerts(
    spark: SparkSession,
    bus: Bus,
    table: str,
    options: StreamOptions,
    threshold: float = DEFAULT_ALERT_MINUTES,
) -> None:
    """Append one alert per series of consecutive windows whose mean departure delay is at least ``threshold``.

    Breaching windows one slide apart are merged into a session window, which is written when it closes. Open
    sessions are kept in the query's state, so they survive a restart.
    """
    subscription = Subscription(spark, bus, GATE_EVENT_TYPES, options)
    alerts = (
        closed_windows(subscription)
        .withColumn("window_end", unshift_time("window.end"))
        .filter(F.col("avg_dep_delay") >= threshold)
        .groupBy("airport", F.session_window("window", f"{SLIDE_SECONDS} seconds"))
        .agg(
            F.min("window_end").alias("raised_at"),
            F.max("window_end").alias("last_bad_at"),
            F.count("*").alias("bad_windows"),
            F.max("avg_dep_delay").alias("peak_avg_dep_delay"),
        )
        .drop("session_window")
    )
    subscription.run(Output("alerts", alerts, append_to(spark, table), STATE_ON_DISK))
