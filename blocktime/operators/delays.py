"""Delay statistics per airport over a one-hour sliding window.

Windows are half-open, epoch-aligned and slide every five minutes, so each event belongs to twelve of
them. Statistics are stored as mergeable partial aggregates. A batch therefore pre-aggregates each
five-minute slice once and explodes the slices, not the events, into their windows. Even a hot airport
key shuffles only one row per slice and task.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.functions.instants import DAY, HOUR, MINUTE, floor_div, floor_time
from blocktime.functions.predicates import is_completed
from blocktime.schemas import ARRIVED, DELAY_TOTALS, DEPARTED, GATE_EVENT_TYPES

WINDOW_SECONDS = HOUR
SLIDE_SECONDS = 5 * MINUTE

# Payload fields needed for the statistics, in addition to those present in every valid message.
DELAY_FIELDS = ("dep_delay", "arr_delay")


@cache
def event_airport() -> Column:
    """Return the airport an event is attributed to: the origin for departures, otherwise the destination."""
    return F.when(F.col("event_type") == DEPARTED, F.col("origin")).otherwise(
        F.col("dest")
    )


def gate_events(events: DataFrame) -> DataFrame:
    """Keep the gate events of completed flights, matching the streaming job's feed, and add ``airport``."""
    is_eligible = is_completed() & F.col("event_type").isin(*GATE_EVENT_TYPES)
    return events.filter(is_eligible).withColumn("airport", event_airport())


def sliding_window(time_column: str) -> Column:
    return F.window(
        time_column, f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )


@cache
def totals_of_events() -> tuple[Column, ...]:
    """Return expressions that aggregate events to ``DELAY_TOTALS``, ignoring departure delays repeated on arrivals."""
    arr_delay = F.when(
        F.col("event_type") == ARRIVED, F.col("arr_delay").cast("double")
    )
    dep_delay = F.when(
        F.col("event_type") == DEPARTED, F.col("dep_delay").cast("double")
    )
    return (
        F.sum(arr_delay).alias("arr_delay_sum"),
        F.count(arr_delay).alias("arr_delay_count"),
        F.sum(dep_delay).alias("dep_delay_sum"),
        F.count(dep_delay).alias("dep_delay_count"),
        F.count("*").alias("num_flights"),
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
    )


def merge_delay_totals() -> list[Column]:
    """Return aggregate expressions that merge rows of ``DELAY_TOTALS``."""
    agg_functions = {"start_time": F.min, "end_time": F.max}
    return [agg_functions.get(name, F.sum)(name).alias(name) for name in DELAY_TOTALS]


def delay_statistics_columns() -> list[Column]:
    """Return the published statistics columns, derived from ``DELAY_TOTALS``.

    ``num_flights`` counts events, with or without a delay. ``start_time`` and ``end_time`` are the earliest
    and latest event times, not the window bounds.
    """
    return [
        F.try_divide("arr_delay_sum", "arr_delay_count").alias("avg_arr_delay"),
        F.try_divide("dep_delay_sum", "dep_delay_count").alias("avg_dep_delay"),
        F.col("num_flights"),
        F.col("start_time"),
        F.col("end_time"),
    ]


def delay_windows(events: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Compute delay statistics per ``airport`` and non-empty window for a batch of events.

    Slices are repartitioned by airport and the one or two days on which their windows start, and only then
    exploded into windows, so the twelve copies are never shuffled.
    """
    last_start = F.col("slice_start")
    day = F.col("day")
    first_start = last_start - (WINDOW_SECONDS - SLIDE_SECONDS)
    days = F.sequence(floor_div(first_start, DAY), floor_div(last_start, DAY))
    window_starts = F.sequence(
        F.greatest(first_start, day * DAY),
        F.least(last_start, (day + 1) * DAY - SLIDE_SECONDS),
        F.lit(SLIDE_SECONDS),
    )
    return (
        events.groupBy(
            "airport",
            F.unix_seconds(floor_time(time_column, SLIDE_SECONDS)).alias("slice_start"),
        )
        .agg(*totals_of_events())
        .withColumn("day", F.explode(days))
        .repartition("airport", "day")
        .withColumn("start", F.explode(window_starts))
        .groupBy("airport", "day", "start")
        .agg(*merge_delay_totals())
        .select(
            "airport",
            F.timestamp_seconds("start").alias("window_start"),
            *delay_statistics_columns(),
        )
    )
