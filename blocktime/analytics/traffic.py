"""Time-series analytics of airport traffic, computed from stored flight events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktime.functions.instants import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    ceil_time,
    floor_time,
    utc_date,
)
from blocktime.functions.predicates import all_not_null, is_completed
from blocktime.operators.delays import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    delay_windows,
    gate_events,
)
from blocktime.operators.frames import explode_records, prefix_columns
from blocktime.operators.running import running_sum, with_preceding_aggregates
from blocktime.runtime import broadcast_if_small
from blocktime.schemas import ARRIVED, DEPARTED, WHEELSOFF


def find_peak_windows(events: DataFrame) -> DataFrame:
    """Return the busiest one-hour sliding window per airport and UTC day, with its delays. Ties go to the earliest."""
    rank_window = Window.partitionBy("airport", "utc_date").orderBy(
        F.desc("num_flights"), "window_start"
    )
    return (
        delay_windows(gate_events(events))
        .withColumn("utc_date", utc_date("window_start"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(
            "airport",
            "utc_date",
            "window_start",
            "num_flights",
            "avg_dep_delay",
            "avg_arr_delay",
        )
    )


def enrich_departures_with_windows(events: DataFrame) -> DataFrame:
    """Join each departure to the most recently closed delay window at its origin and destination.

    These windows contain only earlier events, so their metrics can be used as features without data leakage.
    """
    gate_events_df = gate_events(events)
    windows = broadcast_if_small(
        delay_windows(gate_events_df).select(
            "airport",
            add_seconds("window_start", WINDOW_SECONDS).alias("window_end"),
            "num_flights",
            "avg_dep_delay",
            "avg_arr_delay",
        )
    )
    departures = gate_events_df.filter(F.col("event_type") == DEPARTED).select(
        *("fl_date", "unique_carrier", "origin", "dest", "event_time", "dep_delay"),
        floor_time("event_time", SLIDE_SECONDS).alias("window_end"),
    )
    joined = departures
    for side in ("origin", "dest"):
        join_condition = (F.col(side) == F.col(f"{side}_airport")) & (
            F.col("window_end") == F.col(f"{side}_window_end")
        )
        joined = joined.join(prefix_columns(windows, side), join_condition, "left")
    return joined.select(
        *departures.columns,
        F.zeroifnull("origin_num_flights").alias("origin_num_flights"),
        "origin_avg_dep_delay",
        F.zeroifnull("dest_num_flights").alias("dest_num_flights"),
        "dest_avg_arr_delay",
    )


def _explode_interval_deltas(start: Column, end: Column) -> Column:
    """Explode an interval into two ``(moment, change)`` rows: +1 at its start and -1 at its end."""
    return explode_records(
        {"moment": start, "change": F.lit(1)}, {"moment": end, "change": F.lit(-1)}
    )


def count_inbound_airborne(events: DataFrame) -> DataFrame:
    """Count airborne flights per destination every five minutes, along with their mean departure delay.

    Each flight emits +1 at its first tick and -1 after its last, so it produces two rows regardless of
    duration. The running sum is computed over one row per airport and tick rather than per flight.
    """
    takeoff = F.col("wheels_off")
    landing = F.col("wheels_on")
    has_valid_air_time = (takeoff < landing) & (landing <= add_seconds(takeoff, DAY))
    ticks = (
        F.unix_seconds(ceil_time(time, SLIDE_SECONDS)) for time in (takeoff, landing)
    )
    delta = F.col("change")
    running_window = Window.partitionBy("dest").orderBy("moment")
    ticks_until_next_change = F.sequence(
        "moment", F.col("next_change") - SLIDE_SECONDS, F.lit(SLIDE_SECONDS)
    )
    return (
        events.filter(
            (F.col("event_type") == ARRIVED) & is_completed() & has_valid_air_time
        )
        .select("dest", "dep_delay", _explode_interval_deltas(*ticks))
        .groupBy("dest", "moment")
        .agg(
            F.sum(delta).alias("flights"),
            F.sum(delta * F.col("dep_delay")).alias("minutes"),
            F.sum(F.when(all_not_null("dep_delay"), delta)).alias("timed"),
        )
        .select(
            "dest",
            "moment",
            F.lead("moment").over(running_window).alias("next_change"),
            F.sum("flights").over(running_window).alias("airborne"),
            F.try_divide(
                F.sum("minutes").over(running_window),
                F.sum("timed").over(running_window),
            ).alias("avg_dep_delay"),
        )
        .filter(F.col("airborne") > 0)
        .withColumn("tick", F.explode(ticks_until_next_change))
        .select(
            "dest",
            F.timestamp_seconds("tick").alias("tick"),
            "airborne",
            "avg_dep_delay",
        )
    )


def taxi_time_by_queue(events: DataFrame) -> DataFrame:
    """Compute mean taxi-out time by origin and queue length (aircraft already taxiing at gate departure).

    Queue length is a running sum of gate departures minus takeoffs, which avoids a self-join.
    """
    is_valid_takeoff = (
        (F.col("event_type") == WHEELSOFF)
        & all_not_null("taxi_out")
        & (F.col("dep_time") < F.col("wheels_off"))
    )
    is_gate_departure = F.col("change") > 0
    queue_deltas = (
        events.filter(is_valid_takeoff)
        .select(
            "origin",
            "taxi_out",
            _explode_interval_deltas(
                F.unix_micros("dep_time"), F.unix_micros("wheels_off")
            ),
        )
        .groupBy("origin", "moment")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(is_gate_departure).alias("leaving"),
            F.count_if(~is_gate_departure).alias("taking_off"),
            F.sum(F.when(is_gate_departure, F.col("taxi_out").cast("double"))).alias(
                "minutes"
            ),
        )
    )
    return (
        with_preceding_aggregates(
            queue_deltas,
            ["origin"],
            "moment",
            HOUR * MICROS_PER_SECOND,
            {"taxiing": running_sum("change")},
        )
        .filter(F.col("leaving") > 0)
        .groupBy(
            "origin", (F.col("taxiing") - F.col("taking_off")).alias("queue_length")
        )
        .agg(
            F.sum("leaving").alias("flights"),
            (F.sum("minutes") / F.sum("leaving")).alias("avg_taxi_out"),
        )
    )
