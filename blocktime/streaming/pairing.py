"""Match departures to arrivals and report overdue flights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import StreamOptions
from blocktime.functions.instants import DAY, MINUTE, add_seconds, seconds_between
from blocktime.functions.predicates import all_not_null
from blocktime.schemas import ARRIVED, DEPARTED, FLIGHT_KEY, GATE_EVENT_TYPES
from blocktime.sources.bus import Bus
from blocktime.streaming.runner import (
    SHIFTED_TIME,
    STATE_ON_DISK,
    Output,
    Subscription,
    append_to,
)

# A flight is overdue if it has not arrived this long after leaving the gate.
LONGEST_FLIGHT_SECONDS = DAY


def _pair_with_next_arrival(departures_col: str, sorted_arrivals_col: str) -> Column:
    """Pair each departure with the first arrival at or after it, using a single sort of both arrays.

    If the k-th departure is at position p in the merged array, then p - k arrivals precede it.
    """

    def tag_events(times_col: str, is_arrival: bool) -> Column:
        return F.transform(
            times_col,
            lambda time: F.struct(
                time.alias("time"), F.lit(is_arrival).alias("arrives")
            ),
        )

    def attach_arrival(departure: Column, k: Column) -> Column:
        arrival = F.get(sorted_arrivals_col, departure["place"] - k)
        return F.struct(
            departure["time"].alias("departed_at"), arrival.alias("next_arrival")
        )

    sorted_events = F.sort_array(
        F.concat(
            tag_events(departures_col, False), tag_events(sorted_arrivals_col, True)
        )
    )
    indexed_events = F.transform(
        sorted_events, lambda event, position: event.withField("place", position)
    )
    return F.transform(
        F.filter(indexed_events, lambda event: ~event["arrives"]), attach_arrival
    )


def _departure_outcomes(flights_df: DataFrame) -> DataFrame:
    """Return one row per departure, given each flight's distinct ``departures`` and sorted ``arrivals``."""
    block_seconds = seconds_between("departed_at", "next_arrival")
    within_limit = block_seconds <= LONGEST_FLIGHT_SECONDS
    return flights_df.select(
        *FLIGHT_KEY, F.inline(_pair_with_next_arrival("departures", "arrivals"))
    ).select(
        *FLIGHT_KEY,
        "departed_at",
        F.when(within_limit, F.col("next_arrival")).alias("arrived_at"),
        F.when(within_limit, F.floor(block_seconds / MINUTE)).alias("block_minutes"),
        F.when(within_limit, "arrived").otherwise("overdue").alias("status"),
    )


def run_flight_pairing(
    spark: SparkSession, bus: Bus, table: str, options: StreamOptions
) -> None:
    """Append each departure with its earliest arrival within 24 hours, or mark it as overdue.

    A flight's departures on one UTC day are grouped with its arrivals on that day and the next, and emitted
    when the two-day window closes. State holds only distinct timestamps: normally one per event type, and at
    most one for each second of the window. Unlike a stream-stream join, this deduplicates before the shuffle
    and generates no candidate pairs.
    """
    subscription = Subscription(spark, bus, GATE_EVENT_TYPES, options)
    channel = F.col("channel")
    event_time = F.col("event_time")
    events_df = subscription.usable(FLIGHT_KEY).filter(
        (F.col("event_type") == channel) & all_not_null(*FLIGHT_KEY)
    )
    flights_df = (
        subscription.with_watermark(events_df, "event_time")
        .select(
            "*",
            F.window(
                SHIFTED_TIME,
                f"{DAY + LONGEST_FLIGHT_SECONDS} seconds",
                f"{DAY} seconds",
            ),
        )
        .filter(
            (channel == ARRIVED)
            | (F.col(SHIFTED_TIME) < add_seconds("window.start", DAY))
        )
        .filter(subscription.in_time_for("window"))
        .groupBy(*FLIGHT_KEY, "window")
        .agg(
            F.collect_set(F.when(channel == DEPARTED, event_time)).alias("departures"),
            F.sort_array(F.collect_set(F.when(channel == ARRIVED, event_time))).alias(
                "arrivals"
            ),
        )
    )
    subscription.run(
        Output(
            "pairing",
            _departure_outcomes(flights_df),
            append_to(spark, table),
            STATE_ON_DISK,
        )
    )
