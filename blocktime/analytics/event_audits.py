"""Data quality checks for stored events before publishing, and for their delivery over the message bus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktime.functions.instants import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    seconds_between,
)
from blocktime.functions.predicates import all_not_null
from blocktime.operators.frames import single_row_df, with_columns_evaluated_once
from blocktime.operators.messages import with_payload
from blocktime.operators.running import (
    running_max,
    running_sum,
    with_preceding_aggregates,
)
from blocktime.runtime import checkpoint_reliably
from blocktime.schemas import EVENT_PAYLOAD, EVENT_TYPES, FLIGHT_KEY

# Allowed lateness thresholds reported in the lateness profile.
ALLOWED_LATENESS_MINUTES = (0, 1, 5, 15, 60, 240)

_MICROS_PER_MINUTE = MINUTE * MICROS_PER_SECOND


def find_invalid_payloads(events: DataFrame) -> DataFrame:
    """Return events whose payload is ``malformed`` or has a ``mismatch`` with the columns listed in ``field_names``."""
    mismatched_fields = (
        F.when(~F.col(name).eqNullSafe(F.col(f"payload.{name}")), name)
        for name in EVENT_PAYLOAD
    )
    well_formed = F.col("well_formed")
    return (
        with_columns_evaluated_once(
            with_payload(events),
            field_names=F.when(well_formed, F.concat_ws(",", *mismatched_fields)),
        )
        .filter(~F.col("field_names").eqNullSafe(""))
        .withColumn("finding", F.when(well_formed, "mismatch").otherwise("malformed"))
        .select(
            "fl_date",
            "unique_carrier",
            "origin",
            "dest",
            "event_type",
            "event_time",
            "finding",
            "field_names",
        )
    )


def build_flight_timelines(events: DataFrame) -> DataFrame:
    """Pivot event times to one row per flight, flagging duplicate, out-of-order or missing events."""
    event_times = {
        event_type: F.min(
            F.when(F.col("event_type") == event_type, F.col("event_time"))
        )
        for event_type in EVENT_TYPES
    }
    departed_at, wheelsoff_at, arrived_at = event_times.values()
    event_type_count = sum(
        time.isNotNull().cast("int") for time in event_times.values()
    )
    is_cancelled_or_diverted = F.count_if(F.col("cancelled") | F.col("diverted")) > 0
    finding = (
        F.when(F.count("*") > event_type_count, "repeated")
        .when(
            (wheelsoff_at < departed_at)
            | (arrived_at < F.greatest(departed_at, wheelsoff_at)),
            "out_of_order",
        )
        .when(
            (event_type_count < len(EVENT_TYPES)) & ~is_cancelled_or_diverted, "missing"
        )
        .otherwise("ok")
    )
    return (
        events.filter(
            F.col("event_type").isin(*EVENT_TYPES) & all_not_null("crs_dep_time")
        )
        .groupBy(*FLIGHT_KEY)
        .agg(
            *(
                time.alias(f"{event_type}_at")
                for event_type, time in event_times.items()
            ),
            F.count("*").alias("event_count"),
            finding.alias("finding"),
        )
    )


def profile_lateness(messages: DataFrame) -> DataFrame:
    """Count the messages per channel that would be late at each threshold in ``ALLOWED_LATENESS_MINUTES``.

    Lateness is how far a message's event time lags the maximum event time previously published on its
    channel. Redeliveries are deduplicated.
    """
    message_counts = (
        messages.filter(all_not_null("notify_time"))
        .select(
            F.col("event_type").alias("channel"),
            "message_id",
            F.unix_micros("publish_time").alias("published"),
            F.unix_micros("notify_time").alias("happened"),
        )
        .distinct()
        .groupBy("channel", "published", "happened")
        .count()
    )
    with_max_event_time = with_preceding_aggregates(
        message_counts,
        ["channel"],
        "published",
        _MICROS_PER_MINUTE,
        {"newest": running_max("happened")},
    )
    exceeds_threshold = (
        F.col("newest") - F.col("happened")
        > F.col("allowed_minutes").cast("bigint") * _MICROS_PER_MINUTE
    )
    return (
        with_max_event_time.withColumn(
            "allowed_minutes", F.explode(F.lit(list(ALLOWED_LATENESS_MINUTES)))
        )
        .groupBy("channel", "allowed_minutes")
        .agg(
            F.sum("count").alias("messages"),
            F.sum(F.when(exceeds_threshold, F.col("count")).otherwise(0)).alias(
                "late_messages"
            ),
        )
        .withColumn("late_share", F.col("late_messages") / F.col("messages"))
    )


def find_channel_stalls(
    messages: DataFrame,
    min_gap_minutes: int = 10,
    expected_channels: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Find gaps where a channel was idle while others kept publishing, to help tune a streaming idle timeout.

    ``silent_until`` is null if the channel never resumed, and ``silent_from`` if it started late. Both are null
    for any of ``expected_channels`` that never published. Open-ended gaps are measured to the recording's bounds.
    ``other_messages`` counts deliveries on other channels during the whole clock minutes of the gap. A high
    count distinguishes a stall from a low-traffic period. Only one row per channel and minute is sorted.
    """
    minute_stats = checkpoint_reliably(
        messages.groupBy(
            F.col("event_type").alias("channel"),
            floor_div(F.unix_seconds("publish_time"), MINUTE).alias("minute"),
        ).agg(
            F.count("*").alias("n"),
            F.min("publish_time").alias("first"),
            F.max("publish_time").alias("last"),
        )
    )
    total_messages, *time_bounds = minute_stats.agg(
        F.sum("n"), F.unix_micros(F.min("first")), F.unix_micros(F.max("last"))
    ).first()
    start_time, end_time = (
        F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in time_bounds
    )
    channels = minute_stats.select("channel").union(
        single_row_df(messages.sparkSession).select(
            F.explode(F.lit([*expected_channels]))
        )
    )
    end_sentinels = channels.distinct().withColumn("before", F.lit(total_messages))
    channel_window = Window.partitionBy("channel").orderBy(F.asc_nulls_last("minute"))
    gap_seconds = seconds_between(
        F.coalesce("silent_from", start_time), F.coalesce("silent_until", end_time)
    )
    return (
        with_preceding_aggregates(
            minute_stats, [], "minute", DAY // MINUTE, {"before": running_sum("n")}
        )
        .withColumn(
            "through", F.col("before") + F.sum("n").over(Window.partitionBy("minute"))
        )
        .unionByName(end_sentinels, allowMissingColumns=True)
        .select(
            "channel",
            F.lag("last").over(channel_window).alias("silent_from"),
            F.col("first").alias("silent_until"),
            (F.col("before") - F.lag("through", default=0).over(channel_window)).alias(
                "other_messages"
            ),
        )
        .filter(
            (gap_seconds >= min_gap_minutes * MINUTE) & (F.col("other_messages") > 0)
        )
    )
