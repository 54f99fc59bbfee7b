"""Hourly metrics for message bus health and taxi times."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from blocktime.config import StreamOptions
from blocktime.functions.instants import seconds_between
from blocktime.functions.predicates import all_not_null
from blocktime.operators.messages import parse_messages
from blocktime.schemas import WHEELSOFF
from blocktime.sources.bus import ALL_CHANNELS, Bus
from blocktime.streaming.runner import (
    SHIFTED_TIME,
    STATE_ON_DISK,
    Output,
    Subscription,
    append_to,
    unshift_time,
)

# A message counts as slow if the lag between its event and its publish time exceeds this threshold.
SLOW_SECONDS = 300

# Accuracy for percentile_approx. The relative rank error of a taxi quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def run_feed_health(
    spark: SparkSession, bus: Bus, table: str, options: StreamOptions
) -> None:
    """Append metrics on volume, redeliveries, invalid messages and lag for each channel and publish hour.

    Deliveries are pre-aggregated in buckets of 64 consecutive message IDs, each with a bitmap of the IDs seen.
    This gives an exact distinct count, distributes the work across all tasks, and keeps the state small.
    """
    subscription = Subscription(spark, bus, [ALL_CHANNELS], options)
    lag = seconds_between("notify_time", "publish_time")
    envelopes = parse_messages(subscription.messages()).select(
        "channel", "message_id", "publish_time", "notify_time", "reason"
    )
    bucket_totals = (
        subscription.with_watermark(envelopes, "publish_time")
        .groupBy(
            "channel",
            F.shiftright("message_id", 6).alias("run"),
            F.window(SHIFTED_TIME, "1 hour"),
        )
        .agg(
            F.expr("bit_or(shiftleft(1L, int(message_id & 63)))").alias("seen"),
            F.count("*").alias("deliveries"),
            F.count("reason").alias("unusable"),
            F.sum(lag).alias("lag_sum"),
            F.count(lag).alias("lag_count"),
            F.max(lag).alias("max_lag"),
            F.count_if(lag > SLOW_SECONDS).alias("slow"),
        )
    )
    hourly_metrics = bucket_totals.groupBy("channel", "window").agg(
        unshift_time("window.start").alias("hour_start"),
        F.sum("deliveries").alias("deliveries"),
        F.zeroifnull(F.sum(F.bit_count("seen"))).alias("messages"),
        F.sum("unusable").alias("unusable"),
        F.try_divide(F.sum("lag_sum"), F.sum("lag_count")).alias("avg_lag_seconds"),
        F.max("max_lag").alias("max_lag_seconds"),
        F.sum("slow").alias("slow"),
    )
    subscription.run(
        Output(
            "health",
            hourly_metrics.drop("window"),
            append_to(spark, table),
            STATE_ON_DISK,
        )
    )


def run_taxi_quantiles(
    spark: SparkSession, bus: Bus, table: str, options: StreamOptions
) -> None:
    """Append the median and 90th percentile of taxi-out time for each origin and closed hourly window."""
    subscription = Subscription(spark, bus, [WHEELSOFF], options)
    takeoffs = subscription.usable(["taxi_out"]).filter(
        (F.col("event_type") == WHEELSOFF) & all_not_null("origin", "taxi_out")
    )
    hourly_quantiles = (
        subscription.with_watermark(takeoffs, "notify_time")
        .select("*", F.window(SHIFTED_TIME, "1 hour"))
        .filter(subscription.in_time_for("window"))
        .groupBy("origin", "window")
        .agg(
            F.count("*").alias("takeoffs"),
            F.percentile_approx("taxi_out", [0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "origin",
            unshift_time("window.start").alias("hour_start"),
            "takeoffs",
            F.col("quantiles")[0].alias("p50_taxi_out"),
            F.col("quantiles")[1].alias("p90_taxi_out"),
        )
    )
    subscription.run(Output("taxi", hourly_quantiles, append_to(spark, table)))
