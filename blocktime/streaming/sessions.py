"""Sessionize activity at each airport to reveal curfews, closures and traffic peaks."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from blocktime.config import StreamOptions
from blocktime.schemas import DEPARTED, GATE_EVENT_TYPES
from blocktime.sources.bus import Bus
from blocktime.streaming.runner import (
    SHIFTED_TIME,
    Output,
    Subscription,
    append_to,
    as_interval,
)

DEFAULT_SESSION_GAP = timedelta(minutes=30)

# Merge sessions within each partition before the shuffle, so a hub airport's messages do not all go to one task.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def run_airport_sessions(
    spark: SparkSession,
    bus: Bus,
    table: str,
    options: StreamOptions,
    silence: timedelta = DEFAULT_SESSION_GAP,
) -> None:
    """Append each airport session once its inactivity gap exceeds ``silence``.

    A message beyond the allowed lateness cannot reopen an emitted session. It starts a new session, or is
    dropped if that session would also have closed already.
    """
    subscription = Subscription(spark, bus, GATE_EVENT_TYPES, options)
    sessions_df = (
        subscription.with_watermark(subscription.usable(), "notify_time")
        .groupBy("airport", F.session_window(SHIFTED_TIME, as_interval(silence)))
        .agg(
            F.min("notify_time").alias("first_time"),
            F.max("notify_time").alias("last_time"),
            F.count("*").alias("num_flights"),
            F.count_if(F.col("event_type") == DEPARTED).alias("departures"),
        )
        .drop("session_window")
    )
    subscription.run(
        Output("sessions", sessions_df, append_to(spark, table), _MERGE_BEFORE_SHUFFLE)
    )
