"""Deduplicate the event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import StreamOptions
from blocktime.functions.predicates import all_not_null
from blocktime.sources.bus import ALL_CHANNELS, Bus
from blocktime.sources.tables import append_deduplicated, require_partitioned
from blocktime.streaming.runner import Output, Subscription


def run_message_dedup(
    spark: SparkSession, bus: Bus, table: str, options: StreamOptions
) -> None:
    """Append each event once to its channel partition of ``table``, dropping duplicates however late they arrive.

    Messages are duplicates if their channel, envelope timestamp and payload text match, regardless of message
    ID. Earlier batches are matched on the payload's SHA-256 digest, so their payloads are not read again.
    """
    require_partitioned(spark, table, by="batch_id")

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        events = batch.distinct().withColumn(
            "digest", F.unhex(F.sha2("event_data", 256))
        )
        append_deduplicated(
            events.withColumn("channel", F.col("event_type")),
            table,
            batch_id,
            key=["event_type", "digest"],
            time_column="notify_time",
        )

    subscription = Subscription(spark, bus, [ALL_CHANNELS], options)
    timestamped_df = subscription.messages().filter(all_not_null("notify_time"))
    subscription.run(
        Output(
            "dedup",
            timestamped_df.select("event_type", "notify_time", "event_data"),
            write_batch,
        )
    )
