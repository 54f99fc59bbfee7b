"""Ingest bus messages, routing valid payloads to a typed archive and the rest to a dead-letter table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import StreamOptions, Tables
from blocktime.functions.predicates import all_not_null
from blocktime.operators.messages import (
    dead_letters,
    parse_messages,
    filter_valid_messages,
)
from blocktime.runtime import cached
from blocktime.schemas import EVENT_PAYLOAD, GATE_EVENT_TYPES
from blocktime.sources.bus import ALL_CHANNELS, Bus
from blocktime.streaming.runner import Output, Subscription, append_to


def intake_output(subscription: Subscription, tables: Tables) -> Output:
    """Parse each message once and append it to the archive or dead-letter table, regardless of lateness."""
    write_archive = append_to(subscription.spark, tables.archive)
    write_dead_letters = append_to(subscription.spark, tables.dead_letters)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df) as messages_df:
            write_dead_letters(
                dead_letters(messages_df, subscription.options.strict), batch_id
            )
            write_archive(
                filter_valid_messages(messages_df).select(*EVENT_PAYLOAD), batch_id
            )

    parsed_df = parse_messages(subscription.messages(), EVENT_PAYLOAD)
    payload_if_invalid = F.when(all_not_null("reason"), F.col("event_data"))
    return Output(
        "intake", parsed_df.withColumn("event_data", payload_if_invalid), write_batch
    )


def run_archive(
    spark: SparkSession, bus: Bus, tables: Tables, options: StreamOptions
) -> None:
    """Archive every departure and arrival, without computing statistics."""
    subscription = Subscription(spark, bus, GATE_EVENT_TYPES, options)
    subscription.run(intake_output(subscription, tables))


def run_dead_letters(
    spark: SparkSession, bus: Bus, table: str, options: StreamOptions
) -> None:
    """Append invalid messages from all channels to the dead-letter table, with their rejection reasons."""
    subscription = Subscription(spark, bus, [ALL_CHANNELS], options)
    invalid_df = dead_letters(parse_messages(subscription.messages()), options.strict)
    subscription.run(Output("dead_letters", invalid_df, append_to(spark, table)))


def run_recorder(
    spark: SparkSession, bus: Bus, table: str, options: StreamOptions
) -> None:
    """Append every raw message, including its envelope, for later audit or replay."""
    subscription = Subscription(spark, bus, [ALL_CHANNELS], options)
    subscription.run(
        Output("recorder", subscription.messages(), append_to(spark, table))
    )
