"""The message bus between the feed job and the streaming jobs, with one channel per event type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.errors import JobSetupError
from blocktime.functions.instants import HOUR, parse_lenient_instant
from blocktime.operators.running import running_max, with_preceding_aggregates
from blocktime.runtime import checkpoint_reliably
from blocktime.schemas import EVENT_TYPES, MESSAGE, ddl
from blocktime.sources import storage
from blocktime.sources.files import (
    PARQUET_OPTIONS,
    replacing_folder,
    require_replaceable,
)

# The name of the message attribute that holds the event time as an RFC 3339 string.
EVENT_TIME_ATTRIBUTE = "EventTimeStamp"

# Wildcard for subscribing to all channels as a single stream.
ALL_CHANNELS = "*"

_PUBLISHED_SCHEMA = "message_id bigint, notify_time timestamp, event_timestamp string, event_data string, event_type string"


class Bus(Protocol):
    """Message bus interface. Reads return ``schemas.MESSAGE`` rows; writes take ``operators.events.as_messages`` rows."""

    @property
    def throttled(self) -> bool:
        """True if reads are rate-limited, so a micro-batch may defer pending messages to the next one."""

    def subscribe(self, spark: SparkSession, channel: str) -> DataFrame:
        """Read one channel as a streaming DataFrame."""

    def require_order(self, spark: SparkSession, channels: Sequence[str]) -> None:
        """Raise an error if messages in these channels would arrive out of order across micro-batches."""

    def history(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each message to the channel for its event type, in time order."""


def _with_message_ids(messages: DataFrame) -> DataFrame:
    """Add a 1-based ``message_id`` per channel, ordered by time and then payload. Partitions are in time order.

    Each task numbers its own time range, offset by the row counts of the preceding tasks. The offsets are
    small enough to broadcast: one row per task and channel, which is at most the number of files in a feed.
    """
    sort_keys = ("notify_time", "event_data")
    partitioned = checkpoint_reliably(
        messages.withColumn("task", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "task")
        .sortWithinPartitions("event_type", *sort_keys)
        .withColumns(
            {"task": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("event_type").orderBy("task")
    )
    id_offsets = partitioned.groupBy("event_type", "task").agg(
        (running_count - F.max("serial")).alias("shift")
    )
    message_id = (F.col("serial") + F.col("shift")).alias("message_id")
    return partitioned.join(F.broadcast(id_offsets), ["event_type", "task"]).select(
        message_id, *messages.columns
    )


def _file_writer(messages: DataFrame) -> DataFrameWriter:
    return messages.sortWithinPartitions("event_type", "message_id").write.options(
        **PARQUET_OPTIONS
    )


@dataclass(frozen=True)
class FileBus:
    """A bus backed by Parquet files, with either an ``event_type`` column or one subdirectory per channel.

    A missing ``publish_time``, as in an exported feed, defaults to the message's event time.
    With ``files_per_batch``, a backlog is read oldest file first. Files written by this class have
    modification times in message order; any copy of the directory must preserve them.
    """

    path: str
    files_per_batch: int | None = None

    @property
    def throttled(self) -> bool:
        return self.files_per_batch is not None

    @staticmethod
    def _received(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "publish_time", F.coalesce("publish_time", "notify_time")
        ).fillna("", "event_type")

    def subscribe(self, spark: SparkSession, channel: str) -> DataFrame:
        read_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.throttled else {}
        )
        df = (
            spark.readStream.schema(ddl(MESSAGE))
            .options(**read_options)
            .parquet(self.path)
        )
        return self._received(
            df if channel == ALL_CHANNELS else df.filter(F.col("event_type") == channel)
        )

    def require_order(self, spark: SparkSession, channels: Sequence[str]) -> None:
        if not self.throttled:
            return
        df = spark.read.schema(ddl(MESSAGE)).parquet(self.path).select("*", "_metadata")
        file_ranges = (
            self._received(
                df.filter(
                    F.col("event_type").isin(*channels)
                    | F.lit(ALL_CHANNELS in channels)
                )
            )
            .groupBy("_metadata.file_path", "_metadata.file_modification_time")
            .agg(
                F.min("publish_time").alias("first"),
                F.max("publish_time").alias("last"),
            )
            .withColumn("modified", F.unix_millis("file_modification_time"))
        )
        # Files with the same modification time may be read in any order, so assume the worst case.
        same_mtime_end = F.lag("last").over(
            Window.partitionBy("modified").orderBy(F.desc("last"), F.desc("first"))
        )
        out_of_order_files = (
            with_preceding_aggregates(
                file_ranges,
                [],
                "modified",
                1_000 * HOUR,
                {"older": running_max("last")},
            )
            .withColumn(
                "overtaken", F.greatest("older", same_mtime_end) > F.col("first")
            )
            .filter("overtaken")
        )
        if row := out_of_order_files.select("file_path").first():
            raise JobSetupError(
                f"{row[0]} would be read after later messages; read the bus without files_per_batch"
            )

    def history(self, spark: SparkSession) -> DataFrame:
        return self._received(spark.read.schema(ddl(MESSAGE)).parquet(self.path))

    def publish(self, messages: DataFrame) -> None:
        """Overwrite the feeds in the directory. Within each feed, file names sort in time order."""
        spark = messages.sparkSession
        with replacing_folder(spark, self.path, "parquet", "event_type") as staging_dir:
            _file_writer(_with_message_ids(messages)).partitionBy("event_type").parquet(
                staging_dir
            )
            storage.set_sequential_mtimes(spark, f"{staging_dir}/*/part-*")

    def append(self, messages: DataFrame, start: Column) -> None:
        """Append the messages of a time range beginning at ``start``, preserving earlier messages and their IDs.

        Files become visible one at a time, in time order, so subscribers can keep running. Retries are idempotent:
        messages already published get the same IDs and are skipped. Ranges must be appended in sequence.
        """
        spark = messages.sparkSession
        storage.make_folder(spark, self.path)
        require_replaceable(spark, self.path, "parquet")
        prior_count = F.count_if(F.col("notify_time") < start).alias("earlier")
        aggregates = (
            prior_count,
            F.max("message_id").alias("last_id"),
            F.max("notify_time").alias("last_time"),
        )
        channel_stats = checkpoint_reliably(
            self.history(spark).groupBy("event_type").agg(*aggregates)
        )
        # Broadcast the stats (one row per channel), since a shuffle would break the time ordering.
        with_ids = _with_message_ids(messages).join(
            F.broadcast(channel_stats), "event_type", "left"
        )
        with_ids = with_ids.withColumn(
            "message_id", F.col("message_id") + F.zeroifnull("earlier")
        )
        is_new = F.col("message_id") > F.zeroifnull("last_id")
        join_keys = ["event_type", "message_id", "notify_time"]
        overlapping = with_ids.filter(
            ~is_new | (F.col("notify_time") < F.col("last_time"))
        ).select(join_keys)
        existing = self.history(spark).filter(F.col("notify_time") >= start)
        if not overlapping.join(existing, join_keys, "left_anti").isEmpty():
            raise JobSetupError(
                f"{self.path} already has later messages than some of these, so it is unchanged"
            )
        with storage.draft_beside(spark, self.path) as staging_dir:
            _file_writer(
                with_ids.filter(is_new).select("message_id", *messages.columns)
            ).parquet(staging_dir)
            for file_path in storage.set_sequential_mtimes(
                spark, f"{staging_dir}/part-*"
            ):
                storage.rename(
                    spark, file_path, f"{self.path}/{file_path.rpartition('/')[2]}"
                )

    def published(self, spark: SparkSession) -> DataFrame:
        """Read the messages written by :meth:`publish`, ordered by event type and message ID."""
        df = (
            spark.read.schema(_PUBLISHED_SCHEMA)
            .parquet(self.path)
            .orderBy("event_type", "message_id")
        )
        return df.select(
            "event_type", "notify_time", "event_timestamp", "event_data"
        ).fillna("", "event_type")


@dataclass(frozen=True)
class KafkaBus:
    """A bus with one Kafka topic per channel, named ``<topic_prefix><event type>``. Requires Spark's Kafka connector.

    Set ``replayed`` for backfilled topics to use event time as publish time, since their Kafka record timestamps
    would make every message late. Publishing is at-least-once; run ``streaming.dedup`` where duplicates matter.
    Publishing also requires ``partitions``, the partition count per topic, and writes each partition from its own
    task, in time order. Partitions advance independently, so consumers of a replay need some allowed lateness.
    """

    servers: str
    topic_prefix: str = ""
    replayed: bool = False
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def throttled(self) -> bool:
        return "maxOffsetsPerTrigger" in self.options

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _read_options(self, channel: str) -> dict[str, str]:
        channels = EVENT_TYPES if channel == ALL_CHANNELS else (channel,)
        topics = ",".join(self.topic_prefix + name for name in channels)
        return {
            "subscribe": topics,
            "includeHeaders": "true",
            "startingOffsets": "earliest",
            **self._connection(),
        }

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert records from Spark's Kafka source to bus messages."""
        headers = F.filter(
            "headers", lambda header: header["key"] == EVENT_TIME_ATTRIBUTE
        )
        notify_time = parse_lenient_instant(
            F.try_element_at(headers, F.lit(-1))["value"].cast("string")
        )
        return records.select(
            (
                F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")
            ).alias("message_id"),
            (notify_time if self.replayed else F.col("timestamp")).alias(
                "publish_time"
            ),
            notify_time.alias("notify_time"),
            F.coalesce(F.col("value").cast("string"), F.lit("")).alias("event_data"),
            F.substr("topic", F.lit(len(self.topic_prefix) + 1)).alias("event_type"),
        )

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka sink records. Each Kafka partition maps to one time-sorted Spark partition."""
        event_time = F.col("event_timestamp").cast("binary").alias("value")
        num_partitions = self.partitions or 1
        # The index is 1-based; unknown event types share index 0.
        channel_idx = F.array_position(
            F.lit(list(EVENT_TYPES)), F.col("event_type")
        ).cast("int")
        return (
            messages.withColumn(
                "partition",
                F.pmod(F.hash("notify_time", "event_data"), F.lit(num_partitions)),
            )
            .repartitionById(
                (len(EVENT_TYPES) + 1) * num_partitions,
                channel_idx * num_partitions + F.col("partition"),
            )
            .sortWithinPartitions("notify_time", "event_data")
            .select(
                F.concat(F.lit(self.topic_prefix), "event_type").alias("topic"),
                "partition",
                F.col("event_data").cast("binary").alias("value"),
                F.array(
                    F.struct(F.lit(EVENT_TIME_ATTRIBUTE).alias("key"), event_time)
                ).alias("headers"),
            )
        )

    def require_order(self, spark: SparkSession, channels: Sequence[str]) -> None:
        """No-op: Kafka preserves write order within each partition."""

    def subscribe(self, spark: SparkSession, channel: str) -> DataFrame:
        return self.from_records(
            spark.readStream.format("kafka")
            .options(**self._read_options(channel))
            .load()
        )

    def history(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.read.format("kafka")
            .options(**self._read_options(ALL_CHANNELS))
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        if self.partitions is None or self.partitions < 1:
            raise JobSetupError(
                "publishing to Kafka needs the number of partitions of each topic (--partitions)"
            )
        self.to_records(messages).write.format("kafka").options(
            **self._connection()
        ).save()
