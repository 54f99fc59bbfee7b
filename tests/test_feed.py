"""Tests for the messages the feed job publishes to a bus, as consumed by the streaming jobs."""

import os
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blocktime.errors import JobSetupError
from blocktime.jobs.delay_table import compute_windows_from_messages
from blocktime.jobs.feed import export_feed, publish_range
from blocktime.operators.events import as_messages
from blocktime.plans.batch import FEED_END, FEED_START
from blocktime.runtime import session_settings
from blocktime.sources import layouts, storage
from blocktime.sources.bus import FileBus, KafkaBus
from blocktime.streaming.delays import run_delay_windows
from blocktime.streaming.hourly import run_feed_health
from tests.builders import values
from tests.comparison import assert_same_rows

THREE_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
MIDPOINT_TIMESTAMP = "2015-05-02 12:00:00 UTC"


@pytest.fixture
def exported(spark, work, tmp_path) -> FileBus:
    with session_settings(spark, THREE_PARTITIONS_CONF):
        export_feed(
            spark,
            work.data.table_name("stored_events"),
            FEED_START,
            FEED_END,
            FileBus(f"{tmp_path}/feeds"),
        )
    return FileBus(f"{tmp_path}/feeds")


def assert_throttled_read_is_complete(work, bus: FileBus, files_per_batch: int) -> None:
    table = work.table("delays", layouts.DELAYS)
    options = work.replay(allowed_lateness=timedelta(0))
    run_delay_windows(
        work.spark, replace(bus, files_per_batch=files_per_batch), table, options
    )
    assert_same_rows(
        work.rows(table), compute_windows_from_messages(bus.history(work.spark))
    )


def test_throttled_read_of_exported_feed_drops_no_messages(work, exported):
    assert_throttled_read_is_complete(work, exported, files_per_batch=4)


@pytest.mark.parametrize("step", [-1, 0])
def test_throttled_read_rejects_out_of_order_modification_times(work, exported, step):
    for index, file in enumerate(sorted(Path(exported.path).glob("*/part-*"))):
        os.utime(file, (0, 1_000_000 + step * index))
    with pytest.raises(JobSetupError, match="after later messages"):
        assert_throttled_read_is_complete(work, exported, files_per_batch=1)


def test_exported_messages_have_unique_ids(spark, work, exported):
    table = work.table("health", layouts.FEED_HEALTH)
    run_feed_health(spark, exported, table, work.replay(state_partitions=2))
    hourly_counts = values(work.rows(table), "messages", "deliveries")
    assert hourly_counts and all(
        messages == deliveries for messages, deliveries in hourly_counts
    )


def test_interrupted_and_retried_range_publishes_match_single_export(
    spark, work, exported, monkeypatch
):
    live_bus = FileBus(work.path("live"))
    original_rename = storage.rename

    def publish(start: str, end: str) -> None:
        with session_settings(spark, THREE_PARTITIONS_CONF):
            publish_range(
                spark, work.data.table_name("stored_events"), start, end, live_bus
            )

    def rename_then_interrupt(*args) -> None:
        original_rename(*args)
        raise KeyboardInterrupt

    publish(FEED_START, MIDPOINT_TIMESTAMP)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "rename", rename_then_interrupt)
        publish(MIDPOINT_TIMESTAMP, FEED_END)
    publish(MIDPOINT_TIMESTAMP, FEED_END)
    publish(FEED_START, MIDPOINT_TIMESTAMP)
    with pytest.raises(JobSetupError, match="already has later messages"):
        publish("2015-04-30 20:00:00 UTC", FEED_START)
    assert_same_rows(live_bus.history(spark), exported.history(spark))
    replace(live_bus, files_per_batch=1).require_order(spark, ["*"])


def test_each_kafka_partition_is_written_by_one_task_in_time_order(medium):
    records_df = KafkaBus("unused", partitions=4).to_records(
        as_messages(medium.read("stored_events"))
    )
    writes_by_partition = defaultdict(list)
    for topic, partition, task_id, headers in values(
        records_df, "topic", "partition", F.spark_partition_id(), "headers"
    ):
        writes_by_partition[topic, partition].append((task_id, headers[0]["value"]))
    assert {
        partition for topic, partition in writes_by_partition if topic == "arrived"
    } == {0, 1, 2, 3}
    assert all(
        writes == sorted(writes) and writes[0][0] == writes[-1][0]
        for writes in writes_by_partition.values()
    )


def test_kafka_partitions_do_not_share_tasks(spark):
    # Synthetic messages.
    messages_df = spark.range(300).selectExpr(
        "element_at(array('departed', 'wheelsoff', 'arrived'), int(id % 3) + 1) AS event_type",
        "timestamp_seconds(id) AS notify_time",
        "string(id) AS event_timestamp",
        "string(id) AS event_data",
    )
    records_df = KafkaBus("unused", partitions=4).to_records(messages_df)
    assignments = set(values(records_df, "topic", "partition", F.spark_partition_id()))
    assert len({task_id for _, _, task_id in assignments}) == len(assignments) == 12


@pytest.mark.parametrize("given", [{}, {"partitions": 0}])
def test_kafka_publish_requires_partition_count(spark, given):
    with pytest.raises(JobSetupError, match="partitions"):
        KafkaBus("unused", **given).publish(spark.range(0))
