"""Tests for physical execution: shuffles, broadcasts, scan pruning and Python UDF usage."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.jobs.delay_table import compute_windows_from_messages
from blocktime.jobs.feed import parse_time_range
from blocktime.operators.events import feed_messages
from blocktime.operators.flight_lines import filter_invalid_lines, parse_flight_lines
from blocktime.operators.messages import parse_messages, filter_valid_messages
from blocktime.plans import (
    audits,
    batch,
    reports,
    reports_sql,
    stages,
    stages_sql,
    streams,
)
from blocktime.plans.catalog import discover_plans
from blocktime.runtime import (
    BROADCAST_LIMIT_SETTING,
    TASK_ROWS_SETTING,
    session_settings,
    staged,
)
from blocktime.sources import layouts
from blocktime.sources.tables import append_batch
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def explain(spark, capsys):
    def get_plan_text(df: DataFrame, mode: str = "simple") -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


def test_flight_events_plan_has_no_shuffle(spark, small_dir, explain):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = explain(stages.flight_events(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 4 and not re.search(r"\bExchange", plan)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(stages.correct_flights, stages_sql.CORRECT_FLIGHTS, id="zones"),
        pytest.param(
            reports.departure_delay_context,
            reports_sql.DEPARTURE_DELAY_CONTEXT,
            id="windows",
        ),
    ],
)
def test_lookup_over_size_limit_is_not_broadcast(
    spark, small_dir, explain, query, statement
):
    with session_settings(
        spark, {**NO_AUTOMATIC_BROADCAST, BROADCAST_LIMIT_SETTING: "1000"}
    ):
        result_df = query(spark, small_dir)
        assert "Broadcast" not in explain(result_df)
        assert_same_rows(result_df, run_sql(statement, small_dir))


@pytest.mark.parametrize(
    "query", [stages.correct_flights, stages.arrived_events, reports.airport_delays]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, small_dir, explain, query):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.session.timeZone": "UTC"},
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(query(spark, small_dir), "codegen")
        )
    assert max(map(int, method_sizes)) <= 8_000


def test_feed_pushes_down_time_range_and_prunes_partitions(spark, small_dir, explain):
    compacted_df = batch.event_table_compaction(spark, small_dir)
    plan = explain(
        feed_messages(
            compacted_df, *parse_time_range(spark, batch.FEED_START, batch.FEED_END)
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ >= 2015-05-01", plan)
    assert "GreaterThanOrEqual(event_time" in plan and "unique_carrier" not in plan


def test_delay_table_date_filter_prunes_partitions(spark, work, explain):
    table = work.table("delays", layouts.DELAYS)
    append_batch(
        compute_windows_from_messages(work.data.read("feed_messages")), table, "live"
    )
    single_day_df = spark.table(table).where("window_date = DATE '2015-06-02'")
    assert re.search(
        r"PartitionFilters: \[[^]]*window_date#\d+ = 2015-06-02", explain(single_day_df)
    )
    assert {start.day for start in values(single_day_df, "window_start")} == {2}


def test_skewed_status_table_partition_is_written_by_multiple_tasks(spark, medium_dir):
    small_partitions_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, small_partitions_conf):
        files = streams.stream_flight_status(spark, medium_dir).inputFiles()
    assert sum("fl_date=2015-06-02" in path for path in files) > 1


def test_duplicate_audit_aggregates_after_one_shuffle_with_bounded_task_size(
    spark, medium, medium_dir, explain
):
    with session_settings(spark, {TASK_ROWS_SETTING: "500"}):
        duplicates_df = audits.duplicate_flights(spark, medium_dir)
    after_shuffle, before_shuffle = explain(duplicates_df).split("Exchange")
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle
    assert duplicates_df.rdd.getNumPartitions() >= medium.read("flights").count() / 500


def test_small_row_groups_allow_parallel_reads_of_single_staged_partition(spark):
    source_df = spark.range(20_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS text"
    )
    default_df = staged(source_df)
    small_groups_df = staged(source_df, row_group_bytes=64 << 10)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        default_ids, small_groups_ids = (
            values(df, F.spark_partition_id()) for df in (default_df, small_groups_df)
        )
    assert (
        len(set(default_ids)) == 1
        and len(set(small_groups_ids)) >= 4
        and len(small_groups_ids) == 20_000
    )


def test_json_is_not_reparsed_for_each_validated_field(medium, explain):
    plan = explain(filter_valid_messages(parse_messages(medium.read("feed_messages"))))
    # The variant parse is a second pass that only runs for ambiguous codes such as "123".
    assert sorted(re.findall(r"StructField\(origin,(\w+)", plan)) == [
        "StringType",
        "VariantType",
    ]
    assert (
        explain(
            filter_invalid_lines(parse_flight_lines(medium.read("flight_lines")))
        ).count("from_json(MapType")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        *discover_plans(audits),
        "missed_connections",
        "taxi_queue_effect",
        "state_delay_rollup",
    ],
)
def test_plan_has_no_cartesian_joins_or_python_udfs(spark, small_dir, explain, name):
    query = (discover_plans(audits) | discover_plans(reports))[name]
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas", explain(query(spark, small_dir))
    )
