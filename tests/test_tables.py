"""Tests for catalog table writes and job runtime helpers."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from blocktime.errors import JobSetupError
from blocktime.runtime import scratch_folder, session_settings
from blocktime.sources import layouts, tables
from blocktime.sources.files import read_lines, write_lines
from blocktime.sources.layouts import Layout
from tests.builders import utc_time, values

NOTES_LAYOUT = Layout(
    {"number": "int", "note": "string", "batch_id": "string"}, ("batch_id",)
)


@pytest.fixture
def table(work) -> str:
    return work.table("notes", NOTES_LAYOUT)


def create_numbers_df(spark, *numbers):
    return spark.createDataFrame([(number,) for number in numbers], "number int")


def read_numbers(spark, table) -> list:
    return sorted(values(tables.read_table(spark, table), "number"))


def test_columns_are_matched_by_name(spark, table):
    tables.replace_rows(
        spark.createDataFrame([("a", 1)], "note string, number int"), table
    )
    assert values(tables.read_table(spark, table), "number", "note", "batch_id") == [
        (1, "a", None)
    ]


def test_column_missing_from_target_schema_is_rejected(spark, table):
    with pytest.raises(JobSetupError, match="no column extra"):
        tables.replace_rows(
            create_numbers_df(spark, 1).withColumn("extra", F.lit(2)), table
        )


def with_failure_at(df, failing_number: int):
    return df.withColumn(
        "number", F.expr(f"if(number = {failing_number}, raise_error('lost'), number)")
    )


@pytest.mark.parametrize("partitions", [(), ("note",)])
def test_failed_overwrite_preserves_existing_rows(spark, work, partitions):
    table = work.table("notes", Layout(NOTES_LAYOUT.columns, partitions))
    tables.replace_rows(
        create_numbers_df(spark, 1, 2).withColumn("note", F.lit("old")), table
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        tables.replace_rows(with_failure_at(create_numbers_df(spark, 3, 4), 4), table)
    assert read_numbers(spark, table) == [1, 2]
    tables.replace_rows(create_numbers_df(spark, 5), table)
    assert (
        read_numbers(spark, table) == [5]
        and len(spark.catalog.listTables(work.database)) == 1
    )


def test_export_backs_up_old_output_and_removes_failed_staging_dir(spark, tmp_path):
    def export(df) -> None:
        write_lines(df.select(F.col("number").cast("string")), str(tmp_path / "export"))

    export(create_numbers_df(spark, 1))
    with pytest.raises(SparkRuntimeException, match="lost"):
        export(with_failure_at(create_numbers_df(spark, 2, 3).coalesce(1), 3))
    assert (
        values(read_lines(spark, f"{tmp_path}/*"), "line_text") == ["1"]
        and len(list(tmp_path.iterdir())) == 1
    )
    export(create_numbers_df(spark, 4))
    assert values(read_lines(spark, f"{tmp_path}/export"), "line_text") == ["4"]
    assert values(read_lines(spark, f"{tmp_path}/export.retired/*"), "line_text") == [
        "1"
    ]


def test_append_batch_is_idempotent(spark, table):
    tables.replace_rows(create_numbers_df(spark, 1), table)
    for batch_id, numbers in (("a", (2, 2)), ("b", (3,)), ("a", (2, 2)), ("c", ())):
        tables.append_batch(create_numbers_df(spark, *numbers), table, batch_id)
    assert read_numbers(spark, table) == [1, 2, 2, 3]


def test_deduplication_scans_only_hour_partitions_in_batch(spark, work):
    table = work.table("cleaned", layouts.CLEANED_FEED)

    def append_departures(batch_id: str, *times: str) -> None:
        batch_df = spark.createDataFrame(
            [("departed", utc_time(time)) for time in times],
            ["event_type", "notify_time"],
        )
        tables.append_deduplicated(
            batch_df, table, batch_id, ["event_type"], "notify_time"
        )

    append_departures("first", "08:30", "09:30")
    Path(max(work.rows(table).inputFiles()).removeprefix("file:")).write_text(
        "made unreadable for the test"
    )
    append_departures("second", "08:30", "10:30")
    assert values(
        tables.read_table(spark, table).filter("batch_id = 'second'"), "notify_time"
    ) == [utc_time("10:30")]


def test_large_batch_is_repartitioned_despite_single_shuffle_partition(
    spark, work, monkeypatch
):
    table = work.table("cleaned", layouts.CLEANED_FEED)
    original_clustered_for = tables.clustered_for
    partition_sizes = []

    def record_partition_sizes(batch_df, target):
        partition_sizes.extend(
            values(
                batch_df.groupBy(F.spark_partition_id().alias("part")).count(), "count"
            )
        )
        return original_clustered_for(batch_df, target)

    # Generate synthetic 1 KB payloads that compress poorly.
    payload_expr = "array_join(transform(sequence(1, 8), n -> sha2(concat(id, '-', n), 512)), '') AS event_data"
    backlog_df = spark.range(60_000).selectExpr(
        "'departed' AS event_type", "timestamp_millis(id) AS notify_time", payload_expr
    )
    monkeypatch.setattr(tables, "clustered_for", record_partition_sizes)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        tables.append_deduplicated(
            backlog_df.distinct(), table, "backlog", ["event_type"], "notify_time"
        )
    assert (
        work.rows(table).count() == sum(partition_sizes) == 60_000
        and max(partition_sizes) < 30_000
    )


def test_full_overwrite_ignores_session_partition_overwrite_mode(spark, table):
    tables.append_batch(create_numbers_df(spark, 1), table, "a")
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        tables.replace_rows(
            create_numbers_df(spark, 2).withColumn("batch_id", F.lit("b")), table
        )
    assert read_numbers(spark, table) == [2]


@pytest.mark.parametrize("listings_are_pruned", ["true", "false"])
def test_replace_where_clears_only_matching_partitions_without_new_rows(
    spark, table, listings_are_pruned
):
    single_partition_df = spark.createDataFrame(
        list(enumerate("abc")), "number int, batch_id string"
    ).coalesce(1)
    tables.replace_rows(single_partition_df, table)
    with session_settings(
        spark, {"spark.sql.hive.manageFilesourcePartitions": listings_are_pruned}
    ):
        tables.replace_where(
            create_numbers_df(spark, 7).withColumn("batch_id", F.lit("a")),
            table,
            F.col("batch_id") <= "b",
        )
    assert read_numbers(spark, table) == [2, 7]


def test_streaming_sink_must_be_partitioned_by_batch_id(spark, work):
    with pytest.raises(JobSetupError, match="partitioned by batch_id"):
        tables.require_partitioned(
            spark, work.table("flat", Layout(NOTES_LAYOUT.columns)), by="batch_id"
        )


def test_update_interrupted_after_truncation_recovers_from_journal(
    spark, work, table, monkeypatch
):
    tables.append_batch(create_numbers_df(spark, 1, 2), table, "a")
    updater = tables.TableUpdater(spark, table, work.path("journal"))

    def truncate_and_interrupt(df, target):
        tables.replace_rows(df.limit(0), target)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, "replace_partitions", truncate_and_interrupt)
        updater.replace_partitions(
            updater.read().withColumn("number", F.col("number") * 10)
        )
    assert read_numbers(spark, table) == []
    assert sorted(values(updater.read(), "number")) == [10, 20]

    tables.append_batch(create_numbers_df(spark, 3), table, "a")
    assert values(updater.read(), "number") == [3]


def test_session_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.blocktime.unset": "x"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir in scratch_folder(spark, "test")
