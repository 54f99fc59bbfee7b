"""Tests for batch job table writes: reruns, recovery from interruptions, and validation errors."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blocktime.config import JobConfig, Mode
from blocktime.errors import InvalidInputError, JobSetupError
from blocktime.jobs import compaction, correction
from blocktime.jobs.delay_table import (
    backfill_delays,
    repair_delays,
    compute_windows_from_messages,
)
from blocktime.jobs.deliveries import load_flight_files
from blocktime.jobs.feed import export_feed
from blocktime.jobs.main import run
from blocktime.jobs.reload import DateRange, reload_dates
from blocktime.operators.events import as_messages, flight_events, flight_json_lines
from blocktime.plans import batch, batch_sql
from blocktime.sources import layouts
from blocktime.sources.bus import FileBus
from blocktime.sources.files import read_lines
from blocktime.sources.tables import append_batch, replace_rows
from blocktime.streaming.delays import run_delay_windows
from tests.builders import (
    utc_time,
    event,
    events,
    make_flight,
    flight_json_line,
    flights,
    message,
    messages,
    values,
    zone_lookup,
)
from tests.comparison import assert_same_rows, run_sql


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def stop(*_):
    raise KeyboardInterrupt


def test_rerun_after_interruption_overwrites_all_sampled_outputs(
    spark, work, small_dir, monkeypatch
):
    config = batch.correction_config(work)
    tables = config.tables

    def read_json_export():
        return read_lines(spark, config.json_export).toDF("json_line")

    run(spark, replace(config, sample_rate=0.2))
    sampled_df = work.rows(tables.corrected)
    assert 450 < sampled_df.count() < 750
    assert_same_rows(read_json_export(), flight_json_lines(sampled_df))
    assert_same_rows(work.rows(tables.events), flight_events(sampled_df))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(correction, "replace_events", stop)
        run(spark, config)
    run(spark, config)
    assert_same_rows(
        work.rows(tables.corrected), run_sql(batch_sql.BATCH_CORRECTION, small_dir)
    )
    assert_same_rows(
        work.rows(tables.events), run_sql(batch_sql.BATCH_EVENT_TABLE, small_dir)
    )
    assert_same_rows(
        work.rows(tables.rejected_flights), run_sql(batch_sql.BATCH_REJECTS, small_dir)
    )
    assert_same_rows(
        read_json_export(), run_sql(batch_sql.BATCH_JSON_EXPORT, small_dir)
    )


def test_sampled_run_row_counts_reconcile(spark, medium, medium_dir):
    (counts,) = batch.batch_correction_sampled(spark, medium_dir).collect()
    expected = counts.flights_read * batch.TRIAL_SAMPLE_RATE
    assert counts.flights_read == medium.read("flights").count()
    assert abs(counts.sampled - expected) <= 2 + 5 * expected**0.5
    assert (
        counts.json_lines
        == counts.corrected_rows
        == counts.sampled - counts.rejected
        > 0
    )
    assert counts.event_rows == counts.corrected_times


def test_correction_validates_config_and_input_before_writing(spark, work):
    config = batch.correction_config(work)
    error_cases = [
        (replace(config, json_export=None), JobSetupError, "JSON export"),
        (
            replace(config, tables=replace(config.tables, events="mistyped")),
            JobSetupError,
            "mistyped",
        ),
        (replace(config, airport_master=None), JobSetupError, "airport master"),
        (replace(config, sample_rate=-1), JobSetupError, "sample rate"),
        (replace(config, strict=True), InvalidInputError, "invalid"),
        (JobConfig(Mode.STREAMING), JobSetupError, "needs a bus"),
    ]
    for failing_config, error_type, pattern in error_cases:
        with pytest.raises(error_type, match=pattern):
            run(spark, failing_config)
    assert (
        work.rows(config.tables.corrected).isEmpty()
        and not to_local_path(config.json_export).exists()
    )


@pytest.mark.parametrize(
    "name", ["notes.txt", "table/part-00000.txt", "part-00000.parquet"]
)
def test_directory_with_unrelated_files_is_not_overwritten(spark, work, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("precious")
    with pytest.raises(JobSetupError, match="not from an earlier run"):
        run(spark, JobConfig(json_export=str(tmp_path)))
    with pytest.raises(JobSetupError, match="not from an earlier run"):
        FileBus(str(tmp_path)).publish(as_messages(events(spark)))
    assert (tmp_path / name).read_text() == "precious"


def test_reload_overwrites_only_partitions_in_date_range(spark, work):
    tables = work.tables(flights=layouts.FLIGHTS, **layouts.DATE_LOAD_LAYOUTS)
    zones = zone_lookup(spark)
    day1, day2, day3 = (date(2015, 1, day) for day in (1, 2, 3))

    def list_day1_files():
        files = (
            work.rows(tables.corrected).inputFiles()
            + work.rows(tables.events).inputFiles()
        )
        return {uri for uri in files if str(day1) in uri}

    overnight_flights = [
        make_flight(fl_date=day, dep_time="2330") for day in (day1, day2, day3)
    ]
    replace_rows(flights(spark, *overnight_flights), tables.flights)
    reload_dates(spark, tables, zones, DateRange(), 1)
    original_files = list_day1_files()

    duplicates = [make_flight(fl_date=day2)] * 2
    replace_rows(
        flights(spark, *duplicates, make_flight(fl_date=day3, origin=None)),
        tables.flights,
    )
    for _ in range(2):
        reload_dates(spark, tables, zones, DateRange(day2, day3), 2)
        expected = [(day1, 1), (day2, 2), (day2, 2)]
        assert (
            sorted(values(work.rows(tables.corrected), "fl_date", "load_no"))
            == expected
        )
        assert sorted(values(work.rows(tables.events), "fl_date", "load_no")) == sorted(
            expected * 3
        )
        assert values(work.rows(tables.rejected_flights), "fl_date", "load_no") == [
            (day3, 2)
        ]
        assert list_day1_files() == original_files


def test_reload_does_not_sort_or_shuffle_events(spark, work, monkeypatch):
    tables = work.tables(flights=layouts.FLIGHTS, **layouts.DATE_LOAD_LAYOUTS)
    original_sql = spark.sql
    plans = []

    def capture_plan_and_run(statement, args=None, **kwargs):
        if statement.startswith("INSERT") and args["table"] == tables.events:
            plans.append(
                original_sql(f"EXPLAIN {statement}", args, **kwargs).first()[0]
            )
        return original_sql(statement, args, **kwargs)

    days = [date(2015, 1, day) for day in (1, 2, 3)]
    replace_rows(
        flights(spark, *(make_flight(fl_date=day) for day in days)), tables.flights
    )
    monkeypatch.setattr(spark, "sql", capture_plan_and_run)
    reload_dates(spark, tables, zone_lookup(spark), DateRange(), 1)
    (plan,) = plans
    assert "Generate" in plan and "Sort [" not in plan and "Exchange" not in plan
    assert sorted(values(work.rows(tables.events), "fl_date")) == sorted(days * 3)


def test_feed_files_are_sorted_by_time_and_overwritten_on_rerun(spark, work, medium):
    bus = FileBus(work.path("feeds"))
    table = medium.table_name("stored_events")
    export_feed(spark, table, "2015-04-01 00:00:00 UTC", "2015-06-01 00:00:00 UTC", bus)
    export_feed(spark, table, batch.FEED_START, batch.FEED_END, bus)
    assert_same_rows(
        bus.published(spark), run_sql(batch_sql.EVENT_FEED_EXPORT, medium.folder)
    )
    for channel in ("departed", "wheelsoff", "arrived"):
        files = sorted(to_local_path(bus.path).glob(f"event_type={channel}/*.parquet"))
        times = [
            time
            for path in files
            for time in pq.read_table(path)["notify_time"].to_pylist()
        ]
        assert times and times == sorted(times)


def test_feed_exports_only_completed_flights_in_half_open_range(spark, work):
    table = work.table("events", layouts.EVENTS)
    bus = FileBus(work.path("feeds"))
    not_completed = [
        event("departed", "10:30", diverted=True),
        event("arrived", "10:30", cancelled=None),
    ]
    replace_rows(
        events(
            spark,
            event("departed", "10:00"),
            event("departed", "11:00"),
            *not_completed,
        ),
        table,
    )
    export_feed(spark, table, "2015-06-01 10:00:00 UTC", "2015-06-01T11:00:00Z", bus)
    assert values(bus.published(spark), "event_timestamp") == [
        "2015-06-01T10:00:00+00:00"
    ]


@pytest.mark.parametrize(
    "start", ["soon", "", None, "2015-02-30 00:00:00 UTC", "2016-01-01 00:00:00 UTC"]
)
def test_feed_rejects_invalid_time_range(spark, work, start):
    with pytest.raises(JobSetupError):
        export_feed(
            spark,
            work.data.table_name("stored_events"),
            start,
            batch.FEED_END,
            FileBus(work.path("feeds")),
        )


def test_strict_load_fails_on_invalid_line_and_preserves_table(spark, work, tmp_path):
    tables = work.tables(flights=layouts.FLIGHTS, rejected_lines=layouts.REJECTED_LINES)
    (tmp_path / "first.json").write_text(
        f"{flight_json_line()}\r\n{flight_json_line(dep_delay='n/a')}\r\n"
    )
    load_flight_files(spark, str(tmp_path), tables)
    ((file_name, field_name),) = values(
        work.rows(tables.rejected_lines), "file_name", "field_name"
    )
    assert (file_name, field_name) == ("first.json", "dep_delay")

    (tmp_path / "second.json").write_text(flight_json_line())
    with pytest.raises(InvalidInputError, match="first.json"):
        load_flight_files(spark, str(tmp_path), tables, strict=True)
    assert work.rows(tables.flights).count() == 1


def test_each_input_line_is_loaded_or_rejected_verbatim(spark, tmp_path):
    bom_line = f"\N{BYTE ORDER MARK}{flight_json_line()}"
    valid_lines = [
        flight_json_line(taxi_in=".0"),
        flight_json_line(taxi_in=1).replace(",", ",\n", 1),
    ]
    rows = [("a b.json", bom_line), *(("c.json", line) for line in valid_lines)]
    spark.createDataFrame(rows, ["file_name", "line_text"]).write.parquet(
        f"{tmp_path}/flight_lines.parquet"
    )
    assert sorted(values(batch.flight_json_load(spark, tmp_path), "taxi_in")) == [0, 1]
    assert (
        values(batch.flight_json_rejects(spark, tmp_path), "file_name", "line_text")
        == rows[:1]
    )


@pytest.fixture
def scattered(work) -> str:
    table = work.table("events", layouts.EVENTS)
    replace_rows(work.data.read("stored_events").repartition(20), table)
    return table


@pytest.mark.parametrize("renames_done", [0, 1, 2])
def test_compaction_recovers_from_interruption_on_rerun(
    spark, work, small_dir, scattered, monkeypatch, renames_done
):
    side_effects = iter([compaction._rename] * renames_done + [stop])
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_rename", lambda *args: next(side_effects)(*args))
        try:
            compaction.compact_events(spark, scattered)
        except KeyboardInterrupt:
            assert renames_done < 2
    backup_table = compaction.compact_events(spark, scattered)

    compacted_df = work.rows(scattered)
    assert_same_rows(compacted_df, run_sql(batch_sql.EVENT_TABLE_COMPACTION, small_dir))
    assert work.rows(backup_table).count() == compacted_df.count()
    assert len(compacted_df.inputFiles()) == len(
        set(values(compacted_df, "event_date"))
    )
    for uri in compacted_df.inputFiles():
        times = pq.read_table(to_local_path(uri))["event_time"].to_pylist()
        assert times == sorted(times)


def test_compaction_merges_micro_batches_and_keeps_backup_readable(spark, work):
    table = work.table("events", layouts.INCREMENTAL_LOAD_LAYOUTS["events"])
    source_df = work.data.read("stored_events")
    for batch_id in "abc":
        append_batch(source_df, table, batch_id)
    backup_table = compaction.compact_events(spark, table)
    assert len(work.rows(table).inputFiles()) == len(
        set(values(work.rows(table), "event_date"))
    )
    assert_same_rows(
        work.rows(table).drop("event_date"), source_df.union(source_df).union(source_df)
    )
    assert_same_rows(
        work.rows(backup_table), source_df.union(source_df).union(source_df)
    )


def test_compaction_preserves_original_table_on_row_count_mismatch(
    spark, work, scattered, monkeypatch
):
    monkeypatch.setattr(
        compaction, "replace_rows", lambda df, table: replace_rows(df.offset(1), table)
    )
    with pytest.raises(RuntimeError, match="count different rows"):
        compaction.compact_events(spark, scattered)
    assert_same_rows(work.rows(scattered), work.data.read("stored_events"))


def test_backfill_is_idempotent_and_preserves_streamed_rows(spark, work):
    tables = work.tables(flights=layouts.FLIGHTS, delays=layouts.DELAYS)
    zones = zone_lookup(spark)
    append_batch(
        compute_windows_from_messages(messages(spark, message("departed", "10:03"))),
        tables.delays,
        "live",
    )
    replace_rows(flights(spark, make_flight()), tables.flights)
    for _ in range(2):
        backfill_delays(spark, tables, zones)
        assert work.rows(tables.delays).count() == 12 + 2 * 12


def test_repair_respects_time_range_and_is_idempotent(spark, work):
    table = work.table("delays", layouts.DELAYS)
    bus = FileBus(work.path("bus"))
    processed = message("departed", "10:03")
    late = [message("departed", "10:33"), message("departed", "20:03")]
    expired = message("departed", "05:03")
    append_batch(
        compute_windows_from_messages(messages(spark, processed, expired)),
        table,
        "live",
    )
    messages(spark, processed, *late).write.parquet(bus.path)

    def repair_and_count_actions(time_range=None) -> dict:
        report_df = repair_delays(spark, bus, table, time_range, drained=True)
        return dict(values(report_df.groupBy("action").count(), "action", "count"))

    assert repair_and_count_actions(("2015-06-01 09:00:00", "2015-06-01 12:00:00")) == {
        "kept": 6,
        "updated": 6,
        "inserted": 6,
    }
    assert max(values(work.rows(table), "window_start")) == utc_time("10:30")
    assert repair_and_count_actions() == {"kept": 18, "inserted": 12}
    assert repair_and_count_actions() == {"kept": 30}
    assert_same_rows(
        work.rows(table),
        compute_windows_from_messages(messages(spark, processed, *late, expired)),
    )


def test_repair_never_decreases_counts_and_skips_open_windows(spark, work):
    table = work.table("delays", layouts.DELAYS)
    bus = FileBus(work.path("bus"))
    processed = message("departed", "10:03")
    append_batch(
        compute_windows_from_messages(messages(spark, processed, processed)),
        table,
        "live",
    )
    messages(spark, processed, message("departed", "20:03")).write.parquet(bus.path)
    assert (
        values(repair_delays(spark, bus, table), "action", "recovered")
        == [("kept", 0)] * 12
    )
    assert values(work.rows(table), "num_flights") == [2] * 12


@pytest.mark.parametrize(
    "order",
    ["stream repair backfill", "backfill repair stream", "repair stream backfill"],
)
def test_delay_writers_produce_no_duplicate_windows_in_any_order(spark, work, order):
    tables = work.tables(flights=layouts.FLIGHTS, delays=layouts.DELAYS)
    bus = FileBus(work.path("bus"))
    # Flights depart AAA at 16:05 UTC and reach BBB at 17:58. The bus has more departures but fewer arrivals than the table.
    replace_rows(flights(spark, make_flight(), make_flight()), tables.flights)
    published = [message("departed", "2015-01-05 16:05")] * 3 + [
        message("arrived", "2015-01-05 17:58")
    ]
    messages(spark, *published).write.parquet(bus.path)
    writers = {
        "stream": lambda: run_delay_windows(
            spark, bus, tables.delays, work.replay(state_partitions=2)
        ),
        "repair": lambda: repair_delays(spark, bus, tables.delays, drained=True),
        "backfill": lambda: backfill_delays(spark, tables, zone_lookup(spark)),
    }
    for name in order.split():
        writers[name]()
    assert (
        sorted(values(work.rows(tables.delays), "airport", "num_flights"))
        == [("AAA", 3)] * 12 + [("BBB", 2)] * 12
    )
