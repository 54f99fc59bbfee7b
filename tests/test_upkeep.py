"""Tests for report merging and event retention with out-of-order input, reruns and interruptions."""

from datetime import date

import pytest

from blocktime.jobs import retention
from blocktime.jobs.report_merge import merge_flight_files
from blocktime.sources import layouts
from blocktime.sources.tables import append_batch
from tests.builders import utc_time, event, events, flight_json_line, values


def test_late_or_redelivered_file_does_not_overwrite_newer_report(
    spark, work, tmp_path
):
    tables = work.table("current", layouts.CURRENT_FLIGHTS), work.table(
        "rejected", layouts.REJECTED_LINES_BY_FILE
    )
    lines_by_file = {
        "b.json": [
            flight_json_line(dep_delay=None),
            flight_json_line(dep_delay=-3, arr_delay=None),
            "cut off",
        ],
        "a.json": [
            flight_json_line(dep_delay=99),
            flight_json_line(crs_dep_time="930"),
        ],
    }
    for run_index, file_name in enumerate(("b.json", "a.json", "b.json")):
        (tmp_path / str(run_index)).mkdir()
        (tmp_path / str(run_index) / file_name).write_text(
            "\n".join(lines_by_file[file_name])
        )
        merge_flight_files(spark, f"{tmp_path}/{run_index}", *tables)
    current_rows = values(
        work.rows(tables[0]),
        "dep_delay",
        "arr_delay",
        "file_name",
        "first_file",
        "reports",
    )
    assert sorted(current_rows) == [
        (-3, None, "b.json", "a.json", 3),
        (5, -2, "a.json", "a.json", 1),
    ]
    assert values(work.rows(tables[1]), "file_name", "line_text") == [
        ("b.json", "cut off")
    ]


def test_retention_interrupted_between_table_writes_counts_events_once(
    spark, work, monkeypatch
):
    archive_table = work.table("archive", layouts.ARCHIVE)
    totals_table = work.table("totals", layouts.DAILY_TOTALS)

    def archive_departures(batch_id: str, delays_by_time: dict[str, int]) -> None:
        rows = (
            event("departed", time, dep_delay=delay)
            for time, delay in delays_by_time.items()
        )
        append_batch(events(spark, *rows).drop("event_data"), archive_table, batch_id)

    def raise_interrupt(*_) -> None:
        raise KeyboardInterrupt

    archive_departures("first", {"09:00": 1, "12:00": 3})
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(retention, "replace_where", raise_interrupt)
        retention.expire_events(
            spark, archive_table, totals_table, "2015-06-01 12:00:00 UTC"
        )
    archive_departures("late", {"10:00": 8})
    for _ in range(2):
        retention.expire_events(
            spark, archive_table, totals_table, "2015-06-01 12:00:00 UTC"
        )
        assert values(work.rows(archive_table), "event_time") == [utc_time("12:00")]
        daily_stats_df = retention.compute_daily_statistics(
            spark, archive_table, totals_table
        )
        assert values(daily_stats_df, *daily_stats_df.columns) == [
            ("AAA", date(2015, 6, 1), "totals", 3, 4.0, None)
        ]
