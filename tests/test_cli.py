"""End-to-end CLI tests, from table creation to published delays."""

import shlex
from datetime import date
from pathlib import Path

import pytest

from blocktime.cli import build_parser, main
from blocktime.jobs.locations import read_locations
from blocktime.models.arrivals import fit_arrival_delay
from blocktime.plans import batch, batch_sql, streams_sql
from blocktime.runtime import JOB_SETTINGS, session_settings
from tests.builders import CHICAGO, flight_json_line, message, messages, values
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def blocktime(spark):
    """Yield a CLI runner that uses the test Spark session, then restore the session's settings."""
    with session_settings(spark, {**JOB_SETTINGS, "spark.sql.session.timeZone": "UTC"}):
        yield lambda *args: main(args)


def test_batch_export_and_streaming_jobs_run_end_to_end(
    blocktime, work, small_dir, tmp_path
):
    input_tables = ("flights", "zone_polygons", "zone_offsets")
    table_args = [
        f"--{name.replace('_', '-')}-table={work.data.table_name(name)}"
        for name in input_tables
    ]
    (tmp_path / "site").write_text(
        "\n".join([f"--database={work.database}", *table_args])
    )
    args_file = f"@{tmp_path}/site"
    bus = f"--bus-folder={work.path('bus')}"
    master = work.text_file("airport_lines")

    blocktime("create-tables", args_file, "--loaded=by-date")
    blocktime(
        "batch",
        args_file,
        "--airport-master",
        master,
        "--json-export",
        work.path("json"),
    )
    blocktime(
        "export-feed",
        args_file,
        bus,
        "--start",
        batch.FEED_START,
        "--end",
        batch.FEED_END,
    )
    blocktime(
        "streaming",
        args_file,
        bus,
        "--checkpoint",
        work.path("delays"),
        "--until=drained",
    )
    delays_df = work.rows(f"{work.database}.airport_delays")
    assert_same_rows(delays_df, run_sql(streams_sql.FLIGHTS_TO_DELAY_TABLE, small_dir))

    alerts_table = f"{work.database}.alerts"
    blocktime("create-stream-table", "alerts", alerts_table)
    blocktime(
        "stream",
        "alerts",
        alerts_table,
        bus,
        "--checkpoint",
        work.path("alerts"),
        "--until=drained",
        "--threshold=5",
    )
    assert 5 <= min(values(work.rows(alerts_table), "peak_avg_dep_delay")) < 30


@pytest.fixture
def supplier(blocktime, work, tmp_path):
    """Provide a factory that sets up file ingestion and returns CLI arguments and an input directory with one flight."""

    def set_up_ingestion(load_mode: str):
        (tmp_path / "locations.csv").write_text(
            f"{CHICAGO},41.98,-87.9,America/Chicago\n"
        )
        common_args = (
            f"--database={work.database}",
            f"--location-csv={tmp_path}/locations.csv",
        )
        blocktime(
            "create-tables",
            common_args[0],
            "--loaded",
            load_mode,
            "--inputs",
            "flights",
            "zone_offsets",
        )
        blocktime("build-zone-offsets", *common_args, "2015", "2015")
        (tmp_path / "in").mkdir()
        (tmp_path / "in" / "first.json").write_text(
            flight_json_line(dep_time="1730", arr_time="1900")
        )
        return common_args, tmp_path / "in"

    return set_up_ingestion


def test_incremental_ingestion_resumes_after_compaction(blocktime, work, supplier):
    common_args, input_dir = supplier("as-delivered")
    watch_args = (
        "watch-files",
        *common_args,
        str(input_dir),
        "--checkpoint",
        work.path("watch"),
        "--until=caught-up",
    )
    blocktime(*watch_args)
    blocktime("compact-events", common_args[0])
    (input_dir / "second.json").write_text(flight_json_line())
    blocktime(*watch_args)
    assert len(values(work.rows(f"{work.database}.flight_events"), "event_date")) == 6


def test_reload_and_backfill_succeed_after_compaction(blocktime, work, supplier):
    common_args, input_dir = supplier("by-date")
    blocktime("correct-files", *common_args, str(input_dir))
    blocktime("compact-events", common_args[0])
    (input_dir / "first.json").write_text(flight_json_line())
    blocktime("load-files", common_args[0], str(input_dir), "--strict")
    blocktime("reload-dates", *common_args, "--first=2015-01-05", "--load-no=2")
    assert (
        values(work.rows(f"{work.database}.flight_events"), "event_date", "load_no")
        == [(date(2015, 1, 5), 2)] * 3
    )
    blocktime("backfill-delays", *common_args)
    assert work.rows(f"{work.database}.airport_delays").count() == 24


def test_repair_and_prediction(blocktime, spark, work):
    database = f"--database={work.database}"
    bus = f"--bus-folder={work.path('bus')}"
    table = f"{work.database}.eta"
    messages_df = messages(
        spark,
        message("departed", "10:03"),
        message("wheelsoff", "10:20", dep_delay=100, taxi_out=17),
    )
    messages_df.write.parquet(work.path("bus"))
    blocktime("create-tables", database)
    blocktime("repair-delays", database, bus, "--drained")
    blocktime("compact-delays", database)
    assert work.rows(f"{work.database}.airport_delays").count() == 12

    blocktime(
        "fit-model",
        "--flights-table",
        work.data.table_name("flights"),
        work.path("model"),
    )
    blocktime("create-stream-table", "prediction", table)
    stream_args = (
        "--checkpoint",
        work.path("eta"),
        "--until=caught-up",
        "--model-path",
        work.path("model"),
    )
    blocktime("stream", "prediction", table, bus, *stream_args)
    model = fit_arrival_delay(work.data.read("flights"))
    expected = (
        model.intercept
        + 100 * model.weights["dep_delay"]
        + 17 * model.weights["taxi_out"]
    )
    assert values(work.rows(table), "predicted_arr_delay") == [pytest.approx(expected)]


def test_extract_locations_matches_reference_sql(blocktime, spark, work, small_dir):
    polygon_args = ("--zone-polygons-table", work.data.table_name("zone_polygons"))
    blocktime(
        "extract-locations",
        *polygon_args,
        work.text_file("airport_lines"),
        work.path("out"),
    )
    assert_same_rows(
        read_locations(spark, work.path("out")),
        run_sql(batch_sql.AIRPORT_LOCATION_EXTRACT, small_dir),
    )


def test_runs_query_by_name(blocktime, small_dir, capsys):
    blocktime("query", small_dir, "carrier_monthly_ontime")
    assert "on_time_share" in capsys.readouterr().out


def test_readme_commands_parse():
    readme = (Path(__file__).parents[1] / "README.md").read_text().replace("\\\n", "")
    script = "".join(
        block.partition("```")[0] for block in readme.split("```shell")[1:]
    )
    commands = [
        shlex.split(line, comments=True)
        for line in script.splitlines()
        if line.startswith("blocktime ")
    ]
    actions = [
        build_parser().parse_args(command[1:]).action
        for command in commands
        if "--help" not in command
    ]
    assert len(set(actions)) == 6


def test_setup_error_prints_message_and_exits_nonzero(blocktime, capsys):
    with pytest.raises(SystemExit) as exc_info:
        blocktime(
            "batch",
            "--database=nowhere",
            "--airport-master=airports.csv",
            "--json-export=json",
        )
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.startswith(
        "blocktime: these tables do not exist: nowhere.corrected_flights"
    )
