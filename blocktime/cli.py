"""Run a flight data job. Arguments can also be read from a file, one per line, named as @FILE."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta

from pyspark.sql import SparkSession

from blocktime.config import JobConfig, Mode, StreamOptions, Tables, Until
from blocktime.errors import InvalidInputError, JobSetupError
from blocktime.jobs import (
    compaction,
    delay_table,
    deliveries,
    feed,
    locations,
    reload,
    report_merge,
    retention,
)
from blocktime.jobs.main import run
from blocktime.models.arrivals import fit_arrival_delay
from blocktime.plans.catalog import all_plans
from blocktime.runtime import APPLICATION_SETTINGS
from blocktime.sources import layouts
from blocktime.sources.bus import Bus, FileBus, KafkaBus
from blocktime.sources.tables import create_table
from blocktime.streaming import (
    accuracy,
    board,
    dedup,
    delays,
    flight_files,
    hourly,
    intake,
    pairing,
    prediction,
    sessions,
    status,
)

Arguments = argparse.Namespace

# The tables that ``create-tables`` makes for the main jobs, by how flights will reach them.
TABLES_BY_LOAD_MODE = {
    "whole": layouts.FULL_LOAD_LAYOUTS,
    "by-date": layouts.DATE_LOAD_LAYOUTS,
    "as-delivered": layouts.INCREMENTAL_LOAD_LAYOUTS,
}
INPUT_TABLES = {"flights": layouts.FLIGHTS, "zone_offsets": layouts.ZONE_OFFSETS}

# The streaming jobs that write one table, and the layout of that table.
STREAM_JOBS = {
    "delay-windows": (delays.run_delay_windows, layouts.DELAYS),
    "alerts": (delays.run_delay_alerts, layouts.ALERTS),
    "board": (board.run_airport_board, layouts.AIRPORT_BOARD),
    "sessions": (sessions.run_airport_sessions, layouts.SESSIONS),
    "status": (status.run_flight_status, layouts.FLIGHT_STATUS),
    "pairing": (pairing.run_flight_pairing, layouts.OUTCOMES),
    "prediction": (prediction.run_arrival_prediction, layouts.PREDICTIONS),
    "accuracy": (accuracy.run_prediction_accuracy, layouts.PREDICTION_ERRORS),
    "taxi-times": (hourly.run_taxi_quantiles, layouts.TAXI_QUANTILES),
    "feed-health": (hourly.run_feed_health, layouts.FEED_HEALTH),
    "dead-letters": (intake.run_dead_letters, layouts.DEAD_LETTERS),
    "recorder": (intake.run_recorder, layouts.RECEIVED),
    "dedup": (dedup.run_message_dedup, layouts.CLEANED_FEED),
}
EXTRA_TABLES = {name: layout for name, (_, layout) in STREAM_JOBS.items()} | {
    "missed": layouts.MISSED,
    "current-flights": layouts.CURRENT_FLIGHTS,
    "rejected-by-file": layouts.REJECTED_LINES_BY_FILE,
    "daily-totals": layouts.DAILY_TOTALS,
}


def _extract_dataclass_args(args: Arguments, settings: type) -> dict:
    """The arguments that were given and are fields of the dataclass ``settings``."""
    return {
        field.name: getattr(args, field.name)
        for field in fields(settings)
        if field.name in args
    }


def _build_tables(args: Arguments) -> Tables:
    tables = Tables(**_extract_dataclass_args(args, Tables))
    return tables.in_database(args.database) if "database" in args else tables


def _build_job_config(args: Arguments, **more) -> JobConfig:
    return JobConfig(
        **_extract_dataclass_args(args, JobConfig), tables=_build_tables(args), **more
    )


def _bus(args: Arguments) -> Bus:
    return (
        KafkaBus(**_extract_dataclass_args(args, KafkaBus))
        if "servers" in args
        else FileBus(**_extract_dataclass_args(args, FileBus))
    )


def _build_stream_options(args: Arguments) -> StreamOptions:
    return StreamOptions(**_extract_dataclass_args(args, StreamOptions))


def create_tables(spark: SparkSession, args: Arguments) -> None:
    """Create the empty tables that the main jobs write. Existing tables are left alone."""
    inputs = {role: INPUT_TABLES[role] for role in args.inputs}
    for role, layout in (
        TABLES_BY_LOAD_MODE[args.loaded] | layouts.STREAMING_LAYOUTS | inputs
    ).items():
        create_table(spark, getattr(_build_tables(args), role), layout)


def create_stream_table(spark: SparkSession, args: Arguments) -> None:
    """Create the empty table that one of the further jobs writes."""
    create_table(spark, args.output_table, EXTRA_TABLES[args.job])


def build_zone_offsets(spark: SparkSession, args: Arguments) -> None:
    """Fill the zone offsets table from the IANA time zone database."""
    locations.build_zone_offsets(
        spark, _build_job_config(args), args.first_year, args.last_year
    )


def extract_locations(spark: SparkSession, args: Arguments) -> None:
    """Turn the airport master into a location CSV."""
    config = _build_job_config(args)
    locations.extract_locations(
        spark,
        config.airport_master,
        config.tables.zone_polygons,
        args.output,
        config.country,
    )


def batch(spark: SparkSession, args: Arguments) -> None:
    """Correct all flights, and replace the JSON export, the corrected table and the event table."""
    run(spark, _build_job_config(args, mode=Mode.BATCH))


def export_feed(spark: SparkSession, args: Arguments) -> None:
    """Publish a time range of the event table, one feed per event type."""
    feed.export_feed(
        spark, _build_tables(args).events, args.start, args.end, _bus(args)
    )


def publish_range(spark: SparkSession, args: Arguments) -> None:
    """Add the next time range of the event table to a live bus of files."""
    feed.publish_range(
        spark, _build_tables(args).events, args.start, args.end, FileBus(args.path)
    )


def streaming(spark: SparkSession, args: Arguments) -> None:
    """Archive departures and arrivals, and publish each airport's delays over the last hour."""
    run(
        spark,
        _build_job_config(
            args,
            mode=Mode.STREAMING,
            bus=_bus(args),
            stream=_build_stream_options(args),
        ),
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run one of the further streaming jobs."""
    own = {
        name: getattr(args, name)
        for name in ("threshold", "silence", "model_path", "missed_table")
        if name in args
    }
    STREAM_JOBS[args.job][0](
        spark, _bus(args), args.output_table, _build_stream_options(args), **own
    )


def reload_dates(spark: SparkSession, args: Arguments) -> None:
    """Correct a range of flight dates again, leaving the other dates alone."""
    dates = reload.DateRange(**_extract_dataclass_args(args, reload.DateRange))
    reload.reload_dates(
        spark,
        _build_tables(args),
        locations.load_zones(spark, _build_job_config(args)),
        dates,
        args.load_no,
    )


def load_files(spark: SparkSession, args: Arguments) -> None:
    """Replace the raw flights table with a folder of JSON-lines files."""
    deliveries.load_flight_files(
        spark, args.folder, _build_tables(args), "strict" in args
    )


def correct_files(spark: SparkSession, args: Arguments) -> None:
    """Replace the corrected and event tables straight from a folder of JSON-lines files."""
    zones = locations.load_zones(spark, _build_job_config(args))
    deliveries.correct_flight_files(
        spark, args.folder, zones, _build_tables(args), "strict" in args
    )


def watch_files(spark: SparkSession, args: Arguments) -> None:
    """Append the corrected flights and events of JSON-lines files as they are delivered."""
    zones = locations.load_zones(spark, _build_job_config(args))
    limit = getattr(args, "files_per_batch", None)
    flight_files.run_flight_files(
        spark,
        args.folder,
        zones,
        _build_tables(args),
        _build_stream_options(args),
        limit,
    )


def merge_files(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery of JSON-lines files into a table with one current row per flight."""
    report_merge.merge_flight_files(
        spark, args.folder, args.output_table, args.quarantine_table, "strict" in args
    )


def expire_events(spark: SparkSession, args: Arguments) -> None:
    """Fold the archive's old events into daily totals per airport, and delete them."""
    retention.expire_events(
        spark, _build_tables(args).archive, args.totals_table, args.before
    )


def backfill_delays(spark: SparkSession, args: Arguments) -> None:
    """Compute the delay windows of all raw flights in one batch."""
    delay_table.backfill_delays(
        spark, _build_tables(args), locations.load_zones(spark, _build_job_config(args))
    )


def repair_delays(spark: SparkSession, args: Arguments) -> None:
    """Merge the messages that the stream dropped as late into the delay table."""
    time_range = getattr(args, "between", None)
    report = delay_table.repair_delays(
        spark, _bus(args), _build_tables(args).delays, time_range, "drained" in args
    )
    report.groupBy("action").agg({"*": "count", "recovered": "sum"}).show()


def compact_events(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the event table into few files per event date."""
    print(
        f"the old files are kept as the table {compaction.compact_events(spark, _build_tables(args).events)}"
    )


def compact_delays(spark: SparkSession, args: Arguments) -> None:
    """Merge the delay table's micro-batches into few files per date."""
    print(
        f"the old files are kept as the table {compaction.compact_delays(spark, _build_tables(args).delays)}"
    )


def fold_status(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the table of the status stream with one row per flight."""
    print(
        f"the old files are kept as the table {status.compact_flight_status(spark, args.output_table)}"
    )


def fit_model(spark: SparkSession, args: Arguments) -> None:
    """Fit and save the arrival delay model that the prediction stream applies."""
    fit_arrival_delay(spark.table(_build_tables(args).flights)).save(
        spark, args.model_path
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a dataset folder, and show its result or write it to a new folder."""
    result = all_plans()[args.name](spark, args.data_dir)
    if "output" in args:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def minutes(text: str) -> timedelta | None:
    return None if text == "unlimited" else timedelta(minutes=float(text))


def _table_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("tables")
    group.add_argument(
        "--database", help="where the tables are, unless their names say otherwise"
    )
    for table in fields(Tables):
        option = f"--{table.name.replace('_', '-')}-table"
        group.add_argument(
            option, dest=table.name, metavar="NAME", help=f"default: {table.default}"
        )


def _airport_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--airport-master", metavar="PATH", help="the airport master CSV"
    )
    source.add_argument(
        "--location-csv", metavar="PATH", help="id,latitude,longitude,zone lines"
    )
    parser.add_argument(
        "--country", help=f"the master's lines to keep; default: {JobConfig.country}"
    )


def _strict_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on invalid input instead of setting it aside",
    )


def _bus_options(parser: argparse.ArgumentParser) -> None:
    bus = parser.add_mutually_exclusive_group(required=True)
    bus.add_argument("--bus-folder", dest="path", help="a bus of Parquet files")
    bus.add_argument("--kafka-servers", dest="servers", help="a Kafka bus")
    parser.add_argument(
        "--topic-prefix", help="Kafka: what precedes the event type in a topic's name"
    )
    parser.add_argument(
        "--replayed",
        action="store_true",
        help="Kafka: the topics were filled from history",
    )


def _range_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--start", required=True, help="such as '2015-05-01 00:00:00 UTC'"
    )
    parser.add_argument("--end", required=True, help="not included")


def _stream_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("streaming")
    group.add_argument(
        "--checkpoint",
        metavar="FOLDER",
        required=True,
        help="shared, and this job's alone",
    )
    group.add_argument(
        "--until", type=Until, choices=list(Until), help="when to end; default: stopped"
    )
    group.add_argument(
        "--interval",
        type=minutes,
        metavar="MINUTES",
        help="between micro-batches; default: 1",
    )
    group.add_argument(
        "--allowed-lateness",
        type=minutes,
        metavar="MINUTES",
        help="or unlimited; default: 0",
    )
    group.add_argument(
        "--idle-timeout",
        type=minutes,
        metavar="MINUTES",
        help="the longest wait for a slow channel",
    )
    group.add_argument(
        "--heartbeat",
        action="store_true",
        help="close windows even if all channels are silent",
    )
    group.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="take a backlog of files in steps",
    )
    group.add_argument(
        "--parsing-tasks",
        type=int,
        metavar="N",
        help="spread each micro-batch before parsing",
    )
    group.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="fixed when the checkpoint is made",
    )
    _strict_option(parser)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blocktime", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        parent, name: str, described_by: Callable, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        # Options that are not given stay out of the result, so the jobs' own defaults apply.
        summary = described_by.__doc__.splitlines()[0]
        added = parent.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for add_options in option_sets:
            add_options(added)
        return added

    def command(action: Callable, *option_sets: Callable) -> argparse.ArgumentParser:
        added = add(commands, action.__name__.replace("_", "-"), action, *option_sets)
        added.set_defaults(action=action)
        return added

    options = command(batch, _table_options, _airport_options, _strict_option)
    options.add_argument(
        "--json-export", metavar="FOLDER", required=True, help="replaced by each run"
    )
    options.add_argument(
        "--sample-rate", type=float, help="the share of flights to use in a trial run"
    )
    options.add_argument("--seed", type=int, help="of the sample")

    options = command(export_feed, _table_options, _bus_options, _range_options)
    options.add_argument(
        "--partitions",
        type=int,
        metavar="N",
        help="Kafka, required: how many each topic has",
    )

    command(publish_range, _table_options, _range_options).add_argument(
        "--bus-folder", dest="path", required=True
    )
    command(streaming, _table_options, _bus_options, _stream_options)

    jobs = command(stream).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, _) in STREAM_JOBS.items():
        add(jobs, name, job, _bus_options, _stream_options).add_argument("output_table")
    jobs.choices["delay-windows"].add_argument(
        "--missed-table", metavar="NAME", help="counts what came too late"
    )
    jobs.choices["alerts"].add_argument(
        "--threshold", type=float, metavar="MINUTES", help="default: 30"
    )
    jobs.choices["sessions"].add_argument(
        "--silence", type=minutes, metavar="MINUTES", help="default: 30"
    )
    for name in ("prediction", "accuracy"):
        jobs.choices[name].add_argument(
            "--model-path", required=True, help="as saved by fit-model"
        )

    options = command(reload_dates, _table_options, _airport_options)
    options.add_argument("--first", type=date.fromisoformat, metavar="DATE")
    options.add_argument(
        "--last", type=date.fromisoformat, metavar="DATE", help="included"
    )
    options.add_argument(
        "--load-no", type=int, required=True, help="stored with every row of this load"
    )

    command(load_files, _table_options, _strict_option).add_argument("folder")
    command(
        correct_files, _table_options, _airport_options, _strict_option
    ).add_argument("folder")
    command(
        watch_files, _table_options, _airport_options, _stream_options
    ).add_argument("folder")
    command(backfill_delays, _table_options, _airport_options)

    options = command(merge_files, _strict_option)
    for name in ("folder", "output_table", "quarantine_table"):
        options.add_argument(name)

    options = command(expire_events, _table_options)
    options.add_argument("totals_table")
    options.add_argument(
        "--before", required=True, help="such as '2015-06-02 00:00:00 UTC'"
    )

    options = command(repair_delays, _table_options, _bus_options)
    options.add_argument(
        "--drained",
        action="store_true",
        help="the stream has ended, so no window is left to it",
    )
    options.add_argument(
        "--between",
        nargs=2,
        metavar=("START", "END"),
        help="the window starts to recompute",
    )

    command(compact_events, _table_options)
    command(compact_delays, _table_options)
    command(fold_status).add_argument("output_table")
    command(fit_model, _table_options).add_argument("model_path")

    options = command(extract_locations, _table_options)
    options.add_argument("airport_master")
    options.add_argument("output")
    options.add_argument("--country")

    options = command(build_zone_offsets, _table_options)
    options.add_argument("first_year", type=int)
    options.add_argument("last_year", type=int)
    options.add_argument(
        "--location-csv",
        metavar="PATH",
        help="take the zones from here, not from the polygons",
    )

    options = command(create_tables, _table_options)
    options.add_argument(
        "--loaded",
        choices=list(TABLES_BY_LOAD_MODE),
        default="whole",
        help="how flights will arrive",
    )
    options.add_argument(
        "--inputs",
        nargs="+",
        choices=list(INPUT_TABLES),
        default=[],
        help="create these too",
    )

    options = command(create_stream_table)
    options.add_argument("job", choices=list(EXTRA_TABLES))
    options.add_argument("output_table")

    options = command(query)
    options.add_argument("data_dir")
    options.add_argument("--output", metavar="FOLDER")
    names = options.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, plan in all_plans().items():
        add(names, name, plan)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("blocktime").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"blocktime {args.action.__name__}").config(
        map=APPLICATION_SETTINGS
    )
    try:
        args.action(builder.getOrCreate(), args)
    except (JobSetupError, InvalidInputError) as error:
        parser.exit(1, f"blocktime: {error}\n")
