"""Plans that run each batch job on a dataset and return its output."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import JobConfig, Mode
from blocktime.jobs import correction, deliveries, locations
from blocktime.jobs.compaction import compact_events
from blocktime.jobs.delay_table import backfill_delays
from blocktime.jobs.feed import export_feed
from blocktime.jobs.main import run
from blocktime.jobs.reload import DateRange, reload_dates
from blocktime.jobs.report_merge import merge_flight_files
from blocktime.operators.flight_lines import parse_flight_lines
from blocktime.plans.dataset import Workspace
from blocktime.runtime import job_settings, session_settings
from blocktime.schemas import CORRECTED_FLIGHT, EVENT_TIME_COLUMNS
from blocktime.sources import layouts
from blocktime.sources.bus import FileBus
from blocktime.sources.files import (
    PADDED_LINE_FEED,
    read_deliveries,
    read_lines,
    write_deliveries,
)
from blocktime.sources.tables import replace_rows

FEED_START = "2015-05-01 00:00:00 UTC"
FEED_END = "2015-05-04 00:00:00 UTC"
TRIAL_SAMPLE_RATE = 0.001
FILE_DELIVERIES = 3
SMALL_FILE_ROWS = 200_000
RELOADS = (
    DateRange(last=date(2015, 4, 15)),
    DateRange(first=date(2015, 4, 1)),
    DateRange(date(2015, 4, 10), date(2015, 4, 20)),
)


def correction_config(
    workspace: Workspace, **extra_tables: layouts.Layout
) -> JobConfig:
    """Create the correction job's target tables in a workspace, and return the job config."""
    tables = workspace.tables(**layouts.FULL_LOAD_LAYOUTS, **extra_tables)
    return JobConfig(
        Mode.BATCH,
        tables,
        airport_master=workspace.text_file("airport_lines"),
        json_export=workspace.path("json"),
    )


def batch_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full correction job, and return the corrected table."""
    workspace = Workspace(spark, data_dir)
    config = correction_config(workspace)
    run(spark, config)
    return workspace.rows(config.tables.corrected)


def batch_correction_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the correction job on a 0.1% sample of flights, and return its input and output counts."""
    workspace = Workspace(spark, data_dir)
    config = replace(correction_config(workspace), sample_rate=TRIAL_SAMPLE_RATE)
    sample = correction.run_correction(spark, config)
    corrected = workspace.rows(config.tables.corrected)
    row_count = F.count("*")
    counts = {
        "flights_read": workspace.data.read("flights").agg(row_count),
        "sampled": sample.agg(row_count),
        "rejected": workspace.rows(config.tables.rejected_flights).agg(row_count),
        "json_lines": read_lines(spark, config.json_export).agg(row_count),
        "corrected_rows": corrected.agg(row_count),
        "corrected_times": corrected.agg(
            sum(map(F.count, EVENT_TIME_COLUMNS.values()))
        ),
        "event_rows": workspace.rows(config.tables.events).agg(row_count),
    }
    labelled_counts = (
        df.toDF("n").withColumn("name", F.lit(name)) for name, df in counts.items()
    )
    return (
        reduce(DataFrame.union, labelled_counts)
        .groupBy()
        .pivot("name", list(counts))
        .sum("n")
    )


def batch_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the correction job's event table, and return it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("events", layouts.EVENTS)
    with job_settings(spark):
        correction.replace_events(workspace.data.corrected_flights(), table)
    return workspace.rows(table)


def batch_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the correction job's JSON export, and return its lines."""
    workspace = Workspace(spark, data_dir)
    with job_settings(spark):
        correction.export_json(
            workspace.data.corrected_flights(), workspace.path("json")
        )
    return read_lines(spark, workspace.path("json")).toDF("json_line")


def batch_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the correction job's quarantine table, and return it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("rejected_flights", layouts.REJECTED_FLIGHTS)
    with job_settings(spark):
        correction.quarantine_flights(workspace.data.assessed_flights(), table)
    return workspace.rows(table)


def correction_date_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three overlapping date ranges in sequence, and return the corrected table with each row's ``load_no``."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables(**layouts.DATE_LOAD_LAYOUTS)
    zones = workspace.data.zones()
    for load_no, date_range in enumerate(RELOADS, start=1):
        reload_dates(spark, tables, zones, date_range, load_no)
    return workspace.rows(tables.corrected).select(*CORRECTED_FLIGHT, "load_no")


def event_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three days of stored events as one feed per event type, and return the feeds in publish order."""
    workspace = Workspace(spark, data_dir)
    bus = FileBus(workspace.path("feeds"))
    export_feed(
        spark, workspace.data.table_name("stored_events"), FEED_START, FEED_END, bus
    )
    return bus.published(spark)


def event_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored events into a table of many small files, compact it, and return it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("events", layouts.EVENTS)
    events = workspace.data.read("stored_events")
    rows_per_file = min(1 + events.count() // 32, SMALL_FILE_ROWS)
    with job_settings(spark), session_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
    ):
        replace_rows(events, table)
    compact_events(spark, table)
    return workspace.rows(table)


def airport_delays_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the delay table from the raw flights in one batch, and return it."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables(delays=layouts.DELAYS)
    backfill_delays(spark, tables, workspace.data.zones())
    return workspace.rows(tables.delays)


def airport_location_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the airport master into a location CSV, and return that file as a later job would load it."""
    workspace = Workspace(spark, data_dir)
    master_path = workspace.text_file("airport_lines")
    polygons_table = workspace.data.table_name("zone_polygons")
    locations.extract_locations(
        spark, master_path, polygons_table, workspace.path("locations")
    )
    return locations.read_locations(spark, workspace.path("locations"))


def location_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prebuilt location CSV as the airport lookup table."""
    return locations.read_locations(
        spark, Workspace(spark, data_dir).text_file("location_lines")
    )


def flight_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines input files into a raw flights table, and return it."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables(
        flights=layouts.FLIGHTS, rejected_lines=layouts.REJECTED_LINES
    )
    deliveries.load_flight_files(
        spark, workspace.delivery_folder(), tables, line_end=PADDED_LINE_FEED
    )
    return workspace.rows(tables.flights)


def flight_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid input lines, and return each with its first validation error."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("rejected_lines", layouts.REJECTED_LINES)
    lines = read_deliveries(spark, workspace.delivery_folder(), PADDED_LINE_FEED)
    with job_settings(spark):
        deliveries.quarantine_lines(parse_flight_lines(lines), table)
    return workspace.rows(table)


def flight_json_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the flights in the input files using the location CSV, and return the corrected table."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables(**layouts.FULL_LOAD_LAYOUTS)
    zones = locations.load_zones(
        spark,
        JobConfig(tables=tables, location_csv=workspace.text_file("location_lines")),
    )
    deliveries.correct_flight_files(
        spark, workspace.delivery_folder(), zones, tables, line_end=PADDED_LINE_FEED
    )
    return workspace.rows(tables.corrected)


def flight_report_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input files in three out-of-order batches, and return the current record for each flight."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.table("current", layouts.CURRENT_FLIGHTS), workspace.table(
        "rejected", layouts.REJECTED_LINES_BY_FILE
    )
    assigned_batch = F.pmod(F.hash("file_name"), F.lit(FILE_DELIVERIES))
    for batch_id in range(FILE_DELIVERIES):
        batch_dir = workspace.path(f"delivery_{batch_id}")
        write_deliveries(
            workspace.data.read("flight_lines").filter(assigned_batch == batch_id),
            batch_dir,
        )
        merge_flight_files(spark, batch_dir, *tables, line_end=PADDED_LINE_FEED)
    return (
        workspace.rows(tables[0])
        .select(*layouts.CURRENT_FLIGHTS.columns)
        .drop("reports_by_file")
    )
