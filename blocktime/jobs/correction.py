"""Correction job: build the corrected table, the JSON export and the event table from raw flights."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import JobConfig
from blocktime.errors import InvalidInputError, JobSetupError
from blocktime.jobs.locations import load_zones
from blocktime.operators.correction import (
    INVALID,
    assess_flights,
    corrected_flights,
    select_flight_columns,
    rejected_flights,
)
from blocktime.operators.events import flight_events, flight_json_lines
from blocktime.operators.sampling import sample_rows
from blocktime.runtime import run_concurrently, job_settings, staged
from blocktime.schemas import CORRECTED_FLIGHT
from blocktime.sources.files import (
    COMPRESSED_TEXT_OPTIONS,
    require_replaceable,
    write_lines,
)
from blocktime.sources.tables import (
    clustered_for,
    read_table,
    replace_rows,
    require_tables,
)


def require_export_path(folder: str | None) -> str:
    if not folder:
        raise JobSetupError("the path of the JSON export is not set")
    return folder


def fail_on_invalid_flights(assessed: DataFrame) -> None:
    """Raise on any invalid flight (strict mode). Unknown airports and zones are lookup misses and do not raise."""
    first_invalid = (
        rejected_flights(assessed.filter(~F.col("valid")))
        .select(F.to_json(F.struct("*")))
        .first()
    )
    if first_invalid:
        raise InvalidInputError(f"a flight is {INVALID}: {first_invalid[0]}")


def quarantine_flights(assessed: DataFrame, table: str, strict: bool = False) -> None:
    """Overwrite the quarantine table with the rejected flights. In ``strict`` mode, raise on any invalid flight."""
    if strict:
        fail_on_invalid_flights(assessed)
    replace_rows(rejected_flights(assessed).hint("rebalance"), table)


def export_json(corrected: DataFrame, folder: str | None) -> None:
    """Overwrite the JSON export with gzip files, which Spark decompresses automatically on read."""
    write_lines(
        flight_json_lines(corrected),
        require_export_path(folder),
        **COMPRESSED_TEXT_OPTIONS,
    )


def replace_events(corrected: DataFrame, table: str) -> None:
    """Overwrite the event table with the events of the corrected flights."""
    replace_rows(flight_events(corrected), table)


def _load_input_flights(spark: SparkSession, config: JobConfig) -> DataFrame:
    flights = select_flight_columns(spark.table(config.tables.flights))
    sample = sample_rows(flights, config.sample_rate, config.seed)
    return flights if sample is flights else staged(sample)


def run_correction(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Correct the flights (or a sample), overwrite the three outputs and the quarantine, and return the input.

    The export and the events are derived from the corrected table after it is written, so all three contain
    the same flights and nothing is cached on the executors between writes. Readers see an output's old rows
    until its write completes. The writes are not atomic across outputs, but a rerun brings them all up to date.
    """
    tables = config.tables
    require_replaceable(spark, require_export_path(config.json_export), "text")
    require_tables(spark, tables.corrected, tables.events, tables.rejected_flights)
    with job_settings(spark):
        zones = load_zones(spark, config)
        flights = _load_input_flights(spark, config)
        assessed = assess_flights(flights, zones)
        if config.strict:
            fail_on_invalid_flights(assessed)
        run_concurrently(
            spark,
            lambda: replace_rows(
                clustered_for(corrected_flights(assessed), tables.corrected),
                tables.corrected,
            ),
            lambda: quarantine_flights(assessed, tables.rejected_flights),
        )
        corrected = read_table(spark, tables.corrected).select(*CORRECTED_FLIGHT)
        run_concurrently(
            spark,
            lambda: replace_events(corrected, tables.events),
            lambda: export_json(corrected, config.json_export),
        )
    return flights


def summarise_outputs(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Return the current row count and mean departure delay per output and flight date."""
    outputs = {
        "json": spark.read.schema("fl_date date, dep_delay bigint").json(
            require_export_path(config.json_export)
        ),
        "corrected": read_table(spark, config.tables.corrected),
        "events": read_table(spark, config.tables.events),
    }
    labelled = (
        df.select(F.lit(name).alias("output_name"), "fl_date", "dep_delay")
        for name, df in outputs.items()
    )
    grouped = reduce(DataFrame.union, labelled).groupBy("output_name", "fl_date")
    return grouped.agg(
        F.count("*").alias("row_count"), F.avg("dep_delay").alias("avg_dep_delay")
    )
