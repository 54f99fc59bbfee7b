"""Load and correct flights delivered as JSON Lines files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blocktime.config import Tables
from blocktime.errors import InvalidInputError
from blocktime.operators.correction import (
    assess_flights,
    corrected_flights,
    rejected_flights,
)
from blocktime.operators.events import flight_events
from blocktime.operators.flight_lines import (
    filter_invalid_lines,
    parse_flight_lines,
    filter_valid_flights,
)
from blocktime.operators.zones import ZoneLookup
from blocktime.runtime import cached, run_concurrently, job_settings
from blocktime.sources.files import LINE_FEED, read_deliveries
from blocktime.sources.tables import clustered_for, replace_rows, require_tables

TableWriteFn = Callable[[DataFrame, str], None]


def quarantine_lines(
    parsed: DataFrame,
    table: str,
    strict: bool = False,
    write: TableWriteFn = replace_rows,
) -> None:
    """Write invalid lines to the quarantine table. In ``strict`` mode, raise on any invalid line instead."""
    invalid_lines = filter_invalid_lines(parsed)
    error = invalid_lines.drop("line_text").first() if strict else None
    if error:
        raise InvalidInputError(
            f"a line of {error.file_name} is invalid: {error.reason} {error.field_name or ''}"
        )
    write(invalid_lines.hint("rebalance"), table)


def load_flight_files(
    spark: SparkSession,
    folder: str,
    tables: Tables,
    strict: bool = False,
    line_end: str = LINE_FEED,
) -> None:
    """Overwrite the raw flights table with a folder's valid lines, and the quarantine table with its invalid lines."""
    require_tables(spark, tables.flights, tables.rejected_lines)
    with job_settings(spark), cached(
        parse_flight_lines(read_deliveries(spark, folder, line_end))
    ) as parsed:
        quarantine_lines(parsed, tables.rejected_lines, strict)
        replace_rows(
            clustered_for(filter_valid_flights(parsed), tables.flights), tables.flights
        )


def correct_lines(
    parsed: DataFrame,
    zones: ZoneLookup,
    tables: Tables,
    strict: bool,
    write: TableWriteFn,
) -> None:
    """Correct parsed lines and ``write`` the corrected flights, events, rejected lines and rejected flights."""
    with cached(parsed):
        quarantine_lines(parsed, tables.rejected_lines, strict, write)
        assessed = assess_flights(filter_valid_flights(parsed), zones)
        corrected = clustered_for(corrected_flights(assessed), tables.corrected)
        run_concurrently(
            parsed.sparkSession,
            lambda: write(flight_events(corrected), tables.events),
            lambda: write(corrected, tables.corrected),
            lambda: write(
                rejected_flights(assessed).hint("rebalance"), tables.rejected_flights
            ),
        )


def correct_flight_files(
    spark: SparkSession,
    folder: str,
    zones: ZoneLookup,
    tables: Tables,
    strict: bool = False,
    line_end: str = LINE_FEED,
) -> None:
    """Overwrite the corrected and event tables directly from files, bypassing the raw flights table."""
    require_tables(
        spark,
        tables.corrected,
        tables.events,
        tables.rejected_flights,
        tables.rejected_lines,
    )
    with job_settings(spark):
        correct_lines(
            parse_flight_lines(read_deliveries(spark, folder, line_end)),
            zones,
            tables,
            strict,
            replace_rows,
        )
