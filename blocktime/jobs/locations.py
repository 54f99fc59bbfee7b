"""Load airport coordinates and time zones from the master file or a precomputed location CSV."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blocktime.config import JobConfig
from blocktime.errors import JobSetupError
from blocktime.operators.airports import (
    DEFAULT_COUNTRY,
    airport_locations,
    parse_locations,
)
from blocktime.operators.zone_rules import zone_offset_periods
from blocktime.operators.zones import ZoneLookup
from blocktime.sources.files import read_lines, write_locations
from blocktime.sources.tables import replace_rows


def extract_locations(
    spark: SparkSession,
    airport_master: str,
    polygon_table: str,
    folder: str,
    country: str = DEFAULT_COUNTRY,
) -> None:
    """Write a location CSV for a country's airports, so downstream jobs do not need the time zone polygons."""
    lines = read_lines(spark, airport_master)
    write_locations(
        airport_locations(lines, spark.table(polygon_table), country), folder
    )


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless location CSV and return one location per airport id."""
    return parse_locations(read_lines(spark, path))


def build_zone_offsets(
    spark: SparkSession, config: JobConfig, first_year: int, last_year: int
) -> None:
    """Rebuild the offsets table for the time zones in the location CSV, or in the polygon table if no CSV is set."""
    if first_year > last_year:
        raise JobSetupError(
            f"the first year, {first_year}, is after the last, {last_year}"
        )
    if config.location_csv:
        zones = read_locations(spark, config.location_csv).withColumnRenamed(
            "timezone", "zone_name"
        )
    else:
        zones = spark.table(config.tables.zone_polygons)
    periods = zone_offset_periods(
        zones, date(first_year, 1, 1), date(last_year + 1, 1, 1)
    )
    replace_rows(periods, config.tables.zone_offsets)


def load_zones(spark: SparkSession, config: JobConfig) -> ZoneLookup:
    """Build the time zone lookup for flight correction from the configured airport master or location CSV."""
    if bool(config.airport_master) == bool(config.location_csv):
        raise JobSetupError("name either the airport master or a location CSV")
    if config.location_csv:
        locations = read_locations(spark, config.location_csv)
    else:
        polygons = spark.table(config.tables.zone_polygons)
        locations = airport_locations(
            read_lines(spark, config.airport_master), polygons, config.country
        )
    return ZoneLookup.build(locations, spark.table(config.tables.zone_offsets))
