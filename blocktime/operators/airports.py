"""Airport tables from the lines (``line_text``) of the airport master CSV and of location CSVs."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktime.functions.instants import parse_date
from blocktime.functions.predicates import all_not_null
from blocktime.functions.text import parse_csv_fields, parse_decimal, parse_integer
from blocktime.operators.frames import with_columns_evaluated_once
from blocktime.operators.zones import with_zone_names
from blocktime.schemas import AIRPORT_LOCATION

DEFAULT_COUNTRY = "United States"

# Master file layout: the header prefix, field count and positions of the fields used here.
MASTER_HEADER = "AIRPORT_SEQ_ID"
MASTER_FIELD_COUNT = 32
MASTER_FIELDS = {
    0: "airport_seq_id",
    1: "airport_id",
    10: "state_code",
    21: "latitude",
    26: "longitude",
    28: "started",
}

# Sentinel for a missing time zone in older location files; equivalent to an empty field.
NO_ZONE = "None"


@cache
def _id_and_position_columns() -> tuple[Column, ...]:
    return (
        parse_integer(F.trim("fields.airport_seq_id")).alias("airport_seq_id"),
        parse_decimal(F.trim("fields.latitude")).alias("latitude"),
        parse_decimal(F.trim("fields.longitude")).alias("longitude"),
    )


def parse_master_records(lines: DataFrame) -> DataFrame:
    """Parse master lines that have an ``airport_seq_id`` into typed columns. Unparseable fields become null."""
    field_names = (
        MASTER_FIELDS.get(position, f"unused_{position}")
        for position in range(MASTER_FIELD_COUNT)
    )
    return (
        with_columns_evaluated_once(
            lines, fields=parse_csv_fields(F.col("line_text"), field_names)
        )
        .select(
            *_id_and_position_columns(),
            parse_integer(F.trim("fields.airport_id")).alias("airport_id"),
            F.nullif("fields.state_code", F.lit("")).alias("state_code"),
            parse_date(F.col("fields.started")).alias("start_date"),
        )
        .filter(all_not_null("airport_seq_id"))
    )


def filter_country_lines(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Keep non-header lines that contain ``country`` anywhere in the line (case-sensitive)."""
    line = F.col("line_text")
    return lines.filter(~line.startswith(MASTER_HEADER) & line.contains(country))


def _deduplicate_by_id(airports: DataFrame, *order_by: str) -> DataFrame:
    """Keep each ID's maximum row by ``order_by`` that has coordinates, so joins are deterministic and never fan out."""
    return (
        airports.filter(all_not_null("airport_seq_id", "latitude", "longitude"))
        .groupBy("airport_seq_id")
        .agg(F.max(F.struct(*order_by)).alias("winner"))
        .select("airport_seq_id", "winner.*")
    )


def airport_positions(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Return one latitude and longitude per ``airport_seq_id`` for a country's airports in the master file."""
    return _deduplicate_by_id(
        parse_master_records(filter_country_lines(lines, country)),
        "latitude",
        "longitude",
    )


def airport_locations(
    lines: DataFrame, polygons: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return :func:`airport_positions` with the time zone of each position."""
    return with_zone_names(airport_positions(lines, country), polygons)


def parse_locations(lines: DataFrame) -> DataFrame:
    """One location per id from ``id,latitude,longitude,zone`` lines. Unusable lines are dropped."""
    line = F.col("line_text")
    zone = F.col("fields.timezone")
    # An empty zone is valid but an absent one is not. Appending a field changes the result only if it is absent.
    padded_fields = parse_csv_fields(F.concat(line, F.lit(",more")), AIRPORT_LOCATION)
    locations = (
        with_columns_evaluated_once(
            lines, fields=parse_csv_fields(line, AIRPORT_LOCATION)
        )
        .filter(zone.isNotNull() | (padded_fields == F.col("fields")))
        .select(
            *_id_and_position_columns(),
            F.when(~zone.isin("", NO_ZONE), zone).alias("timezone"),
        )
    )
    return _deduplicate_by_id(locations, "latitude", "longitude", "timezone")


def airport_states(lines: DataFrame) -> DataFrame:
    """Return the state code per ``airport_seq_id`` for all countries, taking the maximum on conflict."""
    return (
        parse_master_records(lines)
        .groupBy("airport_seq_id")
        .agg(F.max("state_code").alias("state_code"))
    )


def airport_versions(lines: DataFrame) -> DataFrame:
    """Return each ``airport_seq_id`` with its airport and effective date range ``[start_date, end_date)``.

    A version is effective until the airport's next version starts; ``end_date`` is null for the latest. If
    several versions start on the same day, the highest ID takes effect and the others get an empty range.
    """
    version_window = Window.partitionBy("airport_id").orderBy(
        "start_date", "airport_seq_id"
    )
    return (
        parse_master_records(lines)
        .filter(all_not_null("airport_id", "start_date"))
        .groupBy("airport_seq_id")
        .agg(F.min(F.struct("airport_id", "start_date")).alias("version"))
        .select("airport_seq_id", "version.*")
        .withColumn("end_date", F.lead("start_date").over(version_window))
    )
