"""Test data builders for flights, events and messages. Tests override only the fields they care about."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from blocktime import schemas
from blocktime.operators.zones import ZoneLookup

CHICAGO = 1
DENVER = 2
NO_ZONE = 3
UNKNOWN_ZONE = 4
UNKNOWN_AIRPORT = 5


def utc_time(text: str) -> datetime:
    """Parse a UTC timestamp. For a time-only value such as ``10:03``, the date defaults to 2015-06-01."""
    return datetime.fromisoformat(
        text if "-" in text else f"2015-06-01 {text}"
    ).replace(tzinfo=UTC)


def make_df(
    spark: SparkSession, columns: schemas.Columns, records: Iterable[Mapping]
) -> DataFrame:
    rows = [tuple(record.get(name) for name in columns) for record in records]
    return spark.createDataFrame(rows, schemas.ddl(columns))


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame([(line,) for line in lines], "line_text string")


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: Column | str) -> list:
    """Collect one column as a list of values, or multiple columns as a list of tuples."""
    rows = [tuple(record.values()) for record in collect_records(df.select(*columns))]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_flight(**overrides) -> dict:
    return {
        "fl_date": date(2015, 1, 5),
        "unique_carrier": "Q0",
        "origin_airport_seq_id": CHICAGO,
        "origin": "AAA",
        "dest_airport_seq_id": CHICAGO,
        "dest": "BBB",
        "crs_dep_time": "1000",
        "dep_time": "1005",
        "dep_delay": 5,
        "taxi_out": 10,
        "wheels_off": "1015",
        "wheels_on": "1150",
        "taxi_in": 8,
        "crs_arr_time": "1200",
        "arr_time": "1158",
        "arr_delay": -2,
        "cancelled": False,
        "diverted": False,
        "distance": 412.5,
    } | overrides


def flights(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.RAW_FLIGHT, rows)


def flight_json_line(**overrides) -> str:
    return json.dumps(make_flight(**overrides), default=str)


def event(event_type: str, time: str | datetime, **overrides) -> dict:
    return {
        "fl_date": date(2015, 6, 1),
        "unique_carrier": "Q0",
        "origin_airport_seq_id": CHICAGO,
        "origin": "AAA",
        "dest_airport_seq_id": CHICAGO,
        "dest": "BBB",
        "crs_dep_time": utc_time("10:00"),
        "cancelled": False,
        "diverted": False,
        "event_type": event_type,
        "event_time": utc_time(time) if isinstance(time, str) else time,
    } | overrides


def events(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.EVENT, rows)


def event_payload(
    event_type: str = "departed", time: str = "10:03", **overrides
) -> str:
    return json.dumps(
        event(event_type, time, **overrides), default=lambda value: str(value)[:19]
    )


def message(
    channel: str, time: str, published: str | None = None, message_id: int = 1, **fields
) -> dict:
    return {
        "message_id": message_id,
        "publish_time": utc_time(published or time),
        "notify_time": utc_time(time),
        "event_data": event_payload(channel, time, **fields),
        "event_type": channel,
    }


def messages(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.MESSAGE, rows)


def zone_lookup(spark: SparkSession) -> ZoneLookup:
    """Build a 2015 lookup for Chicago, Denver, an airport with no time zone, and one whose zone has no offsets."""
    zones = {
        CHICAGO: "America/Chicago",
        DENVER: "AMERICA/DENVER",
        NO_ZONE: None,
        UNKNOWN_ZONE: "Not/AZone",
    }
    bounds = (date(2015, 1, 1), date(2015, 3, 9), date(2015, 11, 2), date(2016, 1, 1))
    periods = [
        (zone, start, end, standard_offset + dst_offset, dst_offset)
        for zone, standard_offset in (
            ("America/Chicago", -21_600),
            ("America/Denver", -25_200),
        )
        for start, end, dst_offset in zip(bounds, bounds[1:], (0, 3_600, 0))
    ]
    return ZoneLookup.build(
        spark.createDataFrame(
            list(zones.items()), "airport_seq_id bigint, timezone string"
        ),
        spark.createDataFrame(periods, schemas.ddl(schemas.ZONE_OFFSET)),
    )
