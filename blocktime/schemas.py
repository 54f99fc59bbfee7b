"""Record schemas shared by the jobs, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]


def ddl(columns: Columns) -> str:
    """Return the DDL schema string accepted by Spark's readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


# A raw flight record: six local times in HHMM format that share a single flight date.
RAW_FLIGHT = {
    "fl_date": "date",
    "unique_carrier": "string",
    "origin_airport_seq_id": "bigint",
    "origin": "string",
    "dest_airport_seq_id": "bigint",
    "dest": "string",
    "crs_dep_time": "string",
    "dep_time": "string",
    "dep_delay": "bigint",
    "taxi_out": "bigint",
    "wheels_off": "string",
    "wheels_on": "string",
    "taxi_in": "bigint",
    "crs_arr_time": "string",
    "arr_time": "string",
    "arr_delay": "bigint",
    "cancelled": "boolean",
    "diverted": "boolean",
    "distance": "double",
}

# A flight is invalid if any of these fields is null. An empty string does not count as null.
REQUIRED_FLIGHT_FIELDS = (
    "fl_date",
    "unique_carrier",
    "origin_airport_seq_id",
    "origin",
    "dest_airport_seq_id",
    "dest",
    "crs_dep_time",
    "dep_time",
    "crs_arr_time",
    "cancelled",
    "diverted",
)

# The local time columns, grouped by the airport whose time zone they use.
CLOCKS_BY_SIDE = {
    "origin": ("crs_dep_time", "dep_time", "wheels_off"),
    "dest": ("wheels_on", "crs_arr_time", "arr_time"),
}
CLOCKS = CLOCKS_BY_SIDE["origin"] + CLOCKS_BY_SIDE["dest"]

# Flights have no ID, so this natural key identifies a flight across records and events.
FLIGHT_KEY = ("fl_date", "unique_carrier", "origin", "dest", "crs_dep_time")

# A corrected flight record: times are UTC timestamps, and the applied offsets are in seconds.
CORRECTED_FLIGHT = {
    "fl_date": "date",
    "unique_carrier": "string",
    "origin_airport_seq_id": "bigint",
    "origin": "string",
    "dep_airport_tzoffset": "double",
    "dest_airport_seq_id": "bigint",
    "dest": "string",
    "arr_airport_tzoffset": "double",
    "crs_dep_time": "timestamp",
    "dep_time": "timestamp",
    "dep_delay": "bigint",
    "taxi_out": "bigint",
    "wheels_off": "timestamp",
    "wheels_on": "timestamp",
    "taxi_in": "bigint",
    "crs_arr_time": "timestamp",
    "arr_time": "timestamp",
    "arr_delay": "bigint",
    "cancelled": "boolean",
    "diverted": "boolean",
    "distance": "double",
}

DEPARTED = "departed"
WHEELSOFF = "wheelsoff"
ARRIVED = "arrived"

# Event types in chronological order, each mapped to the flight column that holds its event time.
EVENT_TIME_COLUMNS = {
    DEPARTED: "dep_time",
    WHEELSOFF: "wheels_off",
    ARRIVED: "arr_time",
}
EVENT_TYPES = tuple(EVENT_TIME_COLUMNS)

# The event types that count as traffic at an airport's gates.
GATE_EVENT_TYPES = (DEPARTED, ARRIVED)

# The flight fields omitted from each event type because they are not yet known at event time.
UNKNOWN_AT_EVENT = {
    DEPARTED: (
        "taxi_out",
        "wheels_off",
        "wheels_on",
        "taxi_in",
        "arr_time",
        "arr_delay",
        "distance",
    ),
    WHEELSOFF: ("wheels_on", "taxi_in", "arr_time", "arr_delay", "distance"),
    ARRIVED: (),
}

# The fields of an event's JSON payload. A stored event has those fields plus the serialized payload.
EVENT_PAYLOAD = {**CORRECTED_FLIGHT, "event_type": "string", "event_time": "timestamp"}
EVENT = {**EVENT_PAYLOAD, "event_data": "string"}

# A message read from the bus. publish_time is when the bus accepted it, notify_time is the event time in its
# envelope, and event_type names its channel.
MESSAGE = {
    "message_id": "bigint",
    "publish_time": "timestamp",
    "notify_time": "timestamp",
    "event_data": "string",
    "event_type": "string",
}

# Delay statistics for one airport over a one-hour sliding window.
DELAY_WINDOW = {
    "airport": "string",
    "window_start": "timestamp",
    "avg_arr_delay": "double",
    "avg_dep_delay": "double",
    "num_flights": "bigint",
    "start_time": "timestamp",
    "end_time": "timestamp",
}

# Partial aggregates for the delay statistics. Unlike means, they can be merged across time ranges.
DELAY_TOTALS = {
    "arr_delay_sum": "double",
    "arr_delay_count": "bigint",
    "dep_delay_sum": "double",
    "dep_delay_count": "bigint",
    "num_flights": "bigint",
    "start_time": "timestamp",
    "end_time": "timestamp",
}

AIRPORT_LOCATION = {
    "airport_seq_id": "bigint",
    "latitude": "double",
    "longitude": "double",
    "timezone": "string",
}

# The first ring is the exterior and the others are holes. Rings are closed: the last point equals the first.
ZONE_POLYGON = {
    "polygon_id": "bigint",
    "zone_name": "string",
    "rings": "array<array<struct<lon: double, lat: double>>>",
}

# The offsets, in seconds, in effect at local midnight from valid_from (inclusive) to valid_to (exclusive).
# utc_offset includes dst_offset.
ZONE_OFFSET = {
    "zone_name": "string",
    "valid_from": "date",
    "valid_to": "date",
    "utc_offset": "int",
    "dst_offset": "int",
}
