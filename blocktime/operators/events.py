"""Build point-in-time flight events that contain only the fields known at event time."""

from collections.abc import Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.functions.instants import format_rfc3339, utc_date
from blocktime.functions.json_text import json_members, json_object, to_json_value
from blocktime.functions.predicates import all_not_null, is_completed
from blocktime.operators.frames import break_codegen_stage, explode_records
from blocktime.schemas import (
    CORRECTED_FLIGHT,
    EVENT_TIME_COLUMNS,
    EVENT_TYPES,
    UNKNOWN_AT_EVENT,
)


def _event_types_without_field(name: str) -> list[str]:
    return [
        event_type
        for event_type, unknown_fields in UNKNOWN_AT_EVENT.items()
        if name in unknown_fields
    ]


# Groups of consecutive flight fields that appear in the same event types.
_FIELD_GROUPS = [
    tuple(group) for _, group in groupby(CORRECTED_FLIGHT, _event_types_without_field)
]


@cache
def _json_field(name: str) -> Column:
    return to_json_value(F.col(name), CORRECTED_FLIGHT[name])


@cache
def _json_field_group(names: tuple[str, ...]) -> Column:
    return json_members({name: _json_field(name) for name in names})


def flight_json_lines(flights: DataFrame) -> DataFrame:
    """Serialize all fields of each corrected flight to a JSON object in the ``json_line`` column."""
    return break_codegen_stage(flights).select(
        json_object(*map(_json_field_group, _FIELD_GROUPS)).alias("json_line")
    )


def _with_payload_parts(flights: DataFrame) -> DataFrame:
    group_columns = {
        f"run_{group[0]}": _json_field_group(group) for group in _FIELD_GROUPS
    }
    time_columns = {
        f"time_{event_type}": _json_field(name)
        for event_type, name in EVENT_TIME_COLUMNS.items()
    }
    return break_codegen_stage(flights).withColumns(group_columns | time_columns)


@cache
def _payload(event_type: str) -> Column:
    group_names = (
        f"run_{group[0]}"
        for group in _FIELD_GROUPS
        if event_type not in _event_types_without_field(group[0])
    )
    event_fields = {
        "event_type": F.lit(f'"{event_type}"'),
        "event_time": F.col(f"time_{event_type}"),
    }
    return json_object(*group_names, json_members(event_fields))


@cache
def _null_if_unknown_at_event(name: str) -> Column:
    if excluded_types := _event_types_without_field(name):
        return F.when(~F.col("event_type").isin(excluded_types), F.col(name)).alias(
            name
        )
    return F.col(name)


def flight_events(
    flights: DataFrame,
    event_types: Sequence[str] = EVENT_TYPES,
    with_payload: bool = True,
) -> DataFrame:
    """Return one event per corrected flight and event type with a non-null time, regardless of status flags.

    Columns not yet known at event time are set to null and omitted from the JSON payload ``event_data``.
    Each flight's fields are serialized once and reused across its payloads.
    """
    event_records = []
    for event_type in event_types:
        event = {
            "event_type": F.lit(event_type),
            "event_time": F.col(EVENT_TIME_COLUMNS[event_type]),
        }
        if with_payload:
            event["event_data"] = _payload(event_type)
        event_records.append(event)
    if with_payload:
        flights = _with_payload_parts(flights)
    return (
        flights.select(*CORRECTED_FLIGHT, explode_records(*event_records))
        .filter(all_not_null("event_time"))
        .select(*map(_null_if_unknown_at_event, CORRECTED_FLIGHT), *event_records[0])
    )


def filter_events_between(events: DataFrame, start: Column, end: Column) -> DataFrame:
    """Keep events in ``[start, end)``, pruning partitions if the table is partitioned by ``event_date``."""
    in_range = (F.col("event_time") >= start) & (F.col("event_time") < end)
    if "event_date" in events.columns:
        in_range &= F.col("event_date").between(utc_date(start), utc_date(end))
    return events.filter(in_range)


def as_messages(events: DataFrame) -> DataFrame:
    """Convert events to messages, with the payload unchanged and the event time as message metadata."""
    return events.select(
        "event_type",
        F.col("event_time").alias("notify_time"),
        format_rfc3339("event_time").alias("event_timestamp"),
        "event_data",
    )


def feed_messages(events: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the messages for a time range, excluding cancelled and diverted flights because they lack delays."""
    return as_messages(filter_events_between(events, start, end).filter(is_completed()))
