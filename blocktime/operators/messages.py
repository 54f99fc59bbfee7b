"""Parse the JSON payloads of stored events and bus messages, in batch and streaming jobs."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.functions.instants import parse_date, parse_instant
from blocktime.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    is_json_string,
)
from blocktime.functions.predicates import all_not_null
from blocktime.operators.delays import event_airport
from blocktime.operators.frames import with_columns_evaluated_once
from blocktime.schemas import EVENT_PAYLOAD, ddl

# Payload fields needed to validate a message.
_REQUIRED_FIELDS = ("event_type", "origin", "dest", "event_time")

_READ_TYPE_OVERRIDES = {"date": "string", "timestamp": "string"}


@cache
def _typed_member(name: str) -> Column:
    value = F.col(f"members.{name}")
    dtype = EVENT_PAYLOAD[name]
    if dtype == "string":
        value = F.when(is_json_string(F.col("event_data"), name, value), value)
    elif dtype in _READ_TYPE_OVERRIDES:
        value = parse_date(value) if dtype == "date" else parse_instant(value)
    return value.alias(name)


@cache
def _is_well_formed() -> Column:
    return is_json_object(
        F.col("event_data"), F.expr("members IS NOT NULL AND members._faulty IS NULL")
    )


def with_payload(df: DataFrame, fields: Iterable[str] = EVENT_PAYLOAD) -> DataFrame:
    """Add a ``well_formed`` flag and a ``payload`` struct with the requested fields of ``event_data``.

    A field that is missing, null, of the wrong JSON type or an unparseable date or timestamp becomes null
    without affecting the others. The parser skips fields that are not requested.
    """
    field_types = {name: EVENT_PAYLOAD[name] for name in fields}
    schema = ddl(
        {
            **{
                name: _READ_TYPE_OVERRIDES.get(dtype, dtype)
                for name, dtype in field_types.items()
            },
            "_faulty": "string",
        }
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_faulty"}
    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            df, members=F.from_json("event_data", schema, options)
        ),
        well_formed=_is_well_formed(),
        payload=F.struct(*map(_typed_member, field_types)),
    ).drop("members")


def parse_messages(messages: DataFrame, extra_fields: Iterable[str] = ()) -> DataFrame:
    """Parse each message into one row with its payload fields, ``airport`` and rejection ``reason``, if any.

    The envelope's ``event_type`` is renamed to ``channel``; the output ``event_type`` comes from the payload.
    """
    reason = (
        F.when(F.col("notify_time").isNull(), "no_notify_time")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("event_type").isNull(), "no_type")
        .when(event_airport().isNull(), "no_airport")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    return (
        with_payload(
            messages.withColumnRenamed("event_type", "channel"),
            (*_REQUIRED_FIELDS, *extra_fields),
        )
        .select("*", "payload.*")
        .withColumns({"airport": event_airport(), "reason": reason})
        .drop("payload", "well_formed")
    )


def _raise_invalid_message() -> Column:
    return F.raise_error(
        F.format_string(
            "unusable message %s on %s: %s", "message_id", "channel", "reason"
        )
    )


def filter_valid_messages(
    parsed_messages: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the valid messages. In ``strict`` mode, any invalid message fails the job."""
    is_valid = F.col("reason").isNull()
    return parsed_messages.filter(
        F.when(is_valid, True).otherwise(_raise_invalid_message())
        if strict
        else is_valid
    )


def dead_letters(parsed_messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return the raw invalid messages with their rejection reason. In ``strict`` mode, fail the job if any exist."""
    reason = _raise_invalid_message().cast("string") if strict else F.col("reason")
    return parsed_messages.filter(all_not_null("reason")).select(
        "message_id", "channel", "notify_time", "event_data", reason.alias("reason")
    )
