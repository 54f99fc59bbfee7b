"""Tests for parsing raw flight lines and message payloads. All malformed inputs are synthetic."""

import json
import random
from datetime import date

from pyspark.sql import functions as F

from blocktime.operators.flight_lines import parse_flight_lines, filter_valid_flights
from blocktime.operators.messages import parse_messages, with_payload
from blocktime.runtime import job_settings
from blocktime.schemas import EVENT_PAYLOAD
from tests.builders import (
    make_flight,
    flight_json_line,
    make_lines_df,
    message,
    messages,
    event_payload,
    collect_records,
    values,
)


def parse_lines(spark, lines):
    return parse_flight_lines(
        make_lines_df(spark, lines).withColumn("file_name", F.lit("delivery.json"))
    )


def test_format_variants_parse_to_same_flight(spark):
    base_line = flight_json_line()
    variants = [
        base_line,
        f" {base_line} \r",
        base_line.replace("fl_date", "FL_DATE").replace("origin", "Origin"),
        flight_json_line(
            dep_delay="5.00",
            taxi_out=10.0,
            distance="412.50",
            cancelled=0,
            diverted="No",
        ),
        flight_json_line(dep_delay="bad", DEP_DELAY=5),
        flight_json_line(
            source={"origin": "ZZZ", "tags": [1, 2]}, remarks="x" * 100_000
        ),
        '{"dep_delay": 99, "nested": {"twice": 1, "twice": 2}, ' + base_line[1:],
    ]
    with job_settings(spark):
        assert collect_records(filter_valid_flights(parse_lines(spark, variants))) == [
            make_flight()
        ] * len(variants)


def test_invalid_line_reports_first_validation_error(spark):
    expected = {
        flight_json_line()[:-1]: ("malformed", None),
        f"[{flight_json_line()}]": ("malformed", None),
        "": ("malformed", None),
        "{}": ("missing", "fl_date"),
        flight_json_line(dep_time=None, distance="far"): ("missing", "dep_time"),
        flight_json_line(dep_time=1005): ("bad_value", "dep_time"),
        flight_json_line(fl_date="2015-02-30", origin=None): ("bad_value", "fl_date"),
        flight_json_line(dep_delay=8.5): ("bad_value", "dep_delay"),
        flight_json_line(dep_delay=True): ("bad_value", "dep_delay"),
        flight_json_line(taxi_in=""): ("bad_value", "taxi_in"),
        flight_json_line(wheels_on={}): ("bad_value", "wheels_on"),
        flight_json_line(distance="1e999"): ("bad_value", "distance"),
        flight_json_line(taxi_in=".5"): ("bad_value", "taxi_in"),
        flight_json_line(cancelled="1.0"): ("bad_value", "cancelled"),
    }
    actual = values(parse_lines(spark, expected), "line_text", "reason", "field_name")
    assert {line: (reason, field) for line, reason, field in actual} == expected


def test_message_reports_first_matching_rejection_reason(spark):
    expected = {
        event_payload(): None,
        event_payload(dest=None): None,
        event_payload(origin="123"): None,
        event_payload(origin="[true]"): None,
        event_payload(origin=1e300): "no_airport",
        event_payload(origin=[True]): "no_airport",
        event_payload("arrived", origin=5): None,
        event_payload()[:-1]: "malformed",
        "42": "malformed",
        event_payload().replace("event_type", "EVENT_TYPE"): "no_type",
        event_payload(3): "no_type",
        event_payload(origin=5, event_time=""): "no_airport",
        event_payload("wheelsoff", dest=None): "no_airport",
        event_payload(event_time="soon"): "bad_time",
    }
    rows = [
        message("departed", "10:03") | {"event_data": payload} for payload in expected
    ]
    rows.append(message("departed", "10:03") | {"event_data": "", "notify_time": None})
    actual = values(parse_messages(messages(spark, *rows)), "event_data", "reason")
    assert dict(actual) == expected | {"": "no_notify_time"}


def test_type_mismatch_nulls_only_affected_fields(spark):
    invalid_fields = {
        "unique_carrier": 12,
        "dep_delay": "5",
        "taxi_out": 5.0,
        "cancelled": 0,
        "distance": "NaN",
        "dep_time": "",
    }
    row = message(
        "departed", "10:03", origin="aaa ", arr_airport_tzoffset=0, **invalid_fields
    )
    (parsed,) = collect_records(parse_messages(messages(spark, row), EVENT_PAYLOAD))
    assert [parsed[name] for name in invalid_fields] == [None] * len(invalid_fields)
    assert (parsed["fl_date"], parsed["airport"], parsed["arr_airport_tzoffset"]) == (
        date(2015, 6, 1),
        "aaa ",
        0.0,
    )


def generate_corrupted_copies(text: str, num_copies: int) -> set[str]:
    """Return distinct copies of `text` with a few characters randomly deleted, replaced or inserted."""
    rng, results = random.Random(5), set()
    tokens = [*'{}[]",:\\ \t0-.e+é', "", "", "null", "true", '"x":', "{}", "\\u00e9"]
    for _ in range(num_copies):
        corrupted = text
        for _ in range(rng.randint(1, 2)):
            position = (
                rng.choice([0, len(corrupted)])
                if rng.random() < 0.1
                else rng.randrange(len(corrupted))
            )
            corrupted = (
                corrupted[:position]
                + rng.choice(tokens)
                + corrupted[position + rng.choice([0, 0, 1, 5]) :]
            )
        results.add(corrupted)
    return results


def try_parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_corrupted_payload_parsing_matches_stdlib_json(spark):
    field_types = {
        "origin": (str,),
        "dep_delay": (int,),
        "distance": (int, float),
        "cancelled": (bool,),
    }
    payloads = generate_corrupted_copies(
        '{"origin": "AAA", "dep_delay": [1], "more": [1, {"a": "b"}], "distance": "4.5"}',
        20_000,
    )
    payloads |= generate_corrupted_copies(
        '{"origin": "123", "dep_delay": 12, "distance": 4.5, "cancelled": false}',
        20_000,
    )
    for row in collect_records(
        with_payload(make_lines_df(spark, payloads).toDF("event_data"), field_types)
    ):
        expected = try_parse_json_object(row["event_data"])
        assert row["well_formed"] == (expected is not None), row
        if expected is not None:
            valid_fields = {
                name: expected[name]
                for name, types in field_types.items()
                if type(expected.get(name)) in types
            }
            assert row["payload"] == dict.fromkeys(field_types) | valid_fields, row


def test_malformed_line_detection_matches_stdlib_json(spark):
    lines = generate_corrupted_copies(flight_json_line(), 10_000)
    malformed = values(
        parse_lines(spark, lines).filter("reason = 'malformed'"), "line_text"
    )
    assert set(malformed) == {
        line for line in lines if try_parse_json_object(line) is None
    }
