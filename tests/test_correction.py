"""Tests for flight time correction, JSON serialization and event generation."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from blocktime.operators.correction import (
    assess_flights,
    corrected_flights,
    daylight_aware_times,
    validate_flights,
)
from blocktime.operators.events import flight_events, flight_json_lines
from blocktime.operators.messages import with_payload
from blocktime.schemas import EVENT_PAYLOAD
from tests.builders import (
    CHICAGO,
    DENVER,
    NO_ZONE,
    UNKNOWN_AIRPORT,
    UNKNOWN_ZONE,
    utc_time,
    make_flight,
    flights,
    collect_records,
    values,
    zone_lookup,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def assess(spark):
    zones = zone_lookup(spark)
    return lambda *rows: assess_flights(flights(spark, *rows), zones)


@pytest.fixture(scope="module")
def correct(assess):
    return lambda *rows: corrected_flights(assess(*rows))


def test_departures_use_standard_offset_all_year(correct):
    cases = [
        ("2015-03-07", "1433", CHICAGO, "2015-03-07 20:33", -21_600.0),
        ("2015-01-05", "0547", CHICAGO, "2015-01-05 11:47", -21_600.0),
        ("2015-11-15", "1842", CHICAGO, "2015-11-16 00:42", -21_600.0),
        ("2015-05-18", "0659", CHICAGO, "2015-05-18 12:59", -21_600.0),
        ("2015-01-26", "0613", DENVER, "2015-01-26 13:13", -25_200.0),
        ("2015-05-18", "0000", DENVER, "2015-05-18 07:00", -25_200.0),
        ("2015-03-08", "0230", CHICAGO, "2015-03-08 08:30", -21_600.0),
        ("2015-11-01", "0130", CHICAGO, "2015-11-01 07:30", -21_600.0),
    ]
    rows = (
        make_flight(
            fl_date=date.fromisoformat(day),
            dep_time=local_time,
            origin_airport_seq_id=airport_id,
        )
        for day, local_time, airport_id, _, _ in cases
    )
    expected = [(utc_time(timestamp), offset) for *_, timestamp, offset in cases]
    assert values(correct(*rows), "dep_time", "dep_airport_tzoffset") == expected


def test_offset_is_zero_without_valid_runway_time(correct):
    result_df = correct(make_flight(wheels_off=None), make_flight(wheels_on="930"))
    assert values(result_df, "dep_airport_tzoffset", "arr_airport_tzoffset") == [
        (0.0, -21_600.0),
        (-21_600.0, 0.0),
    ]


def test_overnight_rollover_uses_actual_departure_time(correct):
    overnight, past_midnight, long_delay, no_departure = collect_records(
        correct(
            make_flight(dep_time="2330", arr_time="0110"),
            make_flight(crs_dep_time="2350", dep_time="0010"),
            make_flight(dep_time="1130", crs_arr_time="1100"),
            make_flight(crs_dep_time="2330", dep_time="", crs_arr_time="0110"),
        )
    )
    assert (overnight["dep_time"], overnight["arr_time"]) == (
        utc_time("2015-01-06 05:30"),
        utc_time("2015-01-06 07:10"),
    )
    assert past_midnight["dep_time"] == utc_time("2015-01-05 06:10")
    assert long_delay["crs_arr_time"] == utc_time("2015-01-06 17:00")
    assert (no_departure["dep_time"], no_departure["crs_arr_time"]) == (
        None,
        utc_time("2015-01-05 07:10"),
    )


def test_assigns_first_matching_rejection_reason(assess):
    invalid_origin_times = {"crs_dep_time": "", "dep_time": "930", "wheels_off": None}
    cases = [
        (make_flight(), None),
        (make_flight(dep_time="", arr_time=None), None),
        (make_flight(dep_time=None, origin_airport_seq_id=UNKNOWN_AIRPORT), "invalid"),
        (
            make_flight(
                origin_airport_seq_id=UNKNOWN_AIRPORT,
                dest_airport_seq_id=UNKNOWN_AIRPORT,
            ),
            "unknown_airport",
        ),
        (
            make_flight(
                origin_airport_seq_id=UNKNOWN_ZONE, dest_airport_seq_id=UNKNOWN_AIRPORT
            ),
            "unknown_airport",
        ),
        (make_flight(dest_airport_seq_id=UNKNOWN_ZONE), "unknown_zone"),
        (make_flight(fl_date=date(2016, 1, 1)), "unknown_zone"),
        (make_flight(origin_airport_seq_id=UNKNOWN_ZONE, **invalid_origin_times), None),
        (make_flight(origin_airport_seq_id=NO_ZONE), None),
    ]
    assert values(assess(*(row for row, _ in cases)), "reason") == [
        reason for _, reason in cases
    ]


def test_validation_ignores_column_case_and_coerces_types(spark):
    rows = [
        ("2015-01-05", "8.00", 8.0, 0.0),
        ("2015-01-05", "8.5", 8.0, 0.0),
        ("2015-01-05", "8", 8.5, 0.0),
    ]
    rows += [
        ("2015-02-30", "8", 8.0, 0.0),
        ("2015-01-05", None, None, 2.0),
        ("2015-01-05", None, None, 1.0),
    ]
    raw_df = spark.createDataFrame(
        rows, "FL_DATE string, Dep_Delay string, TAXI_OUT double, CANCELLED double"
    )
    raw_columns = [name.lower() for name in raw_df.columns]
    defaults = {
        name.upper(): F.lit(value)
        for name, value in make_flight().items()
        if name not in raw_columns
    }
    result_df = validate_flights(
        raw_df.withColumns(defaults).withColumn("remarks", F.lit("ignored"))
    )
    assert result_df.drop("valid").dtypes == flights(spark).dtypes
    assert values(result_df, "valid") == [True, False, False, False, False, True]
    assert values(result_df.filter("valid"), "dep_delay", "taxi_out", "cancelled") == [
        (8, 8, False),
        (None, None, True),
    ]


def test_dst_aware_times_handle_date_rollover(assess):
    overnight = make_flight(
        fl_date=date(2015, 5, 18),
        crs_dep_time="2350",
        crs_arr_time="0110",
        dep_delay=20,
    )
    full_day = make_flight(crs_dep_time="1000", crs_arr_time="1000", dep_delay=None)
    assert values(
        daylight_aware_times(assess(overnight, full_day)), "scheduled_arr", "actual_dep"
    ) == [
        (utc_time("2015-05-19 06:10"), utc_time("2015-05-19 05:10")),
        (utc_time("2015-01-06 16:00"), None),
    ]


def test_serializes_flight_to_json(correct):
    assert values(
        flight_json_lines(correct(make_flight(wheels_on="", taxi_in=None))), "json_line"
    ) == [
        '{"fl_date":"2015-01-05","unique_carrier":"Q0","origin_airport_seq_id":1,"origin":"AAA",'
        '"dep_airport_tzoffset":-21600.0,"dest_airport_seq_id":1,"dest":"BBB","arr_airport_tzoffset":0.0,'
        '"crs_dep_time":"2015-01-05 16:00:00","dep_time":"2015-01-05 16:05:00","dep_delay":5,"taxi_out":10,'
        '"wheels_off":"2015-01-05 16:15:00","wheels_on":"","taxi_in":null,"crs_arr_time":"2015-01-05 18:00:00",'
        '"arr_time":"2015-01-05 17:58:00","arr_delay":-2,"cancelled":false,"diverted":false,"distance":412.5}'
    ]


def test_flight_emits_three_events_with_cumulative_fields(correct):
    short_flight = make_flight(
        fl_date=date(2015, 3, 7),
        dep_time="1433",
        wheels_off="1440",
        arr_time="1533",
        dep_delay=None,
    )
    events_df = flight_events(correct(short_flight))
    assert values(events_df, "event_type", "event_time", "taxi_out", "arr_delay") == [
        ("departed", utc_time("2015-03-07 20:33"), None, None),
        ("wheelsoff", utc_time("2015-03-07 20:40"), 10, None),
        ("arrived", utc_time("2015-03-07 21:33"), 10, -2),
    ]
    departed, wheelsoff, arrived = map(json.loads, values(events_df, "event_data"))
    assert (len(departed), len(wheelsoff), list(arrived)) == (
        16,
        18,
        list(EVENT_PAYLOAD),
    )
    assert departed["dep_delay"] is None and "arr_delay" not in departed


def test_events_depend_on_timestamps_not_status_flags(correct):
    diverted = make_flight(diverted=True, arr_time=None)
    cancelled = make_flight(cancelled=True, dep_time="", wheels_off=None, arr_time=None)
    events_df = flight_events(
        correct(diverted, cancelled, make_flight(origin_airport_seq_id=NO_ZONE))
    )
    assert values(events_df, "event_type") == ["departed", "wheelsoff", "arrived"]


def test_event_payloads_round_trip(medium):
    events_df = flight_events(medium.corrected_flights())
    assert_same_rows(
        with_payload(events_df).select("payload.*"), events_df.drop("event_data")
    )
