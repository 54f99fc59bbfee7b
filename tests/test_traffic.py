"""Tests comparing sliding windows, running aggregates and connections with brute-force results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from blocktime.analytics.connections import missed_connections
from blocktime.analytics.rebooking import find_earliest_rebookings
from blocktime.analytics.traffic import count_inbound_airborne, taxi_time_by_queue
from blocktime.operators.delays import delay_windows, event_airport
from blocktime.operators.running import (
    running_max,
    running_sum,
    with_preceding_aggregates,
)
from tests.builders import utc_time, event, events, values


def compute_delay_windows(spark, *rows):
    return delay_windows(
        events(spark, *rows).withColumn("airport", event_airport())
    ).orderBy("window_start")


@pytest.mark.parametrize(
    ("time", "first_start"),
    [
        ("20:33", "19:35"),
        ("20:30", "19:35"),
        ("00:10", "2015-05-31 23:15"),
        ("1970-01-01 00:00", "1969-12-31 23:05"),
    ],
)
def test_event_is_assigned_to_twelve_sliding_windows(spark, time, first_start):
    actual = values(
        compute_delay_windows(spark, event("departed", time)),
        "window_start",
        "num_flights",
        "start_time",
        "end_time",
    )
    assert actual == [
        (
            utc_time(first_start) + timedelta(minutes=5 * step),
            1,
            utc_time(time),
            utc_time(time),
        )
        for step in range(12)
    ]


def test_delay_averages_filter_by_event_type_and_ignore_nulls(spark):
    result_df = compute_delay_windows(
        spark,
        event("departed", "10:00", dep_delay=10),
        event("departed", "10:01", dep_delay=None),
        event("arrived", "10:02", dest="AAA", dep_delay=500, arr_delay=-4),
        event("wheelsoff", "10:03", dep_delay=7),
    )
    assert set(
        values(result_df, "airport", "avg_dep_delay", "avg_arr_delay", "num_flights")
    ) == {
        ("AAA", 10.0, -4.0, 3),
        ("BBB", None, None, 1),
    }


def test_windows_on_custom_time_column_still_report_event_time(spark):
    extra_columns = {"airport": F.col("origin"), "sent": F.lit(utc_time("10:02"))}
    events_df = events(spark, event("departed", "09:00")).withColumns(extra_columns)
    assert max(
        values(delay_windows(events_df, "sent"), "window_start", "start_time")
    ) == (utc_time("10:00"), utc_time("09:00"))


def test_running_aggregates_span_buckets_and_exclude_ties(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), rng.randrange(-50, 50), rng.randrange(-9, 9))
        for _ in range(300)
    ]
    aggregates = {"total": running_sum("value"), "most": running_max("value")}
    result_df = with_preceding_aggregates(
        spark.createDataFrame(rows, ["key", "place", "value"]),
        ["key"],
        "place",
        7,
        aggregates,
    )
    assert result_df.count() == len(rows)
    for key, position, total, max_value in values(
        result_df, "key", "place", "total", "most"
    ):
        preceding_values = [
            value
            for other_key, other_position, value in rows
            if other_key == key and other_position < position
        ]
        assert (total, max_value) == (
            sum(preceding_values),
            max(preceding_values, default=None),
        )


@pytest.mark.parametrize(
    "nudge", [timedelta(0), timedelta(seconds=1), timedelta(microseconds=1)]
)
def test_connection_counts_match_brute_force(spark, nudge):
    rng = random.Random(2)
    minute = timedelta(minutes=1)

    def sample_scheduled_time_and_delay():
        scheduled_time = (
            utc_time("1969-12-31 20:00")
            + 5 * minute * rng.randrange(100)
            + nudge * rng.randrange(2)
        )
        return scheduled_time, 5 * rng.randrange(-4, 45)

    arrivals, departures = (
        [sample_scheduled_time_and_delay() for _ in range(150)] * 2 for _ in range(2)
    )
    rows = [
        event("arrived", time + delay * minute, dest="HUB", arr_delay=delay)
        for time, delay in arrivals
    ]
    rows += [
        event("departed", time + delay * minute, origin="HUB", dep_delay=delay)
        for time, delay in departures
    ]
    ignored_rows = [
        rows[0] | {"arr_delay": None},
        rows[0] | {"unique_carrier": "other"},
        rows[-1] | {"diverted": None},
    ]
    missed_flags = [
        scheduled_dep + dep_delay * minute < scheduled_arr + (arr_delay + 30) * minute
        for scheduled_arr, arr_delay in arrivals
        for scheduled_dep, dep_delay in departures
        if 45 * minute <= scheduled_dep - scheduled_arr <= 180 * minute
    ]
    result_df = missed_connections(events(spark, *rows, *ignored_rows))
    assert values(result_df, "airport", "connections", "missed") == [
        ("HUB", len(missed_flags), sum(missed_flags))
    ]


def test_taxi_queue_excludes_simultaneous_pushbacks_and_takeoffs(spark):
    def make_takeoff_event(dep_time, wheels_off, taxi_out):
        return event(
            "wheelsoff",
            wheels_off,
            dep_time=utc_time(dep_time),
            wheels_off=utc_time(wheels_off),
            taxi_out=taxi_out,
        )

    rows = [
        make_takeoff_event("09:50", "12:10", 140),
        make_takeoff_event("09:50", "10:05", 15),
        make_takeoff_event("10:05", "10:15", 10),
    ]
    rows += [
        make_takeoff_event("10:10", "10:30", 20),
        make_takeoff_event("12:00", "12:30", 30),
        make_takeoff_event("10:10", "10:10", 0),
    ]
    actual = values(
        taxi_time_by_queue(events(spark, *rows)),
        "queue_length",
        "flights",
        "avg_taxi_out",
    )
    assert sorted(actual) == [(0, 2, 77.5), (1, 2, 20.0), (2, 1, 20.0)]


def test_airborne_interval_includes_takeoff_and_excludes_landing(spark):
    def make_arrival_event(wheels_off, wheels_on, dep_delay):
        return event(
            "arrived",
            wheels_on,
            wheels_off=utc_time(wheels_off),
            wheels_on=utc_time(wheels_on),
            dep_delay=dep_delay,
        )

    rows = [
        make_arrival_event("10:00", "10:10", 6),
        make_arrival_event("10:01", "10:11", None),
        make_arrival_event("11:01", "11:04", 9),
    ]
    result_df = count_inbound_airborne(
        events(spark, *rows, make_arrival_event("10:00", "2015-06-02 10:01", 1))
    )
    assert sorted(values(result_df, "tick", "airborne", "avg_dep_delay")) == [
        (utc_time("10:00"), 1, 6.0),
        (utc_time("10:05"), 2, 6.0),
        (utc_time("10:10"), 1, None),
    ]


def test_rebooking_respects_wait_and_layover_limits_and_prefers_fewer_legs(spark):
    def hours_to_timestamp(hours: float):
        return utc_time("00:00") + timedelta(hours=hours)

    operated_legs = [
        ("A", "B", -0.25, 1),
        ("A", "B", 24, 26),
        ("A", "X", 0, 1),
        ("X", "B", 1.5, 3),
        ("X", "B", 1.75, 26),
    ]
    operated_legs += [
        ("A", "X", 10, 11),
        ("X", "C", 35, 36),
        ("X", "D", 35.25, 36),
        ("A", "D", 24.25, 25),
    ]
    flights = [(*leg, False) for leg in operated_legs] + [
        ("A", dest, 0, 2, True) for dest in "BBCD"
    ]
    rows = [
        (
            "any",
            "Q0",
            origin,
            dest,
            *[hours_to_timestamp(dep), hours_to_timestamp(arr)] * 2,
            cancelled,
            False,
        )
        for origin, dest, dep, arr, cancelled in flights
    ]
    columns = "fl_date unique_carrier origin dest scheduled_dep scheduled_arr actual_dep actual_arr cancelled diverted"
    result_df = find_earliest_rebookings(spark.createDataFrame(rows, columns.split()))
    expected = [("B", hours_to_timestamp(26), 1, 1440)] * 2 + [
        ("C", hours_to_timestamp(36), 2, 2040),
        ("D", None, None, None),
    ]
    assert (
        values(
            result_df.orderBy("dest"), "dest", "rebooked_arr", "legs", "delay_minutes"
        )
        == expected
    )
