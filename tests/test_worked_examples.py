"""Test the audits and reports on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from blocktime.analytics import event_audits, flight_audits, reports, traffic
from blocktime.operators.airports import airport_states, airport_versions
from blocktime.operators.correction import assess_flights, corrected_flights
from tests.builders import (
    DENVER,
    NO_ZONE,
    UNKNOWN_AIRPORT,
    UNKNOWN_ZONE,
    utc_time,
    event,
    events,
    make_flight,
    flights,
    make_lines_df,
    message,
    messages,
    event_payload,
    values,
    zone_lookup,
)

# Default flight date used by make_flight.
MONDAY = date(2015, 1, 5)


def january(day: int) -> date:
    return date(2015, 1, day)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    columns = columns or df.columns
    return values(df.orderBy(*columns), *columns)


def master(spark, *records: dict):
    return make_lines_df(
        spark,
        (
            ",".join(str(record.get(index, "")) for index in range(32))
            for record in records
        ),
    )


@pytest.fixture(scope="module")
def assessed(spark):
    time_zones = zone_lookup(spark)
    return lambda *rows: assess_flights(flights(spark, *rows), time_zones)


def test_profile_columns(spark):
    dep_times = ["0930", "0930", "9999", "930", "0930\n", "", None]
    result_df = flight_audits.profile_columns(
        flights(
            spark, *(make_flight(dep_time=time, taxi_in=None) for time in dep_times)
        )
    )
    profile = {column: stats for column, *stats in collect_sorted_rows(result_df)}
    assert len(profile) == 19 and profile["dep_time"] == [7, 1, 5, 1, 2]
    assert profile["origin"] == [7, 0, 1, 0, None] and profile["taxi_in"] == [
        7,
        7,
        0,
        None,
        None,
    ]


def test_find_duplicate_flights(spark):
    conflicting_rows = [
        make_flight(),
        make_flight(),
        make_flight(arr_delay=9),
        make_flight(arr_delay=None),
    ]
    exact_duplicates = [make_flight(dest="CCC", arr_delay=None)] * 2
    non_duplicates = [
        make_flight(crs_dep_time="0930"),
        make_flight(crs_dep_time="930"),
        make_flight(dest=None),
        make_flight(dest=None),
    ]
    result_df = flight_audits.find_duplicate_flights(
        flights(spark, *conflicting_rows, *exact_duplicates, *non_duplicates)
    )
    actual = collect_sorted_rows(
        result_df, "dest", "reports", "versions", "min_arr_delay", "max_arr_delay"
    )
    assert actual == [("BBB", 4, 3, -2, 9), ("CCC", 2, 1, None, None)]


def test_reconcile_flight_counts(assessed):
    valid_rows = [
        make_flight(),
        make_flight(arr_time=""),
        make_flight(dep_time="", wheels_off=None, arr_time="12:00"),
    ]
    dropped_rows = [
        make_flight(dest_airport_seq_id=seq_id)
        for seq_id in (UNKNOWN_AIRPORT, UNKNOWN_AIRPORT, UNKNOWN_ZONE)
    ]
    invalid_rows = [
        make_flight(fl_date=None),
        make_flight(cancelled=None, dest_airport_seq_id=UNKNOWN_AIRPORT),
    ]
    assert collect_sorted_rows(
        flight_audits.reconcile_flight_counts(
            assessed(*valid_rows, *dropped_rows, *invalid_rows)
        )
    ) == [
        (None, 1, 1, 0, 0, 0, 0, 0, 0, 0),
        (MONDAY, 7, 1, 2, 1, 3, 2, 2, 1, 1),
    ]


def test_find_clock_delay_conflicts(assessed):
    past_midnight = make_flight(
        crs_dep_time="2350", dep_time="0010", dep_delay=20, arr_delay=None
    )
    assessed_df = assessed(
        make_flight(),
        make_flight(dep_delay=None),
        make_flight(arr_delay=1),
        past_midnight,
    )
    result_df = flight_audits.find_clock_delay_conflicts(corrected_flights(assessed_df))
    assert collect_sorted_rows(result_df, "dep_gap", "arr_gap", "finding") == [
        (-1440, None, "wrong_day"),
        (0, -3, "inconsistent"),
    ]


def test_measure_daylight_saving_effects(assessed):
    days = date(2015, 3, 8), date(2015, 3, 9), date(2015, 11, 1)
    rows = [make_flight(fl_date=day, dest_airport_seq_id=DENVER) for day in days] + [
        make_flight(dest_airport_seq_id=NO_ZONE)
    ]
    assert collect_sorted_rows(
        flight_audits.measure_daylight_saving_effects(assessed(*rows))
    ) == [
        ("america/chicago", "america/denver", 0, 0, 0, 1, days[0], days[0]),
        ("america/chicago", "america/denver", 3600, 3600, 0, 2, days[1], days[2]),
    ]


def test_audit_route_distances(spark):
    coordinates_df = spark.createDataFrame(
        [(1, 0.0, 179.5), (2, 0.0, -179.5)], ["airport_seq_id", "latitude", "longitude"]
    )
    rows = [
        make_flight(dest_airport_seq_id=2, distance=miles)
        for miles in (64.0, 64.1, 74.0, 111.2, math.nan, None)
    ]
    result_df = flight_audits.audit_route_distances(
        flights(spark, *rows, make_flight(), make_flight(dest_airport_seq_id=9)),
        coordinates_df,
    )
    assert collect_sorted_rows(result_df) == [
        (1, 2, pytest.approx(3958.8 * math.pi / 180), 4, 2, 64.0, 111.2)
    ]


def test_find_stale_airport_references(spark):
    start_dates = {11: "2015-01-03", 12: "2015-01-05", 13: "2015-01-05"}
    versions_df = airport_versions(
        master(
            spark,
            *({0: seq_id, 1: 7, 28: start} for seq_id, start in start_dates.items()),
        )
    )
    references = [(2, 11, None), (4, 11, 11), (5, 11, 12), (6, 11, 13), (6, 99, 11)]
    rows = (
        make_flight(
            fl_date=january(day), origin_airport_seq_id=origin, dest_airport_seq_id=dest
        )
        for day, origin, dest in references
    )
    assert collect_sorted_rows(
        flight_audits.find_stale_airport_references(flights(spark, *rows), versions_df)
    ) == [
        (11, None, 1, january(2), january(2)),
        (11, 13, 3, january(5), january(6)),
        (12, 13, 1, january(5), january(5)),
    ]


def test_find_invalid_payloads(spark):
    payloads = [
        event_payload(extra=1, arr_time=""),
        event_payload(dep_delay=0, origin="aaa"),
        event_payload(cancelled=0),
        "[]",
        "[]",
    ]
    result_df = event_audits.find_invalid_payloads(
        events(
            spark,
            *(event("departed", "10:03", event_data=payload) for payload in payloads),
        )
    )
    assert collect_sorted_rows(result_df, "finding", "field_names") == [
        ("malformed", None),
        ("malformed", None),
        ("mismatch", "cancelled"),
        ("mismatch", "origin,dep_delay"),
    ]


def test_build_flight_timelines(spark):
    timelines = {
        "all at once": [
            ("departed", "10:00"),
            ("wheelsoff", "10:00"),
            ("arrived", "10:00"),
            ("boarded", "09:00"),
        ],
        "backwards": [("departed", "10:00"), ("arrived", "09:59")],
        "cut short": [("departed", "10:00")],
        "twice": [("departed", "10:01"), ("departed", "10:00"), ("arrived", "09:00")],
    }
    rows = [
        event(event_type, time, dest=scenario)
        for scenario, timeline in timelines.items()
        for event_type, time in timeline
    ]
    rows += [
        event("departed", "10:00", dest="diverted", diverted=True),
        event("arrived", "10:00", crs_dep_time=None),
    ]
    result_df = event_audits.build_flight_timelines(events(spark, *rows))
    assert set(values(result_df, "departed_at")) == {utc_time("10:00")}
    assert collect_sorted_rows(result_df, "dest", "event_count", "finding") == [
        ("all at once", 3, "ok"),
        ("backwards", 2, "out_of_order"),
        ("cut short", 1, "missing"),
        ("diverted", 1, "ok"),
        ("twice", 3, "repeated"),
    ]


def test_profile_lateness(spark):
    timings = [
        ("11:00", "11:00"),
        ("08:00", "11:00"),
        ("10:55", "11:01"),
        ("10:54:59", "11:02"),
        ("11:00", "11:03"),
    ]
    rows = [
        message("arrived", event_time, publish_time, index)
        for index, (event_time, publish_time) in enumerate(timings)
    ]
    result_df = event_audits.profile_lateness(
        messages(spark, *rows, rows[3], rows[0] | {"notify_time": None})
    )
    expected = [(0, 5, 2), (1, 5, 2), (5, 5, 1), (15, 5, 0), (60, 5, 0), (240, 5, 0)]
    assert (
        collect_sorted_rows(result_df, "allowed_minutes", "messages", "late_messages")
        == expected
    )


def test_find_channel_stalls_detects_initial_resolved_and_ongoing_stalls(spark):
    steady_messages = [
        message("departed", f"10:{minute:02}") for minute in range(0, 60, 5)
    ]
    intermittent_messages = [
        message("arrived", time) for time in ("10:10", "10:19:59", "10:29:59")
    ]
    assert collect_sorted_rows(
        event_audits.find_channel_stalls(
            messages(spark, *steady_messages, *intermittent_messages)
        )
    ) == [
        ("arrived", None, utc_time("10:10"), 2),
        ("arrived", utc_time("10:19:59"), utc_time("10:29:59"), 2),
        ("arrived", utc_time("10:29:59"), None, 6),
        ("wheelsoff", None, None, 15),
    ]
    assert event_audits.find_channel_stalls(messages(spark)).isEmpty()


def test_airport_daily_delays(spark):
    delays = [(1, 70), (2, 10), (2, 20), (2, None), (8, 0)]
    rows = [
        make_flight(fl_date=january(day), dep_delay=delay, dest=None)
        for day, delay in delays
    ]
    rows += [
        make_flight(fl_date=january(9), origin=None, dest="AAA"),
        make_flight(diverted=None),
    ]
    assert collect_sorted_rows(reports.airport_daily_delays(flights(spark, *rows))) == [
        ("AAA", january(1), 1, 0, 70.0, None, 70.0),
        ("AAA", january(2), 3, 0, 15.0, None, 100 / 3),
        ("AAA", january(8), 1, 0, 0.0, None, 10.0),
        ("AAA", january(9), 0, 1, None, -2.0, 0.0),
    ]


def test_carrier_monthly_ontime(spark):
    cases_by_carrier = {
        "A": [{"arr_delay": 14}, {"arr_delay": 15}],
        "B": [{"arr_delay": 0}, {"cancelled": True, "diverted": True}],
        "C": [{"arr_delay": None}, {"cancelled": None}],
        None: [{}],
    }
    rows = (
        make_flight(unique_carrier=carrier, **overrides)
        for carrier, cases in cases_by_carrier.items()
        for overrides in cases
    )
    assert collect_sorted_rows(
        reports.carrier_monthly_ontime(flights(spark, *rows))
    ) == [
        (january(1), "A", 2, 0, 0, 1, 0.5, 14.5, 1),
        (january(1), "B", 2, 1, 1, 1, 0.5, 0.0, 1),
        (january(1), "C", 2, 0, 0, 0, 0.0, None, 3),
    ]


def test_route_delay_summary(spark):
    rows = [
        make_flight(arr_delay=0),
        make_flight(arr_delay=0, unique_carrier=None),
        make_flight(arr_delay=None),
    ]
    rows += [
        make_flight(arr_delay=6, dep_delay=None, unique_carrier="q0"),
        make_flight(arr_delay=6),
    ]
    rows += [make_flight(origin="BBB", dest="AAA", dep_delay=None)]
    assert collect_sorted_rows(reports.route_delay_summary(flights(spark, *rows))) == [
        ("AAA", "BBB", 4, 2, 3.0, pytest.approx(math.sqrt(12)), 0, 6, 3.0),
        ("BBB", "AAA", 1, 1, -2.0, None, -2, -2, None),
    ]


def test_state_delay_rollup(spark):
    states_df = airport_states(
        master(spark, {0: 1, 10: "IL"}, {0: 1, 10: "WI"}, {0: 2, 10: "WI"}, {0: 3})
    )
    rows = [
        make_flight(),
        make_flight(cancelled=True),
        make_flight(origin="BBB", origin_airport_seq_id=2, dep_delay=15),
    ]
    rows += [
        make_flight(origin_airport_seq_id=3, dep_delay=None),
        make_flight(origin=None),
    ]
    assert collect_sorted_rows(
        reports.state_delay_rollup(flights(spark, *rows), states_df)
    ) == [
        ("airport", "WI", "AAA", 2, 1, 5.0),
        ("airport", "WI", "BBB", 1, 0, 15.0),
        ("airport", "unknown", "AAA", 1, 0, None),
        ("state", "WI", None, 3, 1, 10.0),
        ("state", "unknown", None, 1, 0, None),
        ("total", None, None, 4, 1, 10.0),
    ]


def test_worst_airports_daily(spark):
    delays = [
        ("a", 30),
        ("B", 10),
        ("B", 20),
        ("B", -50),
        ("C", 40),
        ("D", 0),
        (None, 99),
    ]
    flights_df = flights(
        spark,
        *(make_flight(origin=origin, dep_delay=delay) for origin, delay in delays),
    )
    expected = [(MONDAY, 1, "C", 1, 40, 0.4), (MONDAY, 2, "B", 2, 30, 0.3)]
    assert (
        collect_sorted_rows(reports.worst_airports_daily(flights_df, places=2))
        == expected
    )


def test_departure_hour_profile(spark):
    departures = [
        (4, "2400", 15),
        (5, "0059", 14),
        (4, "2359", 1),
        (5, "930", 1),
        (5, "0000", None),
    ]
    rows = (
        make_flight(fl_date=january(day), crs_dep_time=time, dep_delay=delay)
        for day, time, delay in departures
    )
    expected = [("AAA", 1, 0, 2, 14.5, 0.5), ("AAA", 7, 23, 1, 1.0, 0.0)]
    assert (
        collect_sorted_rows(reports.departure_hour_profile(flights(spark, *rows)))
        == expected
    )


def test_ontime_by_departure_delay(spark):
    delays = [(-9000, 15), (10, 14), (10, 15), (9000, 0), (9000, 0), (5, None)]
    flights_df = flights(
        spark,
        *(
            make_flight(dep_delay=dep_delay, arr_delay=arr_delay)
            for dep_delay, arr_delay in delays
        ),
    )
    expected = [(-9000, 1, 0.0, 3, 1), (10, 2, 0.5, 2, 2), (9000, 2, 1.0, 0, 2)]
    assert (
        collect_sorted_rows(reports.ontime_by_departure_delay(flights_df)) == expected
    )


def test_disrupted_airport_days(spark):
    delays_by_airport = {
        "AAA": [[-2, -3], [-3], [11], [12]],
        "BBB": [[0], [10], [20], [40]],
        "CCC": [[500]],
    }
    rows = (
        make_flight(origin=origin, fl_date=january(day), dep_delay=delay)
        for origin, daily_delays in delays_by_airport.items()
        for day, delays in enumerate(daily_delays, start=1)
        for delay in delays
    )
    assert collect_sorted_rows(
        reports.disrupted_airport_days(flights(spark, *rows))
    ) == [("AAA", january(4), 1, 12, -3, 0)]


def test_find_peak_windows(spark):
    rows = [
        event("departed", time, dep_delay=delay)
        for time, delay in (("00:10", 1), ("10:00", 4), ("11:00", 9))
    ]
    rows += [
        event("arrived", "10:59", dest="AAA"),
        event("wheelsoff", "11:01"),
        rows[2] | {"cancelled": None},
    ]
    assert collect_sorted_rows(traffic.find_peak_windows(events(spark, *rows))) == [
        ("AAA", date(2015, 5, 31), utc_time("2015-05-31 23:15"), 1, 1.0, None),
        ("AAA", date(2015, 6, 1), utc_time("10:00"), 2, 4.0, None),
    ]


def test_enrich_departures_with_windows(spark):
    delays = ("08:59", 99), ("09:00", 4), ("10:00", 50), ("10:04", 7)
    rows = [event("departed", time, dep_delay=delay) for time, delay in delays]
    result_df = traffic.enrich_departures_with_windows(
        events(spark, *rows, event("arrived", "09:59", arr_delay=-6))
    )
    assert collect_sorted_rows(result_df, "event_time", *result_df.columns[-5:]) == [
        (utc_time("08:59"), utc_time("08:55"), 0, None, 0, None),
        (utc_time("09:00"), utc_time("09:00"), 1, 99.0, 0, None),
        (utc_time("10:00"), utc_time("10:00"), 1, 4.0, 1, -6.0),
        (utc_time("10:04"), utc_time("10:00"), 1, 4.0, 1, -6.0),
    ]
