"""Tests that compare rebookings of cancelled flights with a brute-force search and check intermediate row counts."""

import random
from datetime import timedelta

from blocktime.analytics import rebooking
from blocktime.runtime import staged
from tests.builders import utc_time, values

COLUMNS = "fl_date unique_carrier origin dest scheduled_dep scheduled_arr actual_dep actual_arr cancelled diverted"

# One day and the minimum connection time. All times are in 15-minute units.
DAY, CHANGE = 96, 3


def quarter_hours_to_timestamp(quarter_hours: int):
    return utc_time("00:00") + timedelta(minutes=15 * quarter_hours)


def get_rebookings(
    spark, completed: list[tuple], cancelled: list[tuple]
) -> list[tuple]:
    trips = [(*leg, False) for leg in completed] + [
        (*trip, trip[-1] + 8, True) for trip in cancelled
    ]
    rows = [
        (
            "any",
            "Q0",
            origin,
            dest,
            *[quarter_hours_to_timestamp(dep), quarter_hours_to_timestamp(arr)] * 2,
            is_cancelled,
            False,
        )
        for origin, dest, dep, arr, is_cancelled in trips
    ]
    result_df = rebooking.find_earliest_rebookings(
        spark.createDataFrame(rows, COLUMNS.split())
    )
    return sorted(
        values(result_df, "origin", "dest", "scheduled_dep", "rebooked_arr", "legs")
    )


def brute_force_rebooking(
    completed: list[tuple], origin: str, dest: str, scheduled_dep: int
) -> tuple:
    first_legs = [
        (leg_dest, arr)
        for leg_origin, leg_dest, dep, arr in completed
        if leg_origin == origin and scheduled_dep <= dep <= scheduled_dep + DAY
    ]
    journeys = [
        (quarter_hours_to_timestamp(first_arr), 1)
        for via, first_arr in first_legs
        if via == dest
    ] + [
        (quarter_hours_to_timestamp(arr), 2)
        for leg_origin, leg_dest, dep, arr in completed
        if leg_dest == dest
        and any(
            leg_origin == via and first_arr + CHANGE <= dep <= first_arr + DAY
            for via, first_arr in first_legs
        )
    ]
    return (
        origin,
        dest,
        quarter_hours_to_timestamp(scheduled_dep),
        *min(journeys, default=(None, None)),
    )


def test_rebookings_match_brute_force_search(spark):
    rng, airports = random.Random(7), "ABCDEFGHIJ"
    trips = [
        (*rng.choices(airports, k=2), rng.randrange(8 * DAY)) for _ in range(2_000)
    ]
    completed = [
        (*trip, trip[-1] + rng.randint(1, rng.choice([12, 12, 3 * DAY])))
        for trip in trips[:500]
    ]
    # Only the second of the three arrivals falls within the onward leg's connection window.
    completed += [
        ("X", "Y", 0, 4),
        ("X", "Y", 1, 2 * DAY),
        ("X", "Y", 2, 4 * DAY),
        ("Y", "Z", 3 * DAY, 3 * DAY + 4),
    ]
    cancelled = [*trips[500:], ("X", "Z", 0)]
    assert get_rebookings(spark, completed, cancelled) == sorted(
        brute_force_rebooking(completed, *trip) for trip in cancelled
    )


def test_inbound_hub_legs_are_not_duplicated_per_destination(spark, monkeypatch):
    spokes = [f"S{i}" for i in range(30)]
    staged_dfs = []
    completed = [("A", "HUB", dep, dep + 4) for dep in range(DAY)] + [
        ("HUB", spoke, 50, 60) for spoke in spokes
    ]
    cancelled = [("A", spoke, 0) for spoke in spokes]

    def stage_and_capture(df):
        staged_dfs.append(staged(df))
        return staged_dfs[-1]

    monkeypatch.setattr(rebooking, "staged", stage_and_capture)
    assert get_rebookings(spark, completed, cancelled) == sorted(
        brute_force_rebooking(completed, *trip) for trip in cancelled
    )
    assert max(df.count() for df in staged_dfs) <= len(completed) + len(cancelled)
