"""Tests that compare network metrics with single-machine reference algorithms."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from blocktime.analytics import network
from blocktime.operators.graphs import connected_components
from blocktime.plans import reports
from tests.builders import (
    utc_time,
    event,
    events,
    make_flight,
    flights,
    collect_records,
    values,
)


def filter_completed_flights(df) -> list[dict]:
    completed = (
        row
        for row in collect_records(df)
        if row["cancelled"] is False and row["diverted"] is False
    )
    return [
        row
        for row in completed
        if row["origin"] is not None and row["dest"] is not None
    ]


def route_flights(spark, *routes):
    return flights(
        spark,
        *(
            make_flight(origin=origin, dest=dest, distance=miles)
            for origin, dest, miles in routes
        ),
    )


def assert_stationary_distribution(result_df, flights_df) -> None:
    route_counts = Counter(
        (row["origin"], row["dest"])
        for row in filter_completed_flights(flights_df)
        if row["origin"] != row["dest"]
    )
    airports = sorted({code for route in route_counts for code in route})
    num_airports = len(airports)
    weights = np.array(
        [[route_counts[origin, dest] for dest in airports] for origin in airports]
    )
    departures = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        departures > 0, weights / np.maximum(departures, 1), 1 / num_airports
    )
    expected = np.linalg.solve(
        np.eye(num_airports) - 0.85 * transition_matrix.T,
        np.full(num_airports, 0.15 / num_airports),
    )
    codes, actual_departures, centrality = zip(
        *sorted(values(result_df, "airport", "departures", "centrality"))
    )
    assert (list(codes), list(actual_departures)) == (
        airports,
        departures.ravel().tolist(),
    )
    assert np.abs(centrality - expected).sum() < 1e-10


def test_centrality_matches_stationary_distribution(spark, medium):
    assert_stationary_distribution(
        reports.airport_centrality(spark, medium.folder), medium.read("flights")
    )


def test_centrality_handles_directed_cycle_with_dangling_node(spark):
    cycle = [(f"R{i}", f"R{(i + 1) % 7}", 1.0) for i in range(7)]
    flights_df = route_flights(
        spark,
        *cycle,
        *cycle[:2],
        ("IN", "R0", 1.0),
        ("R3", "END", 1.0),
        ("OWN", "OWN", 1.0),
    )
    assert_stationary_distribution(
        network.compute_airport_centrality(flights_df), flights_df
    )


def test_connected_components_match_breadth_first_search(spark, medium):
    neighbours = defaultdict(set)
    for row in filter_completed_flights(
        medium.read("flights").dropna(subset=["unique_carrier", "fl_date"])
    ):
        endpoints = [
            (row["unique_carrier"], row["fl_date"], row[column])
            for column in ("origin", "dest")
        ]
        neighbours[endpoints[0]].add(endpoints[1])
        neighbours[endpoints[1]].add(endpoints[0])
    expected = {}
    for start in sorted(neighbours):
        component, frontier = set(), set() if start in expected else {start}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        expected |= dict.fromkeys(component, (start[2], len(component)))
    result_df = reports.carrier_network_components(spark, medium.folder)
    assert sorted(values(result_df, *result_df.columns)) == sorted(
        key + value for key, value in expected.items()
    )


def test_each_long_chain_forms_one_component(spark):
    chains = {
        "sorted": list(range(200)),
        "shuffled": random.Random(3).sample(range(200), 200),
        "loop": [0, 0],
    }
    edges = [
        (name, *pair)
        for name, chain in chains.items()
        for pair in zip(chain, chain[1:])
    ] + [("sorted", 9, 9)]
    result_df = connected_components(
        spark.createDataFrame(edges, "chain string, source int, target int"), ["chain"]
    )
    assert Counter(values(result_df, "chain", "component")) == {
        ("sorted", 0): 200,
        ("shuffled", 0): 200,
        ("loop", 0): 1,
    }


def test_shortest_paths_match_floyd_warshall(spark, medium):
    routes = [
        row
        for row in filter_completed_flights(medium.read("flights"))
        if (row["distance"] or 0) > 0
    ]
    airport_index = {
        code: i
        for i, code in enumerate(
            {row[column] for row in routes for column in ("origin", "dest")}
        )
    }
    distances = np.full((len(airport_index), len(airport_index), 2), np.inf)
    for row in routes:
        route = airport_index[row["origin"]], airport_index[row["dest"]]
        distances[route] = np.minimum(distances[route], (1, row["distance"]))
    for via in range(len(airport_index)):
        distances = np.minimum(
            distances, distances[:, via : via + 1] + distances[via : via + 1]
        )
    distances[np.diag_indices(len(airport_index))] = np.inf
    actual = reports.airport_shortest_paths(spark, medium.folder)
    actual = values(actual, *actual.columns)
    assert (
        len({row[:2] for row in actual})
        == len(actual)
        == np.isfinite(distances[..., 0]).sum()
    )
    np.testing.assert_allclose(
        [row[2:] for row in actual],
        [distances[airport_index[row[0]], airport_index[row[1]]] for row in actual],
    )


def test_min_legs_and_min_miles_may_use_different_paths(spark):
    routes = [
        ("A", "B", 1.0),
        ("B", "C", 1.0),
        ("A", "C", 9.0),
        ("A", "C", 0.0),
        ("C", "A", float("nan")),
    ]
    result_df = network.compute_airport_distances(route_flights(spark, *routes))
    assert sorted(values(result_df, *result_df.columns)) == [
        ("A", "B", 1, 1.0),
        ("A", "C", 1, 2.0),
        ("B", "C", 1, 1.0),
    ]


def test_earliest_arrivals_match_connection_scan(spark, medium):
    legs = filter_completed_flights(
        medium.read("stored_events").filter(
            "event_type = 'arrived' AND dep_time < arr_time"
        )
    )
    departure_counts = Counter(leg["origin"] for leg in legs)
    hub = min(departure_counts, key=lambda code: (-departure_counts[code], code))
    journeys = defaultdict(list)
    for leg in sorted(legs, key=lambda leg: leg["dep_time"]):
        prior_leg_counts = [
            leg_count
            for arr_time, leg_count in journeys[leg["origin"]]
            if arr_time + timedelta(minutes=45) <= leg["dep_time"]
        ]
        prior_leg_counts += [0] * (
            leg["origin"] == hub and leg["dep_time"] >= reports.JOURNEY_START
        )
        if prior_leg_counts:
            journeys[leg["dest"]].append((leg["arr_time"], min(prior_leg_counts) + 1))
    expected = [
        (airport, hub, *min(arrivals))
        for airport, arrivals in journeys.items()
        if arrivals and airport != hub
    ]
    result_df = reports.earliest_arrival(spark, medium.folder)
    assert expected and sorted(values(result_df, *result_df.columns)) == sorted(
        expected
    )


def test_min_leg_journey_may_use_later_intermediate_arrival(spark):
    legs = [
        ("H", "X", "08:00", "08:30"),
        ("X", "Y", "09:15", "10:00"),
        ("H", "Y", "08:00", "11:00"),
    ]
    legs += [
        ("Y", "Z", "11:45", "13:00"),
        ("Z", "TOO_SOON", "13:44", "14:00"),
        ("H", "TOO_EARLY", "07:59", "09:00"),
    ]
    rows = (
        event(
            "arrived",
            arr,
            origin=origin,
            dest=dest,
            dep_time=utc_time(dep),
            arr_time=utc_time(arr),
        )
        for origin, dest, dep, arr in legs
    )
    result_df = network.find_earliest_arrivals(
        events(spark, *rows), F.lit(utc_time("08:00"))
    )
    assert dict(values(result_df, "airport", "legs")) == {"X": 1, "Y": 2, "Z": 2}
