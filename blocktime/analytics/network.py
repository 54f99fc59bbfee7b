"""Graph analytics on the route network: airport centrality, connected components and shortest paths."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktime.analytics.reports import filter_completed_flights
from blocktime.functions.instants import MINUTE, add_seconds
from blocktime.functions.predicates import is_completed, is_finite
from blocktime.operators.graphs import connected_components, pagerank, shortest_paths
from blocktime.runtime import checkpoint_reliably, measure_size
from blocktime.schemas import ARRIVED

MIN_CONNECTION_MINUTES = 45


def _build_flight_edges(flights: DataFrame) -> DataFrame:
    completed_flights = filter_completed_flights(flights, "origin", "dest").filter(
        F.col("origin") != F.col("dest")
    )
    return completed_flights.withColumnsRenamed({"origin": "source", "dest": "target"})


def compute_airport_centrality(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, with routes weighted by flight count."""
    routes = checkpoint_reliably(
        _build_flight_edges(flights)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    departures = routes.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    return (
        pagerank(routes)
        .join(departures, "node", "left")
        .select(
            F.col("node").alias("airport"),
            F.zeroifnull("departures").alias("departures"),
            F.col("share").alias("centrality"),
        )
    )


def find_carrier_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of the routes flown by each carrier on each date."""
    group_keys = ["unique_carrier", "fl_date"]
    routes = filter_completed_flights(flights, *group_keys, "origin", "dest").select(
        *group_keys,
        F.least("origin", "dest").alias("source"),
        F.greatest("origin", "dest").alias("target")
    )
    return (
        connected_components(routes.distinct(), group_keys)
        .withColumnRenamed("node", "airport")
        .withColumn(
            "component_size",
            F.count("*").over(Window.partitionBy(*group_keys, "component")),
        )
    )


def compute_airport_distances(flights: DataFrame) -> DataFrame:
    """Compute the minimum legs and minimum miles from each airport to every other reachable airport."""
    routes = (
        _build_flight_edges(flights)
        .filter(is_finite("distance") & (F.col("distance") > 0))
        .groupBy("source", "target")
        .agg(F.min("distance").alias("length"))
    )
    return shortest_paths(routes).toDF("origin", "dest", "min_legs", "min_miles")


def find_earliest_arrivals(events: DataFrame, start_time: Column) -> DataFrame:
    """Find the earliest arrival and its leg count at each airport, leaving the busiest one from ``start_time``.

    Iteration ``k`` finds the earliest arrivals with at most ``k`` legs by expanding the airports that improved in
    iteration ``k - 1``. An earlier arrival never rules out a connection, so one time per airport is enough.
    """
    completed_flights = events.filter(
        (F.col("event_type") == ARRIVED)
        & is_completed()
        & (F.col("dep_time") < F.col("arr_time"))
    )
    busiest = (
        completed_flights.groupBy("origin")
        .count()
        .orderBy(F.desc("count"), "origin")
        .first()
    )
    hub = F.lit(busiest.origin if busiest else None).cast("string")
    eligible_flights = completed_flights.filter(
        (F.col("dep_time") >= start_time) & (F.col("dest") != hub)
    )
    legs = measure_size(
        checkpoint_reliably(
            eligible_flights.groupBy("origin", "dest", "dep_time").agg(
                F.min("arr_time").alias("arr_time")
            )
        )
    )
    ready_time = add_seconds("arr_time", MIN_CONNECTION_MINUTES * MINUTE).alias("ready")
    reachable_legs = legs.rows.filter(F.col("origin") == hub)
    best_arrivals = None
    for leg_count in count(1):
        arrivals = reachable_legs.groupBy("dest").agg(
            F.min("arr_time").alias("arr_time"), F.lit(leg_count).alias("legs")
        )
        candidates = (
            arrivals if best_arrivals is None else best_arrivals.union(arrivals)
        )
        earliest = candidates.groupBy("dest").agg(
            F.min(F.struct("arr_time", "legs")).alias("journey")
        )
        best_arrivals = checkpoint_reliably(earliest.select("dest", "journey.*"))
        frontier = measure_size(
            best_arrivals.filter(F.col("legs") == leg_count).select(
                F.col("dest").alias("origin"), ready_time
            )
        )
        if frontier.count == 0:
            return best_arrivals.select("dest", hub, "arr_time", "legs").toDF(
                "airport", "hub", "arrival_time", "legs"
            )
        reachable_legs = legs.rows.join(frontier.for_join(), "origin").filter(
            F.col("dep_time") >= F.col("ready")
        )
