"""Delay, traffic and network reports on a dataset."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.analytics import (
    connections,
    estimates,
    network,
    propagation,
    rebooking,
    reports,
    traffic,
)
from blocktime.jobs.delay_table import compute_windows_from_flights
from blocktime.jobs.services import count_services, store_service_summaries
from blocktime.operators import correction
from blocktime.operators.airports import airport_states
from blocktime.operators.sampling import DEFAULT_SEED, sample_rows
from blocktime.plans.dataset import Dataset, Workspace
from blocktime.sources import layouts

SAMPLE_RATE = 0.1
JOURNEY_START = datetime(2015, 5, 1, tzinfo=UTC)


def airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delays per airport from raw flights, over one-hour windows sliding every five minutes."""
    dataset = Dataset(spark, data_dir)
    return compute_windows_from_flights(dataset.read("flights"), dataset.zones())


def daylight_aware_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scheduled and actual times to UTC, accounting for daylight saving time and date rollover."""
    return correction.daylight_aware_times(Dataset(spark, data_dir).assessed_flights())


def sample_flights(
    spark: SparkSession,
    data_dir: str,
    rate: float | None = SAMPLE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random sample of the raw flights."""
    return sample_rows(Dataset(spark, data_dir).read("flights"), rate, seed)


def airport_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily departures, arrivals and mean delays per airport, with a seven-day rolling average."""
    return reports.airport_daily_delays(Dataset(spark, data_dir).read("flights"))


def carrier_monthly_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly on-time performance and rank for each carrier."""
    return reports.carrier_monthly_ontime(Dataset(spark, data_dir).read("flights"))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact arrival delay statistics and the mean delay recovered after departure for each route."""
    return reports.route_delay_summary(Dataset(spark, data_dir).read("flights"))


def state_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up departure delays and cancellations by airport, by state and overall."""
    dataset = Dataset(spark, data_dir)
    return reports.state_delay_rollup(
        dataset.read("flights"), airport_states(dataset.read("airport_lines"))
    )


def worst_airports_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten airports by total minutes of departure delay."""
    return reports.worst_airports_daily(Dataset(spark, data_dir).read("flights"))


def departure_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure delay by airport, weekday and local hour, as a baseline for the live statistics."""
    return reports.departure_hour_profile(Dataset(spark, data_dir).read("flights"))


def ontime_by_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each departure delay's on-time arrival rate and its error counts when used as a warning threshold."""
    return reports.ontime_by_departure_delay(Dataset(spark, data_dir).read("flights"))


def disrupted_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier days on which an airport's mean departure delay was far above its baseline."""
    return reports.disrupted_airport_days(Dataset(spark, data_dir).read("flights"))


def airport_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest one-hour sliding window per airport and day."""
    return traffic.find_peak_windows(Dataset(spark, data_dir).read("stored_events"))


def departure_delay_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each departure with the latest origin and destination statistics published as of its event time."""
    return traffic.enrich_departures_with_windows(
        Dataset(spark, data_dir).read("stored_events")
    )


def inbound_airborne_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean departure delay of airborne flights per destination at five-minute intervals."""
    return traffic.count_inbound_airborne(
        Dataset(spark, data_dir).read("stored_events")
    )


def taxi_queue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean taxi-out time by airport and number of aircraft already taxiing."""
    return traffic.taxi_time_by_queue(Dataset(spark, data_dir).read("stored_events"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled same-carrier connections at each airport and those missed because of delays."""
    return connections.missed_connections(
        Dataset(spark, data_dir).read("stored_events")
    )


def cancellation_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cancelled flight's earliest direct or one-stop rebooking and the resulting delay."""
    utc_flights = correction.daylight_aware_times(
        Dataset(spark, data_dir).assessed_flights(), "cancelled", "diverted"
    )
    return rebooking.find_earliest_rebookings(utc_flights)


def airport_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate origin and destination departure delays for each route, at lags of up to six hours."""
    dataset = Dataset(spark, data_dir)
    return propagation.compute_delay_propagation(
        dataset.read("flights"), dataset.corrected_flights()
    )


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of departure delay per airport and month."""
    return estimates.estimate_delay_quantiles(Dataset(spark, data_dir).read("flights"))


def distinct_services_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per airport and day, then merge them to estimate distinct services per month and overall."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("service_summaries", layouts.SERVICE_SUMMARIES)
    store_service_summaries(workspace.data.read("flights"), table)
    return count_services(spark, table)


def heavy_late_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter routes that account for a large share of all late arrivals."""
    return estimates.find_frequent_late_routes(Dataset(spark, data_dir).read("flights"))


def sampled_delay_estimate(
    spark: SparkSession,
    data_dir: str,
    rate: float = SAMPLE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each carrier's late arrival rate from a random sample, with a margin of error."""
    return estimates.estimate_late_rates(
        Dataset(spark, data_dir).read("flights"), rate, seed
    )


def airport_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's network centrality, to show where a disruption would spread furthest."""
    return network.compute_airport_centrality(Dataset(spark, data_dir).read("flights"))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the flown route network for each carrier and day."""
    return network.find_carrier_components(Dataset(spark, data_dir).read("flights"))


def airport_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances between airports, by number of legs and by miles."""
    return network.compute_airport_distances(Dataset(spark, data_dir).read("flights"))


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest possible arrival at each airport from the main hub, using actual flight times."""
    return network.find_earliest_arrivals(
        Dataset(spark, data_dir).read("stored_events"), F.lit(JOURNEY_START)
    )
