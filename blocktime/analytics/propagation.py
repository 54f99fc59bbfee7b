"""Delay propagation, measured as the lagged correlation between airports' departure delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.analytics.reports import filter_completed_flights
from blocktime.functions.instants import HOUR, floor_div
from blocktime.runtime import checkpoint_reliably

LAG_HOURS = range(7)

# Minimum number of paired hours for a correlation to be reliable enough to report.
MIN_PAIRS = 24


def compute_delay_propagation(
    flights: DataFrame, corrected_flights: DataFrame
) -> DataFrame:
    """Correlate the origin's hourly delays with the destination's ``lag_hours`` later, per flown route and lag.

    Flights are first reduced to distinct routes and one mean per airport and hour, so busy routes cause no
    skew. A destination's subsequent hours are packed into one array, so a single join covers all lags.
    """
    route_keys = ["origin", "dest"]
    lag = F.col("lag_hours")
    origin_delay = F.col("first")
    dest_delay = F.col("then")
    routes = checkpoint_reliably(
        filter_completed_flights(flights, *route_keys)
        .filter("origin != dest")
        .select(route_keys)
        .distinct()
    )
    hourly_delays = checkpoint_reliably(
        filter_completed_flights(corrected_flights, "dep_time", "dep_delay")
        .groupBy("origin", floor_div(F.unix_seconds("dep_time"), HOUR).alias("hour"))
        .agg(F.avg("dep_delay").alias("first"))
    )
    exploded_lags = F.explode(F.lit(list(LAG_HOURS)))
    dest_delays_by_lag = (
        hourly_delays.withColumn("lag_hours", exploded_lags)
        .groupBy(F.col("origin").alias("dest"), (F.col("hour") - lag).alias("hour"))
        .agg(
            F.array(
                *(F.max(F.when(lag == hours, origin_delay)) for hours in LAG_HOURS)
            ).alias("following")
        )
    )
    is_reportable = (
        (F.count("*") >= MIN_PAIRS)
        & (F.min(origin_delay) < F.max(origin_delay))
        & (F.min(dest_delay) < F.max(dest_delay))
    )
    correlation = F.try_divide(
        F.covar_pop(origin_delay, dest_delay),
        F.stddev_pop(origin_delay) * F.stddev_pop(dest_delay),
    )
    route_correlations = (
        routes.join(hourly_delays, "origin")
        .join(dest_delays_by_lag, ["dest", "hour"])
        .select(
            *route_keys,
            origin_delay,
            F.posexplode("following").alias("lag_hours", "then")
        )
        .filter(dest_delay.isNotNull())
        .groupBy(*route_keys, lag)
        .agg(
            F.count("*").alias("paired_hours"),
            F.when(is_reportable, correlation).alias("correlation"),
        )
    )
    route_lags = routes.withColumn("lag_hours", exploded_lags)
    return route_lags.join(route_correlations, route_lags.columns, "left").fillna(
        0, "paired_hours"
    )
