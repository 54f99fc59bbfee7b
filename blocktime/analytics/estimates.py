"""Statistics computed from sketches, samples and counts, using bounded memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.analytics.reports import filter_completed_flights
from blocktime.functions.predicates import all_not_null, is_late, fraction_where
from blocktime.operators.sampling import DEFAULT_SEED, sample_rows

# The relative rank error of a delay quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# 2^14 registers give a standard error of 0.8% in at most 16 KB; small sets take a few bytes per element.
_SKETCH_BITS = 14


def estimate_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of departure delay per origin and month."""
    quantiles = F.percentile_approx("dep_delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        filter_completed_flights(flights, "fl_date", "origin", "dep_delay")
        .groupBy("origin", F.trunc("fl_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("flights"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def build_daily_service_sketches(flights: DataFrame) -> DataFrame:
    """Return the flight count and a mergeable HyperLogLog sketch of services per origin and date.

    A service is identified by carrier, destination and scheduled departure time.
    """
    service_key = ("unique_carrier", "dest", "crs_dep_time")
    return (
        flights.filter(all_not_null("fl_date", "origin", *service_key))
        .groupBy("origin", "fl_date")
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_agg(F.xxhash64(*service_key), _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("month_start", F.trunc("fl_date", "month"))
    )


def estimate_distinct_services(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each origin's distinct services per month and over ``all`` dates."""
    periods = F.array(F.date_format("fl_date", "yyyy-MM"), F.lit("all"))
    merged_sketch = F.hll_union_agg("sketch")
    # Union the sketch with itself so the estimate depends only on the set of values, not on input order.
    distinct_services = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("origin", "period")
        .agg(F.sum("flights").alias("flights"), distinct_services.alias("services"))
    )


def find_frequent_late_routes(
    flights: DataFrame, min_per_thousand: int = 2
) -> DataFrame:
    """Return the routes that account for at least ``min_per_thousand`` of every thousand late arrivals.

    Routes have low cardinality and are aggregated map-side, so exact counts cost no more than a sketch.
    """
    route_counts = (
        filter_completed_flights(flights, "origin", "dest")
        .filter(is_late("arr_delay"))
        .groupBy("origin", "dest")
        .agg(F.count("*").alias("late_flights"))
    )
    return route_counts.withColumn(
        "late_total", route_counts.agg(F.sum("late_flights")).scalar()
    ).filter(F.col("late_flights") * 1_000 >= F.col("late_total") * min_per_thousand)


def estimate_late_rates(
    flights: DataFrame, sample_rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each carrier's late arrival rate from a random sample, with a 95% margin of error."""
    # Duplicate rows are sampled by their position in the file, so the other columns can be pruned.
    eligible = filter_completed_flights(flights, "unique_carrier", "arr_delay").select(
        "fl_date", "unique_carrier", "arr_delay"
    )
    late_share = F.col("late_share")
    return (
        sample_rows(eligible, sample_rate, seed)
        .groupBy("unique_carrier")
        .agg(
            F.count("*").alias("sampled"),
            fraction_where(is_late("arr_delay")).alias("late_share"),
        )
        .withColumn(
            "margin", 1.96 * F.sqrt(late_share * (1 - late_share) / F.col("sampled"))
        )
    )
