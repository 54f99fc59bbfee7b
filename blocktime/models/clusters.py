"""Cluster airports by their time-of-day delay patterns."""

from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.analytics.reports import filter_completed_flights
from blocktime.functions.clock import DAY_PARTS, day_part, is_hhmm
from blocktime.functions.predicates import is_late, fraction_where
from blocktime.runtime import checkpoint_reliably

LATE_RATE_COLUMNS = [f"{part}_late" for part in DAY_PARTS]
MIN_FLIGHTS_PER_PART = 5

_MAX_ITERATIONS = 10_000


def compute_delay_patterns(flights: DataFrame) -> DataFrame:
    """Compute the late-departure rate per day part for origins with enough flights in every part."""
    late_flags = [
        F.when(day_part("crs_dep_time") == part, is_late("dep_delay"))
        for part in DAY_PARTS
    ]
    return (
        filter_completed_flights(flights, "origin", "dep_delay")
        .filter(is_hhmm("crs_dep_time"))
        .groupBy("origin")
        .agg(
            F.least(*map(F.count, late_flags)).alias("fewest"),
            *(
                fraction_where(flag).alias(name)
                for name, flag in zip(LATE_RATE_COLUMNS, late_flags)
            ),
        )
        .filter(F.col("fewest") >= MIN_FLIGHTS_PER_PART)
        .drop("fewest")
    )


def _fit_kmeans(features_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with the next seed if any cluster is empty."""
    for attempt_seed in count(seed):
        model = KMeans(
            k=num_clusters, seed=attempt_seed, tol=1e-9, maxIter=_MAX_ITERATIONS
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model


def cluster_airports(
    flights: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return the output of :func:`compute_delay_patterns` with a zero-based ``cluster_id``."""
    patterns = checkpoint_reliably(compute_delay_patterns(flights))
    point = F.array(LATE_RATE_COLUMNS)
    distinct_points = [
        row.point
        for row in patterns.select(point.alias("point"))
        .distinct()
        .take(num_clusters + 1)
    ]
    if len(distinct_points) <= num_clusters:
        centroids = F.lit(sorted(distinct_points)).cast("array<array<double>>")
        return patterns.withColumn(
            "cluster_id", (F.array_position(centroids, point) - 1).cast("int")
        )
    features_df = VectorAssembler(
        inputCols=LATE_RATE_COLUMNS, outputCol="features"
    ).transform(patterns)
    predictions = _fit_kmeans(features_df, num_clusters, seed).transform(features_df)
    return predictions.select(
        *patterns.columns, F.col("prediction").alias("cluster_id", metadata={})
    )
