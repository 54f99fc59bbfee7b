"""Models that predict arrival outcomes from features available at takeoff."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.analytics.reports import filter_completed_flights
from blocktime.functions.geo import EARTH_RADIUS_MILES
from blocktime.functions.predicates import all_not_null, is_finite, is_late
from blocktime.models.linear import LinearModel, fit_least_squares
from blocktime.runtime import checkpoint_reliably

TAKEOFF_FEATURES = ("dep_delay", "taxi_out", "distance")
MIN_FLIGHTS_PER_CARRIER = 30


def label_takeoffs(flights: DataFrame) -> DataFrame:
    """Keep completed flights with all takeoff features and an arrival delay, and add the ``on_time`` label."""
    valid_flights = filter_completed_flights(
        flights, *TAKEOFF_FEATURES, "arr_delay"
    ).filter(is_finite("distance"))
    return valid_flights.withColumn("on_time", ~is_late("arr_delay"))


def fit_carrier_regressions(flights: DataFrame) -> DataFrame:
    """Regress arrival delay on the takeoff features for each carrier with enough flights and a unique solution."""
    takeoffs = label_takeoffs(flights).filter(all_not_null("unique_carrier"))
    fits = fit_least_squares(
        takeoffs, TAKEOFF_FEATURES, "arr_delay", by=["unique_carrier"]
    )
    return (
        fits.filter(F.col("unique") & (F.col("n") >= MIN_FLIGHTS_PER_CARRIER))
        .drop("unique")
        .withColumnsRenamed(
            {
                "n": "flights",
                "dep_delay": "per_dep_minute",
                "taxi_out": "per_taxi_minute",
                "distance": "per_mile",
            }
        )
    )


def fit_arrival_delay(flights: DataFrame) -> LinearModel:
    """Regress arrival delay on the two features in a takeoff message. Empty input gives a model that predicts 0."""
    features = ("dep_delay", "taxi_out")
    fit = fit_least_squares(
        filter_completed_flights(flights, *features, "arr_delay"), features, "arr_delay"
    ).first()
    return LinearModel(
        fit.intercept or 0.0, {name: fit[name] or 0.0 for name in features}
    )


def _with_distance_bucket(takeoffs: DataFrame) -> DataFrame:
    """Add a 100-mile distance bucket, clamped to half the Earth's circumference so outliers cannot skew the fit."""
    miles = F.greatest(
        F.least("distance", F.lit(math.pi * EARTH_RADIUS_MILES)), F.lit(0.0)
    )
    return takeoffs.withColumn("hundreds_of_miles", F.rint(miles / 100))


def fit_on_time(takeoffs: DataFrame) -> LinearModel:
    """Fit the log-odds of an on-time arrival by logistic regression on the output of :func:`label_takeoffs`.

    Flights with the same label and feature values are aggregated into one weighted row, so the cost of a
    solver iteration does not scale with the number of flights.
    """
    features = ["dep_delay", "taxi_out", "hundreds_of_miles"]
    label = F.col("on_time").cast("double").alias("label")
    weighted_df = checkpoint_reliably(
        _with_distance_bucket(takeoffs).groupBy(*features, label).count()
    )
    total, on_time = (
        weighted_df.agg(F.sum("count"), F.sum(F.col("count") * F.col("label")))
        .fillna(0)
        .first()
    )
    if on_time in (0, total):
        return LinearModel(math.log((on_time + 1) / (total - on_time + 1)), {})
    train_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        weighted_df
    )
    model = LogisticRegression(weightCol="count").fit(train_df)
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def with_on_time_probability(takeoffs: DataFrame, model: LinearModel) -> DataFrame:
    """Add the on-time ``probability`` predicted by a model from :func:`fit_on_time`."""
    probability = 1 / (1 + F.exp(-model.value()))
    return _with_distance_bucket(takeoffs).select(
        *takeoffs.columns, probability.alias("probability")
    )
