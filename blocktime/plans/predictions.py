"""Plans that fit models on a dataset. Predictive models train on dates before May 2015 and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.models import arrivals, attribution, clusters, departures
from blocktime.models.linear import LinearModel
from blocktime.plans.dataset import Dataset, Workspace
from blocktime.schemas import FLIGHT_KEY

FIRST_SCORED_DATE = date(2015, 5, 1)


def _training_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("fl_date") < FIRST_SCORED_DATE)


def _scoring_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("fl_date") >= FIRST_SCORED_DATE)


def ontime_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an on-time arrival classifier on take-off features, then score the holdout flights."""
    workspace = Workspace(spark, data_dir)
    takeoffs = arrivals.label_takeoffs(workspace.data.read("flights"))
    model_path = workspace.path("model")
    arrivals.fit_on_time(_training_rows(takeoffs)).save(spark, model_path)
    scored = arrivals.with_on_time_probability(
        _scoring_rows(takeoffs), LinearModel.load(spark, model_path)
    )
    return scored.select(
        *FLIGHT_KEY, *arrivals.TAKEOFF_FEATURES, "on_time", "probability"
    )


def departure_delay_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout flight's risk of a late departure using only schedule features."""
    labelled_departures = departures.label_departures(
        Dataset(spark, data_dir).read("flights")
    )
    return departures.DelayRiskModel.fit(_training_rows(labelled_departures)).score(
        _scoring_rows(labelled_departures)
    )


def airport_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's mean departure delay one day ahead."""
    return _scoring_rows(
        departures.forecast_daily_delays(Dataset(spark, data_dir).read("flights"))
    )


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay, taxi time and distance for each carrier."""
    return arrivals.fit_carrier_regressions(Dataset(spark, data_dir).read("flights"))


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate carrier, origin and destination effects on arrival delay, so carriers can be compared fairly."""
    return attribution.estimate_delay_effects(Dataset(spark, data_dir).read("flights"))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their time-of-day delay profile."""
    return clusters.cluster_airports(Dataset(spark, data_dir).read("flights"))
