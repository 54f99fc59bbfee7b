"""Departure delay prediction: per-flight risk from the schedule, and day-ahead forecasts per airport."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktime.analytics.reports import filter_completed_flights
from blocktime.functions.clock import day_part, is_hhmm
from blocktime.functions.predicates import is_late
from blocktime.operators.frames import explode_records
from blocktime.operators.running import running_sum, with_preceding_aggregates
from blocktime.runtime import checkpoint_reliably, measure_size
from blocktime.schemas import FLIGHT_KEY

# Smoothing pseudo-counts: with this many flights, a group's own history has the same weight as the prior.
_RISK_PRIOR_FLIGHTS = 100
_LEVEL_PRIOR_FLIGHTS = 300
_DAY_PRIOR_FLIGHTS = 30

# Fraction of a day's deviation from the baseline delay that is expected to carry over to the next day.
_PERSISTENCE = 0.3


def label_departures(flights: DataFrame) -> DataFrame:
    """Return the key columns of completed flights with a ``late`` departure label."""
    valid_flights = filter_completed_flights(flights, *FLIGHT_KEY, "dep_delay").filter(
        is_hhmm("crs_dep_time")
    )
    return valid_flights.select(*FLIGHT_KEY, is_late("dep_delay").alias("late"))


def _risk_factors() -> dict[str, Column]:
    return {
        "hour": F.substring("crs_dep_time", 1, 2),
        "carrier": F.col("unique_carrier"),
        "origin": F.concat_ws(" at ", day_part("crs_dep_time"), "origin"),
    }


@dataclass(frozen=True)
class DelayRiskModel:
    """Naive Bayes model that multiplies the base odds of a late departure by hour, carrier and origin odds ratios.

    Origins have one ratio per day part, since airports are congested at different times. Ratios are shrunk
    towards 1 for levels with few flights, and equal 1 for unseen levels.
    """

    base_odds: float
    tallies: DataFrame

    @classmethod
    def fit(cls, departures: DataFrame) -> "DelayRiskModel":
        levels = (
            {"factor": F.lit(name), "level": value}
            for name, value in _risk_factors().items()
        )
        counts = checkpoint_reliably(
            departures.select("late", explode_records(*levels))
            .groupBy("factor", "level")
            .agg(
                F.count_if("late").alias("left_late"),
                F.count_if(~F.col("late")).alias("left_in_time"),
            )
        )
        late_count, on_time_count = (
            counts.agg(F.sum("left_late"), F.sum("left_in_time")).fillna(0).first()
        )
        return cls(
            (late_count + 1) / (on_time_count + 1), measure_size(counts).for_join()
        )

    def score(self, schedule: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of a late departure."""
        prior_late = _RISK_PRIOR_FLIGHTS * self.base_odds / (1 + self.base_odds)
        level_odds = (F.zeroifnull("left_late") + prior_late) / (
            F.zeroifnull("left_in_time") + (_RISK_PRIOR_FLIGHTS - prior_late)
        )
        scored = schedule.withColumn("odds", F.lit(self.base_odds))
        for name, value in _risk_factors().items():
            join_condition = (F.col("factor") == name) & (F.col("level") == value)
            odds = F.col("odds") * level_odds / self.base_odds
            scored = scored.join(self.tallies, join_condition, "left").select(
                *schedule.columns, odds.alias("odds")
            )
        return scored.withColumn("risk", F.col("odds") / (1 + F.col("odds"))).drop(
            "odds"
        )


def forecast_daily_delays(flights: DataFrame) -> DataFrame:
    """Return the ``actual`` mean departure delay per origin and date, with a ``forecast`` from earlier dates only.

    The baseline is the origin's historical mean, shrunk towards the network mean when it has few flights. The
    forecast adds a decaying fraction of the last observed day's residual, since bad weather tends to persist.
    """
    daily_totals = checkpoint_reliably(
        filter_completed_flights(flights, "fl_date", "origin", "dep_delay")
        .groupBy(
            "origin", "fl_date", F.unix_date("fl_date").cast("bigint").alias("day")
        )
        .agg(
            F.count("*").alias("flights"),
            F.sum(F.col("dep_delay").cast("double")).alias("minutes"),
        )
    )
    network_days = daily_totals.groupBy("day").agg(
        F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes")
    )
    running_totals = {
        "past_flights": running_sum("flights"),
        "past_minutes": running_sum("minutes"),
    }
    network_means = with_preceding_aggregates(
        network_days, [], "day", 1_024, running_totals
    ).select(
        "day",
        F.zeroifnull(F.try_divide("past_minutes", "past_flights")).alias(
            "network_mean"
        ),
    )

    origin_window = Window.partitionBy("origin").orderBy("day")
    history_window = origin_window.rowsBetween(Window.unboundedPreceding, -1)
    baseline = (
        F.zeroifnull(F.sum("minutes").over(history_window))
        + _LEVEL_PRIOR_FLIGHTS * F.col("network_mean")
    ) / (F.zeroifnull(F.sum("flights").over(history_window)) + _LEVEL_PRIOR_FLIGHTS)
    prev_day, prev_flights, prev_minutes = (
        F.lag(name).over(origin_window) for name in ("day", "flights", "minutes")
    )
    residual = (prev_minutes - prev_flights * baseline) / (
        prev_flights + _DAY_PRIOR_FLIGHTS
    )
    decayed_residual = F.zeroifnull(
        residual * F.pow(F.lit(_PERSISTENCE), F.col("day") - prev_day)
    )
    return daily_totals.join(network_means, "day").select(
        "origin",
        "fl_date",
        "flights",
        (F.col("minutes") / F.col("flights")).alias("actual"),
        (baseline + decayed_residual).alias("forecast"),
    )
