"""Delay reports over raw flights.

Each report first reduces the flights with aggregates that can be combined map-side. Ranks, medians and moving
averages are then computed over the aggregated rows, whose count depends on the network and the date range,
not on how many flights a busy airport has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktime.functions.clock import hhmm_to_instant, is_hhmm
from blocktime.functions.instants import floor_div, utc_date, utc_hour
from blocktime.functions.predicates import (
    LATE_MINUTES,
    all_not_null,
    is_completed,
    is_late,
    fraction_where,
)
from blocktime.operators.frames import explode_records
from blocktime.operators.running import (
    exact_percentile,
    running_sum,
    with_cumulative_counts,
    with_preceding_aggregates,
)


def filter_completed_flights(flights: DataFrame, *required_columns: str) -> DataFrame:
    """Return completed flights with no nulls in ``required_columns``."""
    return flights.filter(is_completed() & all_not_null(*required_columns))


def airport_daily_delays(flights: DataFrame) -> DataFrame:
    """Return departures, arrivals and mean delays per airport and date, with a 7-day rolling mean departure delay."""
    endpoints = explode_records(
        *(
            {"airport": F.col(side), "leaving": F.lit(side == "origin")}
            for side in ("origin", "dest")
        )
    )
    is_departure = F.col("leaving")
    dep_delay = F.when(is_departure, F.col("dep_delay").cast("double"))
    week_window = (
        Window.partitionBy("airport")
        .orderBy(F.unix_date("fl_date"))
        .rangeBetween(-6, 0)
    )
    return (
        filter_completed_flights(flights, "fl_date")
        .select("fl_date", "dep_delay", "arr_delay", endpoints)
        .filter(all_not_null("airport"))
        .groupBy("airport", "fl_date")
        .agg(
            F.count_if(is_departure).alias("departures"),
            F.count_if(~is_departure).alias("arrivals"),
            F.avg(dep_delay).alias("avg_dep_delay"),
            F.avg(F.when(~is_departure, F.col("arr_delay"))).alias("avg_arr_delay"),
            F.sum(dep_delay).alias("minutes"),
            F.count(dep_delay).alias("timed"),
        )
        .withColumn(
            "week_avg_dep_delay",
            F.try_divide(
                F.sum("minutes").over(week_window), F.sum("timed").over(week_window)
            ),
        )
        .drop("minutes", "timed")
    )


def carrier_monthly_ontime(flights: DataFrame) -> DataFrame:
    """Rank carriers by monthly on-time performance. Cancelled and diverted flights count as not on time."""
    on_time_count = F.count_if(is_completed() & ~is_late("arr_delay"))
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("on_time_share"))
    return (
        flights.filter(all_not_null("fl_date", "unique_carrier"))
        .groupBy(F.trunc("fl_date", "month").alias("month_start"), "unique_carrier")
        .agg(
            F.count("*").alias("flights"),
            F.count_if("cancelled").alias("cancelled_flights"),
            F.count_if("diverted").alias("diverted_flights"),
            on_time_count.alias("on_time"),
            (on_time_count / F.count("*")).alias("on_time_share"),
            F.avg(F.when(is_completed(), F.col("arr_delay"))).alias("avg_arr_delay"),
        )
        .withColumn("month_rank", F.rank().over(rank_window))
    )


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """Compute exact arrival delay statistics per route from a histogram of delay minutes."""
    route_keys = ["origin", "dest"]
    arrivals = filter_completed_flights(flights, *route_keys, "arr_delay")
    recovered_minutes = F.col("dep_delay").cast("double") - F.col("arr_delay")
    histogram = arrivals.groupBy(*route_keys, "arr_delay").agg(
        F.count("*").alias("n"),
        F.sum(recovered_minutes).alias("made_up"),
        F.count(recovered_minutes).alias("timed"),
    )
    mean = F.sum(F.col("arr_delay").cast("double") * F.col("n")).over(
        Window.partitionBy(route_keys)
    ) / F.col("group_size")
    sum_squared_deviations = F.sum(
        F.col("n") * F.pow(F.col("arr_delay") - F.col("mean"), 2)
    )
    delay_stats = (
        with_cumulative_counts(histogram, route_keys, "arr_delay", "n")
        .withColumn("mean", mean)
        .groupBy(route_keys)
        .agg(
            F.sum("n").alias("flights"),
            F.max("mean").alias("avg_arr_delay"),
            F.sqrt(F.try_divide(sum_squared_deviations, F.sum("n") - 1)).alias(
                "sd_arr_delay"
            ),
            exact_percentile("arr_delay", 50).alias("median_arr_delay"),
            exact_percentile("arr_delay", 90).alias("p90_arr_delay"),
            F.try_divide(F.sum("made_up"), F.sum("timed")).alias("avg_made_up"),
        )
    )
    carrier_counts = arrivals.groupBy(route_keys).agg(
        F.count_distinct("unique_carrier").alias("carriers")
    )
    return delay_stats.join(carrier_counts, route_keys).select(
        *delay_stats.columns[:3], "carriers", *delay_stats.columns[3:]
    )


def state_delay_rollup(flights: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up flights, cancellations and departure delay per airport, per state and overall.

    ``states`` has one ``state_code`` per ``airport_seq_id``. It is joined after the flights are aggregated.
    """
    delay = F.when(is_completed(), F.col("dep_delay").cast("double"))
    airport_totals = (
        flights.filter(all_not_null("origin"))
        .groupBy(F.col("origin_airport_seq_id").alias("airport_seq_id"), "origin")
        .agg(
            F.count("*").alias("flights"),
            F.count_if("cancelled").alias("cancelled_flights"),
            F.sum(delay).alias("minutes"),
            F.count(delay).alias("timed"),
        )
    )
    metrics = (
        F.zeroifnull(F.sum("flights")).alias("flights"),
        F.zeroifnull(F.sum("cancelled_flights")).alias("cancelled_flights"),
        F.try_divide(F.sum("minutes"), F.sum("timed")).alias("avg_dep_delay"),
    )
    subtotals = (
        airport_totals.join(states, "airport_seq_id", "left")
        .fillna("unknown", "state_code")
        .groupingSets(
            [("state_code", "origin"), ("state_code",)], "state_code", "origin"
        )
        .agg(*metrics)
    )
    grain = (
        F.when(all_not_null("origin"), "airport")
        .when(all_not_null("state_code"), "state")
        .otherwise("total")
    )
    # Unlike a rollup's grand total, a global aggregate returns a row even when the input is empty.
    return subtotals.unionByName(
        airport_totals.agg(*metrics), allowMissingColumns=True
    ).select(grain.alias("grain"), "*")


def worst_airports_daily(flights: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` airports by departure delay minutes per date, with their share of the daily total."""
    day_window = Window.partitionBy("fl_date")
    return (
        filter_completed_flights(flights, "fl_date", "origin")
        .filter(F.col("dep_delay") > 0)
        .groupBy("fl_date", "origin")
        .agg(
            F.count("*").alias("delayed_flights"),
            F.sum("dep_delay").alias("delay_minutes"),
        )
        .select(
            "fl_date",
            F.row_number()
            .over(day_window.orderBy(F.desc("delay_minutes"), "origin"))
            .alias("place"),
            "origin",
            "delayed_flights",
            "delay_minutes",
            (F.col("delay_minutes") / F.sum("delay_minutes").over(day_window)).alias(
                "share_of_day"
            ),
        )
        .filter(F.col("place") <= places)
    )


def departure_hour_profile(flights: DataFrame) -> DataFrame:
    """Return each origin's mean departure delay by local weekday and hour. 2400 counts as hour 0 of the next day."""
    return (
        filter_completed_flights(flights, "fl_date", "origin", "dep_delay")
        .filter(is_hhmm("crs_dep_time"))
        .withColumn("local_time", hhmm_to_instant("fl_date", "crs_dep_time"))
        .groupBy(
            "origin",
            (F.weekday(utc_date("local_time")) + 1).alias("iso_weekday"),
            utc_hour("local_time").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("flights"),
            F.avg("dep_delay").alias("avg_dep_delay"),
            fraction_where(is_late("dep_delay")).alias("late_share"),
        )
    )


def ontime_by_departure_delay(flights: DataFrame) -> DataFrame:
    """Return the on-time arrival rate for each departure delay.

    Also count the false positives and false negatives of a late-arrival warning triggered above that delay.
    """
    is_late_arrival = is_late("arr_delay")
    counts_by_delay = (
        filter_completed_flights(flights, "dep_delay", "arr_delay")
        .groupBy("dep_delay")
        .agg(
            F.count_if(~is_late_arrival).alias("on_time"),
            F.count_if(is_late_arrival).alias("late"),
        )
    )
    running_totals = {
        "on_time_below": running_sum("on_time"),
        "late_below": running_sum("late"),
    }
    total_on_time = counts_by_delay.agg(
        F.struct(F.sum("on_time").alias("n"), F.sum("late"))
    ).scalar()["n"]
    flights_at_delay = F.col("on_time") + F.col("late")
    return with_preceding_aggregates(
        counts_by_delay, [], "dep_delay", 4_096, running_totals
    ).select(
        "dep_delay",
        flights_at_delay.alias("flights"),
        (F.col("on_time") / flights_at_delay).alias("on_time_share"),
        (total_on_time - F.col("on_time_below") - F.col("on_time")).alias(
            "false_warnings"
        ),
        (F.col("late_below") + F.col("late")).alias("missed_warnings"),
    )


def disrupted_airport_days(flights: DataFrame) -> DataFrame:
    """Find days when an origin's mean delay was a high outlier, based on its median absolute deviation (MAD)."""

    def median_by_origin(sql_expr: str) -> Column:
        return F.expr(
            f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {sql_expr}) OVER (PARTITION BY origin)"
        )

    excess_delay = F.col("day_delay") - F.col("usual_delay")
    return (
        filter_completed_flights(flights, "fl_date", "origin", "dep_delay")
        .groupBy("origin", "fl_date")
        .agg(
            F.count("*").alias("flights"),
            floor_div(F.sum("dep_delay"), F.count("*")).alias("day_delay"),
        )
        .withColumn("usual_delay", median_by_origin("day_delay").cast("bigint"))
        .withColumn(
            "spread", median_by_origin("abs(day_delay - usual_delay)").cast("bigint")
        )
        .filter((excess_delay >= LATE_MINUTES) & (excess_delay > 3 * F.col("spread")))
    )
