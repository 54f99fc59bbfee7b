"""Delay caused by cancellations, based on each cancelled flight's earliest direct or one-stop replacement.

Flights are never self-joined or replicated per onward destination. Each search is a range-minimum query for
the earliest arrival among the departures in an interval, and all its intervals are answered from running minima
in one pass over the legs. Only cancelled flights fan out, to the connecting airports that could save time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktime.functions.instants import DAY, MINUTE, floor_div
from blocktime.functions.predicates import all_not_null, is_completed
from blocktime.operators.frames import explode_records
from blocktime.runtime import staged, required_task_count

# In seconds: the maximum wait for a leg, and the minimum connection time between legs.
LONGEST_WAIT, TIME_TO_CHANGE = DAY, 45 * MINUTE

# Length of the interval in which a second leg may depart.
_ONWARD_SPAN = LONGEST_WAIT - TIME_TO_CHANGE

_ROUTE = ["unique_carrier", "origin", "dest"]
_WISH = [*_ROUTE, "moment"]


def _with_time_block(rows: DataFrame, width: int) -> DataFrame:
    return rows.withColumn("block", floor_div(F.col("departure"), width))


def _split_intervals(rows: DataFrame, start: Column, width: int) -> DataFrame:
    """Split each departure interval into two segments, using time blocks as wide as the interval.

    The segment flagged ``opens`` runs from its ``departure`` to the end of its block. The other runs from the
    start of the next block to its ``departure``.
    """
    endpoints = explode_records(
        {"opens": F.lit(True), "departure": start},
        {"opens": F.lit(False), "departure": start + width},
    )
    return _with_time_block(rows.select("*", endpoints), width)


def _with_arrival_bounds(
    segments: DataFrame, legs: DataFrame, num_partitions: int
) -> DataFrame:
    """Add the ``earliest`` and ``latest`` arrival of the legs departing in each segment, or null if there are none.

    Legs are matched to segments on every leg column except ``departure`` and ``arrival``.
    """
    keys = legs.drop("departure", "arrival").columns
    suffix_window, prefix_window = (
        Window.partitionBy(keys).orderBy(order("departure"))
        for order in (F.desc, F.asc)
    )

    def running_agg(agg_fn: Callable[[str], Column]) -> Column:
        return F.when(F.col("opens"), agg_fn("arrival").over(suffix_window)).otherwise(
            agg_fn("arrival").over(prefix_window)
        )

    return (
        segments.unionByName(legs, allowMissingColumns=True)
        .repartition(num_partitions, *keys)
        .select(
            *segments.columns,
            running_agg(F.min).alias("earliest"),
            running_agg(F.max).alias("latest"),
        )
        .filter(all_not_null("opens"))
    )


def _is_before_direct_arrival(time: Column) -> Column:
    return F.col("direct").isNull() | (time < F.col("direct"))


def _find_first_leg_arrivals(
    requests: DataFrame, legs: DataFrame, num_partitions: int
) -> DataFrame:
    """Find each request's candidate arrival times (``landed``) at connecting airports (``via``) with an onward route.

    A later arrival may connect to a leg that exceeds the maximum wait from the earliest one. Within one
    ``_ONWARD_SPAN``, however, the first and last arrivals together cover every reachable leg, so they suffice.
    """
    departure = F.col("departure")
    arrival = F.col("arrival")
    block_keys = ["unique_carrier", "origin", "via", "block"]
    first_legs = legs.withColumnRenamed("dest", "via").withColumn(
        "landing_block", floor_div(arrival, _ONWARD_SPAN)
    )
    block_stats = staged(
        first_legs.groupBy(*block_keys, "landing_block").agg(
            F.min(arrival).alias("soonest"),
            F.min(arrival - departure).alias("quickest"),
        )
    )
    routes = block_stats.groupBy("unique_carrier", "origin", "via").agg(
        F.min("quickest").alias("to_via")
    )
    one_stop_routes = routes.join(
        routes.toDF("unique_carrier", "via", "dest", "from_via"),
        ["unique_carrier", "via"],
    )
    start = F.greatest("moment", F.col("block") * LONGEST_WAIT)
    min_remaining_time = TIME_TO_CHANGE + F.col("from_via")
    segments = (
        _split_intervals(requests, F.col("moment"), LONGEST_WAIT)
        .join(one_stop_routes, _ROUTE)
        .filter(_is_before_direct_arrival(start + F.col("to_via") + min_remaining_time))
        .join(block_stats, block_keys)
        .filter(_is_before_direct_arrival(F.col("soonest") + min_remaining_time))
    )
    return (
        _with_arrival_bounds(segments, first_legs, num_partitions)
        .withColumn(
            "landed", F.explode(F.array_distinct(F.array("earliest", "latest")))
        )
        .filter(
            all_not_null("landed")
            & _is_before_direct_arrival(F.col("landed") + min_remaining_time)
        )
        .select(*_WISH, "via", "landed")
    )


def _find_best_itineraries(
    cancelled: DataFrame, legs: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the best ``outcome``, if any, per distinct route and ``moment``: earliest arrival, then fewest legs."""
    segments = _split_intervals(
        cancelled.select(_WISH).distinct(), F.col("moment"), LONGEST_WAIT
    )
    requests = staged(
        _with_arrival_bounds(segments, legs, num_partitions)
        .groupBy(_WISH)
        .agg(F.min("earliest").alias("direct"))
    )
    onward_segments = _split_intervals(
        _find_first_leg_arrivals(requests, legs, num_partitions),
        F.col("landed") + TIME_TO_CHANGE,
        _ONWARD_SPAN,
    )
    second_legs = _with_time_block(
        legs.withColumnRenamed("origin", "via"), _ONWARD_SPAN
    )
    return (
        requests.select(*_WISH, "direct", F.lit(1))
        .union(
            _with_arrival_bounds(onward_segments, second_legs, num_partitions).select(
                *_WISH, "earliest", F.lit(2)
            )
        )
        .toDF(*_WISH, "arrival", "legs")
        .filter(all_not_null("arrival"))
        .groupBy(_WISH)
        .agg(F.min(F.struct("arrival", "legs")).alias("outcome"))
    )


def find_earliest_rebookings(flights: DataFrame) -> DataFrame:
    """Return each cancelled flight with its earliest same-carrier rebooked arrival and the number of ``legs``.

    ``flights`` has the columns of ``daylight_aware_times`` plus the ``cancelled`` and ``diverted`` flags. The first
    leg departs within a day of the cancelled flight's scheduled departure, and any second leg departs between
    45 minutes and a day after the first arrives.
    """
    flights = staged(flights)
    num_partitions = required_task_count(flights)
    cancelled = flights.filter("cancelled").withColumn(
        "moment", F.unix_seconds("scheduled_dep")
    )
    completed = flights.filter(
        is_completed() & (F.col("actual_dep") < F.col("actual_arr"))
    )
    time_columns = F.unix_seconds("actual_dep").alias("departure"), F.unix_seconds(
        "actual_arr"
    ).alias("arrival")
    legs = (
        _with_time_block(completed.select(*_ROUTE, *time_columns), LONGEST_WAIT)
        .repartition(num_partitions, *_ROUTE, "block")
        .distinct()
    )
    # This sort order improves compression, both in storage and in each pass's shuffle.
    legs = staged(legs.sortWithinPartitions(*_ROUTE, "departure"))
    best_itineraries = _find_best_itineraries(cancelled, legs, num_partitions)
    arrival = F.col("outcome.arrival")
    return cancelled.join(best_itineraries, _WISH, "left").select(
        *("fl_date", *_ROUTE, "scheduled_dep", "scheduled_arr"),
        F.timestamp_seconds(arrival).alias("rebooked_arr"),
        "outcome.legs",
        floor_div(arrival - F.unix_seconds("scheduled_arr"), MINUTE).alias(
            "delay_minutes"
        ),
    )
