"""Count scheduled and missed connections without materializing flight pairs.

Connections at a hub grow quadratically with its flights, so a self-join is infeasible. Instead, scheduled
time is bucketed into dyadic cells of 1, 2, 4, ... minutes. A departure falls in one cell of each size, and
an arrival's layover window is covered exactly by at most two cells of each size. Each connection therefore
appears in exactly one cell, where *all* arrivals connect to *all* departures: the connection count is a
product, and the missed count is a running sum ordered by actual time. The cost is linear in the number of
flights, and partitioning by cell avoids skew at hubs.

In the first and last minute of an arrival's window, a layover may be seconds too short or too long. Those
pairs are counted the same way, using sub-minute cells, and subtracted from the totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktime.functions.instants import MICROS_PER_SECOND, MINUTE, floor_div
from blocktime.operators.delays import gate_events
from blocktime.operators.frames import explode_records
from blocktime.schemas import DEPARTED

# In minutes: the scheduled layover bounds for a connection, and the time a passenger needs to transfer.
SHORTEST_LAYOVER = 45
LONGEST_LAYOVER = 180
TIME_TO_CHANGE = 30

_MICROS_PER_MINUTE = MINUTE * MICROS_PER_SECOND
_NETWORK_KEYS = ("airport", "unique_carrier")

# "edge" is 0 for whole-minute cells; otherwise it is the layover bound at which pairs are subtracted.
_CELL_KEYS = (*_NETWORK_KEYS, "edge", "level", "cell")
_FRACTION_BITS = _MICROS_PER_MINUTE.bit_length()


def _cell_index(slot: Column) -> Column:
    return F.call_function("shiftright", slot, F.col("level"))


def _covering_cells(start_slot: Column, end_slot: Column) -> Column:
    """Return the cells at this ``level`` that fit in ``[start_slot, end_slot)`` but whose parent does not, or nulls."""
    start = -_cell_index(-start_slot)
    end = _cell_index(end_slot)
    return F.when(
        start < end,
        F.array(F.when(start % 2 != 0, start), F.when(end % 2 != 0, end - 1)),
    )


def _explode_minute_cells(flights: DataFrame) -> DataFrame:
    minute = F.col("minute")
    levels = range((LONGEST_LAYOVER - SHORTEST_LAYOVER + 1).bit_length())
    layover_cells = _covering_cells(
        minute + SHORTEST_LAYOVER, minute + LONGEST_LAYOVER + 1
    )
    return (
        flights.withColumns({"edge": F.lit(0), "level": F.explode(F.lit(list(levels)))})
        .withColumn(
            "cell",
            F.explode(
                F.when(F.col("departs"), F.array(_cell_index(minute))).otherwise(
                    layover_cells
                )
            ),
        )
        .filter(F.col("cell").isNotNull())
    )


def _explode_edge_cells(flights: DataFrame) -> DataFrame:
    """Explode flights into sub-minute cells that match pairs just outside the layover bounds.

    A pair is out of bounds when the flight flagged ``later`` has the larger sub-minute fraction. Two fractions
    share a cell at their highest differing bit. Only minutes with a flight scheduled off the whole minute are
    included, so such a flight adds no cost to other minutes.
    """
    is_departure = F.col("departs")
    fraction = F.col("fraction")
    join_keys = [*_NETWORK_KEYS, "edge", "edge_minute"]
    edge_records = (
        {
            "edge": F.lit(layover),
            "edge_minute": F.col("minute") + F.when(is_departure, 0).otherwise(layover),
            "later": is_later,
        }
        for layover, is_later in (
            (SHORTEST_LAYOVER, ~is_departure),
            (LONGEST_LAYOVER, is_departure),
        )
    )
    edge_flights = flights.select("*", explode_records(*edge_records))
    return (
        edge_flights.join(
            edge_flights.filter(F.col("later") & (fraction > 0)).select(join_keys),
            join_keys,
            "left_semi",
        )
        .withColumn("level", F.explode(F.lit(list(range(_FRACTION_BITS)))))
        .filter(F.bit_get(fraction, "level").cast("boolean") == F.col("later"))
        .withColumn(
            "cell",
            F.shiftright(
                _cell_index(F.shiftleft("edge_minute", _FRACTION_BITS) + fraction), 1
            ),
        )
        .drop("edge_minute", "later")
    )


def missed_connections(events: DataFrame) -> DataFrame:
    """Count scheduled and missed same-carrier connections per airport and carrier."""
    is_departure = F.col("event_type") == DEPARTED
    actual_micros = F.unix_micros("event_time")
    delay = F.when(is_departure, F.col("dep_delay")).otherwise(F.col("arr_delay"))
    # "moment" is the actual time for a departure, and the actual time plus the transfer time for an arrival.
    flights = (
        gate_events(events)
        .filter(delay.isNotNull())
        .groupBy(
            *_NETWORK_KEYS,
            is_departure.alias("departs"),
            (floor_div(actual_micros, _MICROS_PER_MINUTE) - delay).alias("minute"),
            F.pmod(actual_micros, F.lit(_MICROS_PER_MINUTE)).alias("fraction"),
            F.when(is_departure, actual_micros)
            .otherwise(actual_micros + TIME_TO_CHANGE * _MICROS_PER_MINUTE)
            .alias("moment"),
        )
        .agg(
            F.count_if(is_departure).alias("departures"),
            F.count_if(~is_departure).alias("arrivals"),
        )
    )
    preceding_window = (
        Window.partitionBy(*_CELL_KEYS)
        .orderBy("moment")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    sign = F.when(F.col("edge") == 0, 1).otherwise(-1)
    return (
        _explode_minute_cells(flights)
        .unionByName(_explode_edge_cells(flights))
        .withColumn(
            "already_gone", F.zeroifnull(F.sum("departures").over(preceding_window))
        )
        .groupBy(*_CELL_KEYS)
        .agg(
            (sign * F.sum("arrivals") * F.sum("departures")).alias("connections"),
            (sign * F.sum(F.col("arrivals") * F.col("already_gone"))).alias("missed"),
        )
        .groupBy(*_NETWORK_KEYS)
        .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
        .filter(F.col("connections") > 0)
        .withColumn("missed_share", F.col("missed") / F.col("connections"))
    )
