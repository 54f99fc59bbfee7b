"""Running aggregates and exact quantiles that avoid sorting an entire skewed group in one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class RunningAggregate(NamedTuple):
    """An associative aggregate of a column, with a null-safe function to combine two partial results."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: str) -> RunningAggregate:
    return RunningAggregate(
        column, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(column: str) -> RunningAggregate:
    return RunningAggregate(column, F.max, F.greatest)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_width: int,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add aggregates over the rows that have the same ``keys`` and a strictly smaller ``order_col``.

    ``order_col`` must be a bigint, and neither it nor the keys may be null. Each group is split into blocks
    spanning ``block_width`` values of ``order_col``. Rows are sorted only within their block; the contribution
    of preceding blocks comes from a second running aggregate over one summary row per block.
    """
    df = df.withColumn(
        "block", F.col(order_col) - F.pmod(order_col, F.lit(block_width))
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        df.groupBy(*keys, "block")
        .agg(
            *(
                spec.aggregate(spec.column).alias(name)
                for name, spec in aggregates.items()
            )
        )
        .withColumns(
            {
                name: spec.aggregate(name).over(preceding_blocks_window)
                for name, spec in aggregates.items()
            }
        )
    )
    preceding_rows_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        name: spec.combine(
            F.col(name), spec.aggregate(spec.column).over(preceding_rows_window)
        )
        for name, spec in aggregates.items()
    }
    return df.join(block_prefixes, [*keys, "block"]).withColumns(totals).drop("block")


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative counts and group sizes that :func:`exact_percentile` needs.

    ``histogram`` must have one row per group and distinct value of ``value_col``.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "at_or_below": F.sum(count_col).over(cumulative_window),
            "group_size": F.sum(count_col).over(group_window),
        }
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` percent of the group at or below it (nearest rank)."""
    return F.min(
        F.when(
            F.col("at_or_below") * 100 >= F.col("group_size") * percent,
            F.col(value_col),
        )
    )
