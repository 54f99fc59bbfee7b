"""Flight and event predicates, shared so that all jobs use the same definitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum delay, in minutes, for a flight to count as late.
LATE_MINUTES = 15


def is_completed() -> Column:
    """Return true if a flight was neither cancelled nor diverted. As a filter, this drops rows with a null flag."""
    return ~F.col("cancelled") & ~F.col("diverted")


def is_late(delay_col: str) -> Column:
    return F.col(delay_col) >= LATE_MINUTES


def all_not_null(*column_names: str) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names))


def is_finite(number: Column | str) -> Column:
    """Return true if the number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows that satisfy ``condition``, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))
