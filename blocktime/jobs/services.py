"""Maintain one compact sketch per origin and day for estimating distinct services over any period."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.analytics.estimates import (
    build_daily_service_sketches,
    estimate_distinct_services,
)
from blocktime.sources.tables import (
    clustered_for,
    read_table,
    replace_partitions,
    require_partitioned,
)


def store_service_summaries(flights: DataFrame, table: str) -> None:
    """Overwrite the sketches for only the months in ``flights``. The input must contain complete months."""
    require_partitioned(flights.sparkSession, table, by="month_start")
    replace_partitions(
        clustered_for(build_daily_service_sketches(flights), table), table
    )


def count_services(spark: SparkSession, table: str) -> DataFrame:
    """Estimate distinct services per origin and period from the stored sketches, without scanning flights."""
    return estimate_distinct_services(read_table(spark, table))
