"""Reload a range of flight dates without rewriting other partitions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import Tables
from blocktime.errors import JobSetupError
from blocktime.operators.correction import (
    assess_flights,
    corrected_flights,
    rejected_flights,
)
from blocktime.operators.events import flight_events
from blocktime.operators.zones import ZoneLookup
from blocktime.runtime import run_concurrently, job_settings, session_settings
from blocktime.sources.tables import (
    clustered_for,
    read_table,
    replace_where,
    require_partitioned,
)

# Concurrent writers let a task keep one file open per date instead of first sorting all its rows in memory.
# Given the jobs' file open cost setting, a task reads at most 32 files, each containing a single date.
_UNSORTED_WRITE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. None means unbounded on that side."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise JobSetupError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    def holds(self, day: Column) -> Column:
        return day.between(
            F.lit(self.first) if self.first else day,
            F.lit(self.last) if self.last else day,
        )


def reload_dates(
    spark: SparkSession,
    tables: Tables,
    zones: ZoneLookup,
    date_range: DateRange,
    load_no: int,
) -> None:
    """Correct the flights in a date range and overwrite that range in the corrected and event tables.

    New rows are tagged with ``load_no``, and rejected flights are quarantined in that load's partition. A
    flight and its events are partitioned by ``fl_date`` even if their timestamps fall on another day. Dates in
    the range that no longer have flights are cleared. Rerunning a load is idempotent.
    """
    require_partitioned(spark, tables.corrected, tables.events, by="fl_date")
    require_partitioned(spark, tables.rejected_flights, by="load_no")

    def add_load_no(df: DataFrame) -> DataFrame:
        return df.withColumn("load_no", F.lit(load_no))

    with job_settings(spark):
        in_range = date_range.holds(F.col("fl_date"))
        assessed = assess_flights(spark.table(tables.flights), zones).filter(in_range)
        corrected = clustered_for(corrected_flights(assessed), tables.corrected)
        rejected = rejected_flights(assessed).hint("rebalance")
        run_concurrently(
            spark,
            lambda: replace_where(add_load_no(corrected), tables.corrected, in_range),
            lambda: replace_where(
                add_load_no(rejected),
                tables.rejected_flights,
                F.col("load_no") == load_no,
            ),
        )
        # Stored flights are already partitioned by date, so their events (10x the size) need no shuffle or sort.
        stored_flights = read_table(spark, tables.corrected).filter(in_range)
        with session_settings(spark, _UNSORTED_WRITE_CONF):
            replace_where(
                add_load_no(flight_events(stored_flights)), tables.events, in_range
            )
