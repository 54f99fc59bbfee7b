"""Event archive retention: roll up old events into daily totals per airport, then delete them."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.instants import collect_epoch_days, is_in_epoch_days, utc_date
from blocktime.jobs.feed import parse_time
from blocktime.operators.delays import (
    event_airport,
    delay_statistics_columns,
    totals_of_events,
    merge_delay_totals,
)
from blocktime.runtime import checkpoint_reliably, job_settings
from blocktime.sources.journal import Journal
from blocktime.sources.layouts import ARCHIVE
from blocktime.sources.tables import (
    clustered_for,
    journal_folder,
    read_table,
    replace_partitions,
    replace_where,
    require_partitioned,
)


def _aggregate_daily_totals(events: DataFrame) -> DataFrame:
    return events.groupBy(event_airport().alias("airport"), "event_date").agg(
        *totals_of_events()
    )


def _in_scope(batch_ids: list[str], days: list[int]) -> Column:
    return F.col("batch_id").isin(batch_ids) & is_in_epoch_days("event_date", days)


def _apply_expiry(spark: SparkSession, archive: str, totals: str, entry: str) -> None:
    def read_staged(table: str, subdir: str) -> DataFrame:
        return clustered_for(
            spark.read.schema(spark.table(table).schema).parquet(f"{entry}/{subdir}"),
            table,
        )

    replace_partitions(read_staged(totals, "totals"), totals)
    replace_where(
        read_staged(archive, "kept"),
        archive,
        _in_scope(*spark.read.parquet(f"{entry}/scope").first()),
    )


def expire_events(spark: SparkSession, archive: str, totals: str, cutoff: str) -> None:
    """Roll up archived events older than ``cutoff`` (e.g. ``2015-06-02 00:00:00 UTC``) into ``totals``.

    Expired events are deleted from the archive; later partitions are untouched. Changes to both tables share one
    journal entry, which the next run completes after an interruption, so no event is lost or double-counted. Drain
    and stop any stream appending to the archive first, since a replayed micro-batch would reinsert expired events.
    """
    for column in ARCHIVE.partitioned_by:
        require_partitioned(spark, archive, by=column)
    require_partitioned(spark, totals, by="event_date")
    cutoff_ts = parse_time(spark, cutoff)
    journal = Journal(
        spark,
        journal_folder(spark, totals),
        partial(_apply_expiry, spark, archive, totals),
    )
    with job_settings(spark):
        journal.recover()
        candidates = read_table(spark, archive).filter(
            F.col("event_date") <= utc_date(cutoff_ts)
        )
        expired = candidates.filter(F.col("event_time") < cutoff_ts)
        scope = checkpoint_reliably(
            expired.agg(F.collect_set("batch_id"), collect_epoch_days("event_date"))
        )
        batch_ids, days = scope.first()
        if not days:
            return
        existing = read_table(spark, totals).filter(
            is_in_epoch_days("event_date", days)
        )
        merged = (
            existing.unionByName(_aggregate_daily_totals(expired))
            .groupBy("airport", "event_date")
            .agg(*merge_delay_totals())
        )
        with journal.entry() as entry:
            merged.write.parquet(f"{entry}/totals")
            candidates.filter(
                _in_scope(batch_ids, days) & (F.col("event_time") >= cutoff_ts)
            ).write.parquet(f"{entry}/kept")
            scope.toDF("batches", "days").write.parquet(f"{entry}/scope")


def compute_daily_statistics(
    spark: SparkSession, archive: str, totals: str
) -> DataFrame:
    """Return event counts and mean delays per airport and UTC date, including expired events.

    ``tier`` is ``totals`` if any of the day's events have been rolled up, and otherwise ``archive``.
    """
    rolled_up = read_table(spark, totals).withColumn("tier", F.lit("totals"))
    return (
        rolled_up.unionByName(
            _aggregate_daily_totals(read_table(spark, archive)).withColumn(
                "tier", F.lit("archive")
            )
        )
        .groupBy("airport", "event_date")
        .agg(F.max("tier").alias("tier"), *merge_delay_totals())
        .select("airport", "event_date", "tier", *delay_statistics_columns())
        .select(
            "airport",
            "event_date",
            "tier",
            "num_flights",
            "avg_dep_delay",
            "avg_arr_delay",
        )
    )
