"""Upsert delivered flight files into a table with one current row per flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.instants import collect_epoch_days, is_in_epoch_days
from blocktime.jobs.deliveries import quarantine_lines
from blocktime.operators.flight_lines import parse_flight_lines
from blocktime.runtime import cached, job_settings
from blocktime.schemas import FLIGHT_KEY, RAW_FLIGHT
from blocktime.sources.files import LINE_FEED, read_deliveries
from blocktime.sources.tables import (
    TableUpdater,
    replace_partitions,
    require_partitioned,
)


def merge_reports(existing: DataFrame, reports: DataFrame) -> DataFrame:
    """Merge ``reports`` into ``existing``, keeping each flight's maximum report by file name, then field values.

    Each flight tracks its report count per file. Counts and reports are both merged by taking the maximum, so
    the merge is idempotent and independent of the order in which files arrive.
    """
    report = F.struct("file_name", *RAW_FLIGHT)
    new = reports.groupBy(*FLIGHT_KEY, "file_name").agg(
        F.count("*").alias("reports"), F.max(report).alias("report")
    )
    return (
        new.union(existing.select(*FLIGHT_KEY, F.explode("reports_by_file"), report))
        .groupBy(*FLIGHT_KEY, "file_name")
        .agg(F.max("reports").alias("reports"), F.max("report").alias("report"))
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.max("report").alias("report"),
            F.min("file_name").alias("first_file"),
            F.sum("reports").alias("reports"),
            F.map_from_entries(F.collect_list(F.struct("file_name", "reports"))).alias(
                "reports_by_file"
            ),
        )
        .select("report.*", "first_file", "reports", "reports_by_file")
    )


def merge_flight_files(
    spark: SparkSession,
    folder: str,
    table: str,
    quarantine_table: str,
    strict: bool = False,
    line_end: str = LINE_FEED,
) -> None:
    """Upsert one delivery of complete files into ``table``, rewriting only the affected date partitions.

    A file's invalid lines overwrite its partition of ``quarantine_table``, so reruns do not duplicate them.
    """
    require_partitioned(spark, table, by="fl_date")
    require_partitioned(spark, quarantine_table, by="file_name")
    with job_settings(spark), cached(
        parse_flight_lines(read_deliveries(spark, folder, line_end))
    ) as parsed:
        quarantine_lines(parsed, quarantine_table, strict, replace_partitions)
        reports = parsed.filter(F.col("reason").isNull())
        updater = TableUpdater.of(spark, table)
        (days,) = reports.agg(collect_epoch_days("fl_date")).first()
        updater.replace_partitions(
            merge_reports(
                updater.read().filter(is_in_epoch_days("fl_date", days)), reports
            )
        )
