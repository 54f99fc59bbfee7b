"""Small-file compaction: rewrite a table into a few files per date partition."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.instants import utc_date
from blocktime.operators.frames import lowercase_column_names
from blocktime.runtime import job_settings
from blocktime.sources.layouts import DATE_SOURCE_COLUMNS, Layout
from blocktime.sources.tables import (
    TableUpdater,
    clustered_for,
    create_table,
    describe_table,
    read_table,
    replace_rows,
    require_tables,
)

COMPACTED_BATCH = "compacted"

_DRAFT, _RETIRED = "_compacted_", "_retired_"


def _rename(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(
        "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
        {"old": table, "new": new_name},
    )


def _finish_interrupted_swap(spark: SparkSession, table: str) -> str | None:
    """Complete a swap interrupted between its two renames. A staging table with a matching backup passed validation."""
    if spark.catalog.tableExists(table):
        return None
    database, _, name = table.lower().rpartition(".")
    if database and not spark.catalog.databaseExists(database):
        return None
    for staging_table in spark.catalog.listTables(database or None, f"{name}{_DRAFT}*"):
        run_id = staging_table.name.removeprefix(name + _DRAFT)
        if spark.catalog.tableExists(table + _RETIRED + run_id):
            _rename(spark, table + _DRAFT + run_id, table)
            return table + _RETIRED + run_id
    return None


def _row_counts_match(old: DataFrame, new: DataFrame, date: str) -> bool:
    count_deltas = old.select(date, F.lit(1).alias("balance")).union(
        new.select(date, F.lit(-1))
    )
    return (
        count_deltas.groupBy(date)
        .agg(F.sum("balance").alias("balance"))
        .filter(F.col("balance") != 0)
        .isEmpty()
    )


def _write_staging_table(
    rows: DataFrame, table: str, staging_table: str, date: str, order: str
) -> None:
    """Write rows to a staging table beside the original, keeping its partition columns for existing writers."""
    metadata = describe_table(rows.sparkSession, table)
    existing_partition_cols = [name.lower() for name in metadata["partition_columns"]]
    partition_cols = tuple(
        sorted(
            dict.fromkeys([date, *existing_partition_cols]),
            key=lambda name: name != "batch_id",
        )
    )
    if "batch_id" in partition_cols:
        rows = rows.withColumn("batch_id", F.lit(COMPACTED_BATCH))
    location = f"{metadata['location'].rstrip('/').rpartition('/')[0]}/{staging_table.rpartition('.')[2]}"
    create_table(
        rows.sparkSession,
        staging_table,
        Layout(dict(rows.dtypes), partition_cols),
        location,
    )
    replace_rows(
        clustered_for(rows, staging_table).sortWithinPartitions(*partition_cols, order),
        staging_table,
    )


def compact(
    spark: SparkSession,
    table: str,
    date: str,
    order: str,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Rewrite a table partitioned by ``date`` and sorted by ``order``, first applying the optional ``fold`` transform.

    Rows are written to a staging table, which is swapped in only if the row counts match for every date,
    so an interruption loses no data and a rerun creates no duplicates. The original is kept as a backup
    table, whose name is returned; drop it once its readers have finished. Let any stream that appends to the
    table catch up and stop first, since its batches are merged into one.
    """
    if backup_table := _finish_interrupted_swap(spark, table):
        return backup_table
    require_tables(spark, table)
    run_id = uuid.uuid4().hex[:12]
    staging_table = table + _DRAFT + run_id
    backup_table = table + _RETIRED + run_id
    with job_settings(spark):
        rows = lowercase_column_names(TableUpdater.of(spark, table).read())
        if date in DATE_SOURCE_COLUMNS:
            rows = rows.withColumn(date, utc_date(DATE_SOURCE_COLUMNS[date]))
        if fold:
            rows = fold(rows)
        _write_staging_table(rows, table, staging_table, date, order)
        if not _row_counts_match(rows, read_table(spark, staging_table), date):
            raise RuntimeError(
                f"{table} and its copy {staging_table} count different rows; {table} is unchanged"
            )
    _rename(spark, table, backup_table)
    _rename(spark, staging_table, table)
    return backup_table


def compact_events(spark: SparkSession, table: str) -> str:
    """:func:`compact` an event table or the archive by ``event_date``, the UTC date of ``event_time``."""
    return compact(spark, table, "event_date", "event_time")


def compact_delays(spark: SparkSession, table: str) -> str:
    """:func:`compact` the delay table by ``window_date``, the UTC date of ``window_start``."""
    return compact(spark, table, "window_date", "window_start")
