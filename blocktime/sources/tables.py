"""Read and write catalog tables. Jobs never create their target tables, so that a mistyped name fails."""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.errors import JobSetupError
from blocktime.functions.instants import HOUR, floor_div, utc_date
from blocktime.runtime import cached, measure_size, session_settings
from blocktime.schemas import ddl
from blocktime.sources import storage
from blocktime.sources.files import PARQUET_OPTIONS
from blocktime.sources.journal import Journal
from blocktime.sources.layouts import DATE_SOURCE_COLUMNS, Layout

log = logging.getLogger(__name__)

# Formats known to support overwriting individual partitions.
_FILE_FORMATS = ("parquet", "orc")


def create_table(
    spark: SparkSession, table: str, layout: Layout, location: str | None = None
) -> None:
    """Create an empty Parquet table if it does not already exist."""
    options = ", ".join(
        f"'{key}' = '{value}'" for key, value in PARQUET_OPTIONS.items()
    )
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({ddl(layout.columns)})"
    statement += f" USING parquet OPTIONS ({options})"
    if layout.partitioned_by:
        statement += f" PARTITIONED BY ({', '.join(layout.partitioned_by)})"
    if location:
        statement += " LOCATION :location"
    spark.sql(statement, {"table": table, "location": location})


def describe_table(spark: SparkSession, table: str) -> dict:
    """Return a table's catalog metadata, including ``provider``, ``location`` and ``partition_columns``."""
    (row,) = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
    ).collect()
    return {"partition_columns": [], **json.loads(row[0])}


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [name.lower() for name in describe_table(spark, table)["partition_columns"]]


def require_tables(spark: SparkSession, *tables: str) -> None:
    missing = [table for table in tables if not spark.catalog.tableExists(table)]
    if missing:
        raise JobSetupError(f"these tables do not exist: {', '.join(missing)}")


def require_partitioned(spark: SparkSession, *tables: str, by: str) -> None:
    """Check that the tables exist and support overwriting individual partitions of the column ``by``."""
    require_tables(spark, *tables)
    for table in tables:
        metadata = describe_table(spark, table)
        if metadata["provider"].lower() not in _FILE_FORMATS or by not in map(
            str.lower, metadata["partition_columns"]
        ):
            raise JobSetupError(
                f"{table} must be a Parquet or ORC table that is partitioned by {by}"
            )
        if by == "batch_id" and metadata["partition_columns"][0].lower() != by:
            raise JobSetupError(f"{table} must be partitioned by {by} first")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, so that writes from other sessions and streams are visible."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _with_date_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    missing_columns = (
        name
        for name in columns
        if name in DATE_SOURCE_COLUMNS and name not in rows.columns
    )
    return rows.select(
        "*",
        *(utc_date(DATE_SOURCE_COLUMNS[name]).alias(name) for name in missing_columns),
    )


def clustered_for(rows: DataFrame, table: str) -> DataFrame:
    """Rebalance rows by the table's partition columns to avoid small files. Large partitions are split."""
    partition_columns = _partition_columns(rows.sparkSession, table)
    rows = _with_date_columns(rows, partition_columns)
    keys = [name for name in partition_columns if name in rows.columns]
    return rows.hint("rebalance", *keys) if keys else rows


def _insert_overwrite(
    rows: DataFrame, table: str, mode: str, **partition: str | None
) -> None:
    """Overwrite within ``partition`` by column name. Missing columns are null, except ``DATE_SOURCE_COLUMNS``."""
    spark = rows.sparkSession
    target_columns = [
        name
        for name in map(str.lower, spark.table(table).columns)
        if name not in partition
    ]
    rows = _with_date_columns(rows, target_columns)
    source_columns = rows.columns
    if extra_columns := [name for name in source_columns if name not in target_columns]:
        raise JobSetupError(f"{table} has no column {', '.join(extra_columns)}")

    # Set the overwrite mode on the statement rather than the session, so that writes can run concurrently.
    statement = (
        f"INSERT OVERWRITE IDENTIFIER(:table) WITH (partitionOverwriteMode = '{mode}')"
    )
    if partition:
        partition_spec = (
            f"{key} = :{key}" if key in partition else key
            for key in _partition_columns(spark, table)
        )
        statement += f" PARTITION ({', '.join(partition_spec)})"
    aligned_df = rows.select(
        *(
            name if name in source_columns else F.lit(None).alias(name)
            for name in target_columns
        )
    )
    spark.sql(
        statement + " SELECT * FROM {rows}",
        {"table": table, **partition},
        rows=aligned_df,
    )
    log.info(
        "replaced %s of %s",
        partition or ("all rows" if mode == "static" else "partitions"),
        table,
    )


@contextmanager
def _staging_table(spark: SparkSession, entry: dict, folder: str) -> Iterator[str]:
    """Yield a staging table at ``folder`` with the schema, bucketing and options of ``entry``. Drop it on exit."""

    def qualify_name(name: str) -> str:
        return ".".join(
            f"`{part.replace('`', '``')}`" for part in (*entry["namespace"], name)
        )

    staging = qualify_name(f"{entry['table_name']}_draft_{uuid.uuid4().hex[:12]}")
    spark.sql(
        f"CREATE TABLE {staging} LIKE {qualify_name(entry['table_name'])} LOCATION :folder",
        {"folder": folder},
    )
    try:
        yield staging
    finally:
        spark.sql(f"DROP TABLE {staging}")


def replace_rows(rows: DataFrame, table: str) -> None:
    """Overwrite an existing table with ``rows``, keeping the old data readable until the write completes.

    A plain overwrite would delete the old files first. Instead, partitions are swapped one by one after all are
    written, and an unpartitioned table is staged next to its folder and swapped in by :func:`storage.replacement`.
    """
    spark = rows.sparkSession
    require_tables(spark, table)
    metadata = describe_table(spark, table)
    if metadata["provider"].lower() not in _FILE_FORMATS:
        _insert_overwrite(rows, table, "static")
    elif metadata["partition_columns"]:
        replace_where(rows, table, F.lit(True))
    else:
        with storage.replacement(spark, metadata["location"]) as path, _staging_table(
            spark, metadata, path
        ) as staging:
            _insert_overwrite(rows, staging, "static")
        spark.catalog.refreshTable(table)


def replace_partitions(rows: DataFrame, table: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _insert_overwrite(rows, table, "dynamic")


def _truncate_partition(
    spark: SparkSession, table: str, partition: Mapping[str, str | None]
) -> None:
    empty_df = spark.createDataFrame(
        [], spark.table(table).drop(*partition).schema
    ).limit(0)
    _insert_overwrite(empty_df, table, "static", **partition)


def replace_where(rows: DataFrame, table: str, scope: Column) -> None:
    """Overwrite all partitions that match ``scope``, a predicate on partition columns, with ``rows``.

    The new rows are written first, so readers never see an empty range. Every write generates new file names,
    so a partition that still contains an old file afterwards received no rows and is truncated.
    """
    spark = rows.sparkSession
    file_name = F.col("_metadata.file_name")
    keys = _partition_columns(spark, table)
    old_files = (
        read_table(spark, table)
        .filter(scope)
        .select(F.struct(*keys).alias("partition"), file_name)
        .distinct()
    )
    sentinel_files = [
        name
        for _, name in old_files.groupBy("partition").agg(F.min("file_name")).collect()
    ]
    _insert_overwrite(rows, table, "dynamic")
    stale_df = read_table(spark, table).filter(scope & file_name.isin(sentinel_files))
    for partition in (
        stale_df.select(*(F.col(key).cast("string") for key in keys))
        .distinct()
        .collect()
    ):
        _truncate_partition(spark, table, partition.asDict())


def append_batch(rows: DataFrame, table: str, batch_id: str) -> None:
    """Append a batch idempotently, without reading earlier batches. Rewriting the same batch overwrites it."""
    _insert_overwrite(rows, table, "dynamic", batch_id=batch_id)


def _size_based_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return AQE settings that scale the shuffle partition count with data size, including for cached plans."""
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            64 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }


def append_deduplicated(
    rows: DataFrame, table: str, batch_id: str, key: Sequence[str], time_column: str
) -> None:
    """Append already distinct ``rows`` with :func:`append_batch`, skipping those stored by another batch.

    Deduplicating against the table catches duplicates however late they arrive, with no growing streaming state.
    Duplicates share ``time_column``, and the table is partitioned by its epoch ``hour``, so only keys from the
    hours in this batch are read. They are semi-joined with the batch's keys, which avoids a shuffle when the
    batch's keys are small enough to broadcast. A backlog gets more tasks than a small batch, regardless of the
    stream's own partition count.
    """
    spark = rows.sparkSession
    key = [*key, time_column]
    with_hour_df = rows.withColumn("hour", floor_div(F.unix_seconds(time_column), HOUR))
    with session_settings(spark, _size_based_partition_settings(spark)), cached(
        with_hour_df
    ) as batch:
        (hours,) = batch.agg(F.collect_set("hour")).first()
        is_candidate = F.col("hour").isin(hours) & ~F.col("batch_id").eqNullSafe(
            batch_id
        )
        existing_df = read_table(spark, table).filter(is_candidate)
        if not existing_df.isEmpty():
            duplicate_keys = existing_df.select(key).join(
                measure_size(batch.select(key)).for_join(), key, "left_semi"
            )
            batch = batch.join(duplicate_keys, key, "left_anti")
        append_batch(clustered_for(batch, table), table, batch_id)


@dataclass(frozen=True)
class TableUpdater:
    """Updates a table with rows derived from that same table, with crash recovery.

    New data for the changed partitions is first written to a :class:`Journal` in the folder ``journal``. If the
    job is interrupted while overwriting partitions, the next :meth:`read` completes the update. The job may then
    recompute the same update, so updates must be idempotent.
    """

    spark: SparkSession
    table: str
    journal: str

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> "TableUpdater":
        """Create an updater that uses the journal shared by all writers of the table."""
        return cls(spark, table, journal_folder(spark, table))

    def read(self) -> DataFrame:
        Journal(self.spark, self.journal, self._apply).recover()
        return read_table(self.spark, self.table)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned."""
        with Journal(self.spark, self.journal, self._apply).entry() as entry:
            clustered_for(rows, self.table).write.parquet(entry)

    def _apply(self, entry: str) -> None:
        replace_partitions(
            self.spark.read.schema(self.spark.table(self.table).schema).parquet(entry),
            self.table,
        )


def journal_folder(spark: SparkSession, table: str) -> str:
    return f"{describe_table(spark, table)['location'].rstrip('/')}.journal"
