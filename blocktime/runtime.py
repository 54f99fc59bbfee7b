"""Spark runtime helpers: session settings, durable intermediate results and size-checked broadcasts.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``. They survive
executor loss, so only the tasks that were running on a lost executor need to be retried.
"""

import logging
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.errors import JobSetupError
from blocktime.sources import storage

log = logging.getLogger(__name__)

BROADCAST_LIMIT_SETTING = "spark.blocktime.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

TASK_ROWS_SETTING = "spark.blocktime.rowsPerTask"
DEFAULT_TASK_ROWS = 400_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings applied for the duration of a job.
JOB_SETTINGS = {
    # Adaptive query execution splits skewed partitions (a hot key or day) in joins and before writes.
    "spark.sql.adaptive.enabled": "true",
    # Spark's default, INT96, has no min/max statistics, so time range filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Rows are expensive to process, so even a file of a few megabytes is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM never JIT-compiles longer methods. Wide projections run faster without whole-stage codegen than interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Do not treat a line as malformed because of a duplicate key in a nested JSON value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Arrow batches sent to Python have several off-heap copies, and a batch of 10,000 documents is large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5500k",
}

# Settings for a dedicated session. Jobs produce the same results in any other session, but run more slowly.
APPLICATION_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression would double the time spent on planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply ``JOB_SETTINGS`` and split scans into several tasks per core to mitigate stragglers."""
    min_partitions = 3 * spark.sparkContext.defaultParallelism
    return session_settings(
        spark, {**JOB_SETTINGS, "spark.sql.files.minPartitionNum": str(min_partitions)}
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise JobSetupError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = storage.make_temporary_folder(
            spark, Path(tempfile.gettempdir()).as_uri(), "blocktime"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory in shared storage that lasts for the lifetime of the application."""
    return storage.make_temporary_folder(
        spark, shared_folder(spark), f"blocktime-{purpose}"
    )


def staged(rows: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Materialize a large intermediate result as Parquet so that all consumers see the same rows.

    A scan cannot split a row group across tasks, so use a small ``row_group_bytes`` if rows are expensive to process.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'stage')}/rows"
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    # Upstream shuffle files are not needed after the write, so free their disk space immediately.
    with job_settings(spark), session_settings(
        spark, {_SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        rows.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for multiple writes and unpersist on exit. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` and truncate the lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class MeasuredDataFrame:
    """A flat-schema DataFrame with its row count and size, measured from the data rather than estimated."""

    rows: DataFrame
    count: int
    size_in_bytes: int

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is within the size limit. Otherwise the join shuffles."""
        max_bytes = int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        if self.size_in_bytes <= max_bytes:
            return F.broadcast(self.rows)
        log.info(
            "%d bytes exceed %s, so a join will shuffle",
            self.size_in_bytes,
            BROADCAST_LIMIT_SETTING,
        )
        return self.rows


def measure_size(rows: DataFrame) -> MeasuredDataFrame:
    """Count rows and bytes. This triggers an action, so ``rows`` should be checkpointed or cheap to compute."""
    row_bytes = F.lit(8 * len(rows.columns)).cast("bigint")
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    row_count, total_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
    return MeasuredDataFrame(rows, row_count, total_bytes or 0)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join, and broadcast it only if its measured size is within the limit."""
    return measure_size(checkpoint_reliably(rows)).for_join()


def required_task_count(rows: DataFrame) -> int:
    """Return the number of tasks needed for each partition to fit in memory. ``rows`` should be cheap to count."""
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(spark.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
