"""Hadoop FileSystem helpers that work on any file system Spark can write to."""

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _resolve(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def count_files(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return qualify_path(spark, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a vocabulary, into memory."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def set_sequential_mtimes(spark: SparkSession, pattern: str) -> list[str]:
    """Set increasing modification times on one write's part files, in task order, and return the sorted paths."""
    fs, hadoop_path = _resolve(spark, pattern)
    files = [status.getPath() for status in fs.globStatus(hadoop_path) or []]
    files.sort(key=lambda file: (len(name := file.getName()), name))
    mtime_ms = 0
    for file in files:
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        fs.setTimes(file, mtime_ms, -1)
    return [file.toString() for file in files]


@contextmanager
def draft_beside(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique staging path next to ``folder``, and delete anything left at that path on exit."""
    staging_path = f"{qualify_path(spark, folder)}.draft-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs, hadoop_path = _resolve(spark, staging_path)
        fs.delete(hadoop_path, True)


@contextmanager
def replacement(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the block succeeds.

    Readers see the old data until the swap, and a failed write leaves it intact. The old data is never deleted
    here: it moves to a timestamped backup under ``<folder>.retired``, to be restored or left to expire.
    """
    with draft_beside(spark, folder) as staging_path:
        yield staging_path
        if exists(spark, folder):
            backup_folder = f"{qualify_path(spark, folder)}.retired"
            make_folder(spark, backup_folder)
            rename(
                spark, folder, f"{backup_folder}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
            )
            log.info("the earlier content of %s is kept in %s", folder, backup_folder)
        rename(spark, staging_path, folder)
