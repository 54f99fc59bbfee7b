"""Helpers for running numpy and Arrow code on bounded batches inside Spark tasks."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from blocktime.runtime import scratch_folder
from blocktime.sources import storage

# Columnar output: one list, numpy array or Arrow array per schema field.
type Columns = Sequence[Sequence | np.ndarray | pa.Array]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it even if it is not installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = scratch_folder(spark, "library")
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _resolve_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        DataType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow without starting a Python worker. Use for data bounded by job parameters."""
    arrow_schema = _resolve_arrow_schema(schema)
    columns = list(zip(*rows)) or [[] for _ in arrow_schema]
    return spark.createDataFrame(
        pa.Table.from_batches([_to_record_batch(columns, arrow_schema)])
    )


def _release_memory() -> None:
    """Release freed memory to the OS. An idle worker would otherwise stay at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    arrow_schema = _resolve_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Group by the non-null ``keys`` and apply ``func`` to each group. The caller must bound the group size.

    Groups are sent to Python in shared batches, so millions of tiny groups cost no more than a few large ones.
    """
    arrow_schema = _resolve_arrow_schema(schema)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table, offsets in rebatch_by_group(
            batches, lambda table: _mark_group_starts(table, keys)
        ):
            results = [
                _to_record_batch(func(table[start:end]), arrow_schema)
                for start, end in pairwise(offsets)
            ]
            yield pa.concat_batches(results).columns

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def _mark_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_columns = [table[key].to_numpy() for key in keys]
    return np.append(
        True, np.any([column[1:] != column[:-1] for column in key_columns], axis=0)
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
    mark_starts: Callable[[pa.Table], np.ndarray],
    target_bytes: int = 4 << 20,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch without splitting any group of consecutive rows. Yield each table with its group boundary offsets."""
    buffer = []
    buffered_bytes = 0
    flush_threshold = target_bytes
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= flush_threshold:
            table = pa.Table.from_batches(buffer)
            starts = np.flatnonzero(mark_starts(table))
            if len(starts) > 1:
                yield table[: starts[-1]], starts
            partial_group = table[starts[-1] :]
            buffer = partial_group.to_batches()
            buffered_bytes = partial_group.nbytes
            flush_threshold = max(target_bytes, 2 * buffered_bytes)
    if any(map(len, buffer)):
        table = pa.Table.from_batches(buffer)
        yield table, np.append(np.flatnonzero(mark_starts(table)), len(table))


def split_batches_by_text_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices whose ``text`` exceeds ``target_bytes`` by at most one document."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        ends = np.cumsum(sizes)
        num_slices = -(-ends[-1] // target_bytes)
        _, starts = np.unique(
            (ends - sizes) * num_slices // ends[-1], return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def make_text_udf(
    spark: SparkSession, func: Callable[[str], object], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to non-null texts, marked nondeterministic to avoid re-evaluation."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(process_texts, result_type).asNondeterministic()


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))
