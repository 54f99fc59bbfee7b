"""Shared components of both vector indexes: partitioning vectors into cells and exact scoring of probed cells.

Cells are concatenated and split into segments of bounded size. Small cells share a segment and large cells
span several, so task size is unaffected by data skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktime.llm.tasks import (
    Columns,
    as_matrix,
    map_batches,
    map_groups,
    lengths_to_offsets,
    create_small_dataframe,
)
from blocktime.runtime import broadcast_if_small, staged

SEGMENT_ROWS = 8192

_PROBES_PER_TASK = 1024
_POINTS_PER_BATCH = 1024


def filter_valid_vectors(
    df: DataFrame, element_type: str = "double", dimension: int | None = None
) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``norm`` for rows with a non-null id and a valid ``embedding``.

    An embedding is invalid if it is null or empty, has a null or non-finite component, has a norm so large that
    a score could overflow ``element_type`` (``double`` or ``bigint``), or does not match the given ``dimension``.
    """
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    max_norm = 2.0**511 if element_type == "double" else 3e9
    has_valid_dimension = (
        F.size("vector") > 0 if dimension is None else F.size("vector") == dimension
    )
    return (
        df.select(
            F.col("vec_id").cast("bigint"),
            F.col("embedding").cast(f"array<{element_type}>").alias("vector"),
        )
        .withColumn("norm", F.sqrt(squared_norm))
        .filter(
            F.col("vec_id").isNotNull()
            & has_valid_dimension
            & (F.col("norm") < max_norm)
        )
    )


@dataclass(frozen=True)
class SphereProjection:
    """A unit-sphere projection that reduces maximum inner product search to nearest neighbour search.

    Vectors are scaled by the maximum norm and padded to unit length with an extra coordinate (Bachrach et al., 2014).
    """

    dimension: int
    longest: float

    def points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )

    def query_point(self, query: np.ndarray) -> np.ndarray:
        return np.append(query / (_l2_norm(query) or 1), 0)

    def distance_at(self, score: float, query: np.ndarray) -> float:
        """Convert an inner product with ``query`` to a Euclidean distance in the projected space."""
        return float(
            np.sqrt(max(0, 2 - 2 * score / (self.longest * (_l2_norm(query) or 1))))
        )


def _l2_norm(vector: np.ndarray) -> float:
    return float(np.sqrt(np.square(vector, dtype=np.float64).sum()))


@dataclass(frozen=True)
class Collection:
    """The valid ``vectors`` of the most common dimension, with ties broken by the smallest dimension."""

    vectors: DataFrame
    count: int
    sphere: SphereProjection

    @classmethod
    def of(cls, valid_df: DataFrame) -> "Collection":
        stats_df = valid_df.groupBy(F.size("vector").alias("size")).agg(
            F.count("*").alias("rows"), F.max("norm")
        )
        dimension, count, max_norm = stats_df.orderBy(
            F.desc("rows"), "size"
        ).first() or (1, 0, 0)
        return cls(
            valid_df.filter(F.size("vector") == dimension),
            count,
            SphereProjection(dimension, max_norm or 1.0),
        )

    def sample_points(self, max_samples: int) -> np.ndarray:
        """Project up to ``max_samples`` distinct vectors for fitting centres, or the zero vector if there are none."""
        sample = (
            sample_by_hash(self.vectors, self.count, max_samples)
            .select("vector")
            .toArrow()["vector"]
        )
        vectors = (
            np.unique(as_matrix(sample), axis=0)
            if len(sample)
            else np.zeros((1, self.sphere.dimension))
        )
        return self.sphere.points(vectors)


def sample_by_hash(
    vectors_df: DataFrame, num_vectors: int, max_samples: int
) -> DataFrame:
    """Sample up to ``max_samples`` of the ``num_vectors`` rows by hash, independently of partitioning."""
    hash_bucket = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(max(num_vectors, 1)))
    return (
        vectors_df.filter(hash_bucket < 2 * max_samples)
        .orderBy(hash_bucket, "vec_id")
        .limit(max_samples)
    )


def squared_distances(centres: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return squared distances to each centre, summed in a fixed order to be bit-identical across tasks and passes."""
    return ((centres - point) ** 2).sum(axis=1)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, 1 + len(points) // _POINTS_PER_BATCH)
    half_squared_norms = (centres**2).sum(axis=1) / 2
    return np.concatenate(
        [np.argmax(batch @ centres.T - half_squared_norms, axis=1) for batch in batches]
    )


def k_means(
    points: np.ndarray, max_centres: int, num_iterations: int = 12
) -> np.ndarray:
    """Fit up to ``max_centres`` cluster centres to a bounded sample."""
    centres = np.random.default_rng(0).permutation(points)[:max_centres]
    for _ in range(num_iterations):
        assignments = nearest_centre(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centres))[:, None]
        centres = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centres
        )
    return centres


@dataclass(frozen=True)
class CellLayout:
    """Entry counts per cell and the resulting mapping from cells to segments."""

    sizes: np.ndarray
    segment_rows: int

    @cached_property
    def bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)

    def by_segment(self, cells: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Group the given non-empty cells by segment, returning the segment ids and the cells in each."""
        cells = np.sort(cells)
        first = self.bounds[cells] // self.segment_rows
        last = (self.bounds[cells + 1] - 1) // self.segment_rows
        cell_idx = np.repeat(np.arange(len(cells)), last - first + 1)
        segment_ids = (
            first[cell_idx]
            + np.arange(len(cell_idx))
            - lengths_to_offsets(last - first + 1)[cell_idx]
        )
        segments, starts = np.unique(segment_ids, return_index=True)
        return segments, np.split(cells[cell_idx], starts)[1:]


@dataclass(frozen=True)
class Cells:
    """Index ``entries`` (``segment, cell, vec_id, vector``) staged in shared storage, and their ``layout``."""

    entries: DataFrame
    layout: CellLayout

    @classmethod
    def of(cls, assigned_df: DataFrame, num_cells: int, segment_rows: int) -> "Cells":
        """Stage vectors assigned to a ``cell`` below ``num_cells``, which bounds the data collected and broadcast."""
        staged_df = staged(
            assigned_df.withColumn("salt", F.xxhash64(F.monotonically_increasing_id()))
        )
        cell_counts = staged_df.groupBy("cell").count().toArrow()
        nonempty_cells = cell_counts["cell"].to_numpy()
        sizes = np.zeros(num_cells, np.int64)
        sizes[nonempty_cells] = cell_counts["count"].to_numpy()
        layout = CellLayout(sizes, segment_rows)
        extents = zip(
            nonempty_cells, layout.bounds[nonempty_cells], sizes[nonempty_cells]
        )
        extents_df = F.broadcast(
            create_small_dataframe(
                assigned_df.sparkSession, extents, "cell int, start long, size long"
            )
        )
        segment = F.expr(f"(start + pmod(salt, size)) DIV {segment_rows}")
        return cls(
            staged_df.join(extents_df, "cell")
            .withColumn("segment", segment)
            .drop("salt", "start", "size"),
            layout,
        )

    def probes(
        self,
        queries_df: DataFrame,
        select_cells: Callable[[np.ndarray, float | None], np.ndarray],
    ) -> DataFrame:
        """Stage one row per query and segment containing cells returned by ``select_cells(vector, floor)``.

        ``floor`` is an optional column of ``queries_df`` holding the minimum score threshold.
        """
        broadcast_layout = queries_df.sparkSession.sparkContext.broadcast(self.layout)

        def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for start in range(0, len(batch), 16):
                    chunk = batch.slice(start, 16)
                    selected_cells = map(
                        select_cells,
                        as_matrix(chunk["vector"]),
                        chunk["floor"].to_pylist(),
                    )
                    segments, cells = zip(
                        *map(broadcast_layout.value.by_segment, selected_cells)
                    )
                    replicated = chunk.take(
                        np.repeat(np.arange(len(chunk)), list(map(len, segments)))
                    )
                    yield *replicated.columns, np.concatenate(segments), [
                        ids for query_cells in cells for ids in query_cells
                    ]

        min_score = (
            (F.col("floor") if "floor" in queries_df.columns else F.lit(None))
            .cast(self._element)
            .alias("floor")
        )
        schema = f"vec_id long, vector array<{self._element}>, floor {self._element}, segment long, cells array<int>"
        return staged(
            map_batches(
                queries_df.select("vec_id", "vector", min_score), route_queries, schema
            )
        )

    def hits(self, probes_df: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` entries in each probe's cells as ``query_id, vec_id, score, cell``.

        Hot segments are replicated across salt buckets (``lane``) to bound the number of probes per task.
        """
        lanes_df = broadcast_if_small(
            probes_df.groupBy("segment").agg(
                F.ceil(F.count("*") / _PROBES_PER_TASK).alias("lanes")
            )
        )
        salted_probes_df = probes_df.join(lanes_df, "segment").withColumn(
            "lane", F.pmod(F.xxhash64("vec_id"), "lanes")
        )
        lane = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
        replicated_entries_df = self.entries.join(lanes_df, "segment").select(
            "segment", lane, "cell", "vec_id", "vector"
        )
        combined_df = replicated_entries_df.unionByName(
            salted_probes_df.drop("lanes"), allowMissingColumns=True
        )
        schema = f"query_id long, vec_id long, score {self._element}, cell int"
        return map_groups(
            combined_df,
            ["segment", "lane"],
            lambda group: _rerank(group, k),
            schema,
            order=["cell"],
        )

    @property
    def _element(self) -> str:
        return self.entries.schema["vector"].dataType.elementType.simpleString()


def _rerank(group: pa.Table, k: int) -> Columns:
    """Score one segment's entries against its probes. Probe rows have a null ``cell``, so they sort first."""
    probes = group[: group["cell"].null_count]
    entries = group[group["cell"].null_count :]
    if not len(probes) or not len(entries):
        return [], [], [], []
    vec_ids = entries["vec_id"].to_numpy()
    cell_ids = entries["cell"].to_numpy()
    vectors = as_matrix(entries["vector"])
    results = []
    for query_id, query, min_score, probed_cells in zip(
        probes["vec_id"].to_pylist(),
        as_matrix(probes["vector"]),
        probes["floor"].to_pylist(),
        probes["cells"],
    ):
        indices = np.flatnonzero(
            np.isin(cell_ids, probed_cells.values) & (vec_ids != query_id)
        )
        # Sum each row independently so that identical vectors get identical scores regardless of position.
        scores = np.einsum("ij,j->i", vectors[indices], query)
        kth_best = (
            np.partition(scores, -k)[-k] if len(indices) > k else scores.min(initial=0)
        )
        meets_threshold = scores >= (
            kth_best if min_score is None else max(kth_best, min_score)
        )
        indices = indices[meets_threshold]
        scores = scores[meets_threshold]
        top_k = np.lexsort((vec_ids[indices], -scores))[:k]
        results.append(
            (
                np.full(len(top_k), query_id),
                vec_ids[indices[top_k]],
                scores[top_k],
                cell_ids[indices[top_k]],
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def deduplicate_queries(queries_df: DataFrame) -> DataFrame:
    """Deduplicate queries by id, keeping the lexicographically smallest vector, and stage the result."""
    return staged(queries_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    """Rank each query's top ``k`` hits, breaking ties by smaller id. Tasks prune to ``k`` before the shuffle."""
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return hits_df.select("query_id", rank, "vec_id", "score", "cell").filter(
        F.col("rank") <= k
    )
