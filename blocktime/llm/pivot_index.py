"""Exact maximum inner product search with a pivot-distance index (Jagadish et al., "iDistance", 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot, which partitions the space into annuli.
By the triangle inequality, the distance between a query and a vector is at least the difference between their
distances to the pivot, which gives a lower bound for pruning each annulus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from blocktime.llm.tasks import Columns, as_matrix, map_batches, lengths_to_offsets
from blocktime.llm.vector_cells import (
    SEGMENT_ROWS,
    Cells,
    Collection,
    SphereProjection,
    k_means,
    nearest_centre,
    deduplicate_queries,
    rank_top_k,
    squared_distances,
    filter_valid_vectors,
)
from blocktime.runtime import staged

# Together these cap the annulus directory, which is broadcast to every task, at about a quarter of a million rows.
MAX_PIVOTS = 2048
_ANNULI_PER_PIVOT = 128

# Well above the rounding error of a distance on the unit sphere, so ties are never pruned.
_TOLERANCE = 1e-6
_INITIAL_CANDIDATES_PER_RESULT = 64
_GROWTH_FACTOR = 16


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component ``x`` to the integer ``floor(scale * x)``, or null if that is non-finite or too large."""
    scaled = F.transform(vector, lambda x: scale * x.cast("double"))
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**62, F.floor(x)))


@dataclass(frozen=True)
class _AnnulusDirectory:
    """Metadata for each non-empty annulus: cell id, entry count, and minimum and maximum distance to its pivot."""

    sphere: SphereProjection
    pivots: np.ndarray
    cell: np.ndarray
    size: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def annuli(
        self, query: np.ndarray, min_score: float | None, scan_range: range
    ) -> np.ndarray:
        """Return the annuli that could reach ``min_score`` and start within ``scan_range``, sorted by lower bound."""
        pivot_distances = np.sqrt(
            squared_distances(self.pivots, self.sphere.query_point(query))
        )
        query_distances = pivot_distances[self.cell // _ANNULI_PER_PIVOT]
        lower_bounds = np.maximum(
            query_distances - self.outer, self.inner - query_distances
        )
        radius = (
            math.inf
            if min_score is None
            else self.sphere.distance_at(min_score, query) + _TOLERANCE
        )
        candidates = np.flatnonzero(lower_bounds <= radius)
        candidates = candidates[np.argsort(lower_bounds[candidates], kind="stable")]
        offsets = lengths_to_offsets(self.size[candidates])[:-1]
        return self.cell[
            candidates[(scan_range.start <= offsets) & (offsets < scan_range.stop)]
        ]


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index over ``vec_id, embedding`` rows; other columns are ignored.

    Integer vectors are scored as 64-bit integers, others as doubles. Rows are excluded, both as candidates and as
    queries, if their id is null or their vector is null or empty, has a null or non-finite component, could
    overflow a score, or does not match the candidates' most common dimension. Zero vectors are included.
    """

    cells: Cells
    directory: Broadcast
    element: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        training_rows: int = 20_000,
        segment_rows: int = SEGMENT_ROWS,
    ) -> "PivotIndex":
        """Fit pivots on at most ``training_rows`` vectors, and index every row. Pivot choice does not affect results."""
        element_type = (
            "bigint"
            if isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
            else "double"
        )
        collection = Collection.of(filter_valid_vectors(df, element_type))
        sphere = collection.sphere
        broadcast = df.sparkSession.sparkContext.broadcast
        num_pivots = min(MAX_PIVOTS, 1 + math.isqrt(collection.count) // 2)
        pivots = broadcast(k_means(collection.sample_points(training_rows), num_pivots))

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                points = sphere.points(as_matrix(batch["vector"]))
                pivot_ids = nearest_centre(points, pivots.value)
                distances = np.sqrt(squared_distances(pivots.value[pivot_ids], points))
                annulus_ids = np.minimum(
                    distances / 2 * _ANNULI_PER_PIVOT, _ANNULI_PER_PIVOT - 1
                ).astype(int)
                yield *batch.columns, pivot_ids * _ANNULI_PER_PIVOT + annulus_ids, distances

        schema = f"vec_id long, vector array<{element_type}>, cell int, distance double"
        assigned_df = map_batches(collection.vectors.drop("norm"), assign_cells, schema)
        cells = Cells.of(assigned_df, num_pivots * _ANNULI_PER_PIVOT, segment_rows)
        annulus_stats = (
            cells.entries.groupBy("cell")
            .agg(F.count("*"), F.min("distance"), F.max("distance"))
            .toArrow()
        )
        columns = (
            column.to_numpy() for column in annulus_stats.sort_by("cell").columns
        )
        return cls(
            cells,
            broadcast(_AnnulusDirectory(sphere, pivots.value, *columns)),
            element_type,
        )

    def search(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Each pass probes the next annuli for every query, scanning 16 times as deep as the previous pass. A query
        stops once no remaining annulus can match its k-th best score, so the result is identical to brute force.
        Ties are broken by the smaller id. Rows with the query's own id are excluded. Duplicate candidates are
        ranked separately, whereas queries are deduplicated by id, keeping the smallest vector. Returns no rows
        if either input is empty.
        """
        valid_df = deduplicate_queries(
            filter_valid_vectors(
                queries_df, self.element, self.directory.value.sphere.dimension
            )
        )
        scan_range = range(_INITIAL_CANDIDATES_PER_RESULT * k)
        top_k_df = rank_top_k(self.cells.hits(self._probes(valid_df, scan_range), k), k)
        while scan_range.stop < self.cells.layout.sizes.sum():
            top_k_df = staged(top_k_df)
            scan_range = range(scan_range.stop, _GROWTH_FACTOR * scan_range.stop)
            min_scores_df = top_k_df.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            bounded_queries_df = valid_df.join(min_scores_df, "vec_id", "left")
            probes_df = self._probes(bounded_queries_df, scan_range)
            if not probes_df.isEmpty():
                top_k_df = rank_top_k(
                    top_k_df.drop("rank").unionByName(self.cells.hits(probes_df, k)), k
                )
            elif self._finished(bounded_queries_df, scan_range.stop):
                break
        return top_k_df.drop("cell")

    def _finished(self, queries_df: DataFrame, num_scanned: int) -> bool:
        """Return True if no query has an annulus within its search radius after ``num_scanned`` entries.

        An empty pass does not prove this: one large annulus, such as a group of duplicates, can span its whole range.
        """
        directory = self.directory
        remaining = range(num_scanned, self.cells.layout.sizes.sum())
        return self.cells.probes(
            queries_df,
            lambda query, min_score: directory.value.annuli(
                query, min_score, remaining
            )[:1],
        ).isEmpty()

    def _probes(self, queries_df: DataFrame, scan_range: range) -> DataFrame:
        directory = self.directory
        return self.cells.probes(
            queries_df,
            lambda query, min_score: directory.value.annuli(
                query, min_score, scan_range
            ),
        )
