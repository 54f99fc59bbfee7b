"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and each pair of centroids defines a cell. Two small
codebooks thus partition the space into a large number of cells, which a query probes in order of distance.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.llm.tasks import Columns, as_matrix, map_batches
from blocktime.llm.vector_cells import (
    SEGMENT_ROWS,
    Cells,
    Collection,
    SphereProjection,
    sample_by_hash,
    k_means,
    nearest_centre,
    deduplicate_queries,
    rank_top_k,
    squared_distances,
    filter_valid_vectors,
)

log = logging.getLogger(__name__)

# Caps the cell size table, which is broadcast to every task, at about a million entries.
MAX_CENTROIDS = 1024


def pairs_by_summed_distance(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield all index pairs of two distance arrays in ascending order of their sum. The heap holds only the frontier."""
    rows, columns = (
        np.argsort(distances, kind="stable").tolist() for distances in (left, right)
    )
    row_distances = left[rows].tolist()
    column_distances = right[columns].tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row], columns[column]
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )
        if column + 1 < len(columns):
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )


@dataclass(frozen=True)
class _Quantiser:
    sphere: SphereProjection
    codebooks: tuple[np.ndarray, ...]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        codes_a, codes_b = map(
            nearest_centre,
            np.array_split(self.sphere.points(vectors), 2, axis=1),
            self.codebooks,
        )
        return codes_a * len(self.codebooks[1]) + codes_b

    def walk(
        self, query: np.ndarray, cell_sizes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield each non-empty cell, nearest first, with the total number of entries in the preceding cells."""
        distances = map(
            squared_distances,
            self.codebooks,
            np.array_split(self.sphere.query_point(query), 2),
        )
        offset, width = 0, len(self.codebooks[1])
        for code_a, code_b in pairs_by_summed_distance(*distances):
            if size := cell_sizes.item(cell := code_a * width + code_b):
                yield cell, offset
                offset += size


class Calibration(NamedTuple):
    """The number of ``candidates`` to rerank per query, and the resulting ``recall`` against brute force on a sample."""

    candidates: int
    recall: float


def _filter_nonzero_vectors(df: DataFrame, dimension: int | None = None) -> DataFrame:
    return filter_valid_vectors(df, dimension=dimension).filter(
        F.exists("vector", lambda x: x != 0)
    )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over ``vec_id, embedding`` rows; other columns are ignored.

    Rows are excluded, both as candidates and as queries, if their id is null or their vector is null, empty or
    zero, has a null or non-finite component, or does not match the candidates' most common dimension.
    """

    cells: Cells
    quantiser: Broadcast
    sizes: Broadcast

    @classmethod
    def build(
        cls,
        df: DataFrame,
        rows_per_cell: int = 32,
        training_rows: int = 20_000,
        segment_rows: int = SEGMENT_ROWS,
    ) -> "MultiIndex":
        """Fit the codebooks on at most ``training_rows`` vectors, and index every row."""
        collection = Collection.of(_filter_nonzero_vectors(df))
        num_centroids = min(
            MAX_CENTROIDS, 1 + math.isqrt(collection.count // rows_per_cell)
        )
        halves = np.array_split(collection.sample_points(training_rows), 2, axis=1)
        broadcast = df.sparkSession.sparkContext.broadcast
        quantiser = broadcast(
            _Quantiser(
                collection.sphere,
                tuple(k_means(half, num_centroids) for half in halves),
            )
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield *batch.columns, quantiser.value.cells_of(
                    as_matrix(batch["vector"])
                )

        assigned_df = map_batches(
            collection.vectors.drop("norm"),
            assign_cells,
            "vec_id long, vector array<double>, cell int",
        )
        cells = Cells.of(assigned_df, num_centroids**2, segment_rows)
        return cls(cells, quantiser, broadcast(cells.layout.sizes))

    def search(
        self, queries_df: DataFrame, k: int, num_candidates: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Each query probes whole cells until it has at least ``num_candidates`` entries (by default, the number
        chosen by :meth:`calibrate`), then reranks them using their original vectors. Ties are broken by the
        smaller id. Rows with the query's own id are excluded. Duplicate candidates are ranked separately, whereas
        queries are deduplicated by id, keeping the smallest vector. Returns no rows if either input is empty.
        """
        quantiser, cell_sizes = self.quantiser, self.sizes
        min_candidates = max(
            k + 1, num_candidates or self.calibrate(queries_df, k).candidates
        )

        def find_nearest_cells(query: np.ndarray, _min_score: None) -> np.ndarray:
            probes = takewhile(
                lambda probe: probe[1] < min_candidates,
                quantiser.value.walk(query, cell_sizes.value),
            )
            return np.array([cell for cell, _ in probes], np.int32)

        probes_df = self.cells.probes(
            deduplicate_queries(self._usable(queries_df)), find_nearest_cells
        )
        return rank_top_k(self.cells.hits(probes_df, k), k).drop("cell")

    def calibrate(
        self,
        queries_df: DataFrame,
        k: int,
        recall: float = 0.96,
        sample_size: int = 200,
    ) -> Calibration:
        """Find the minimum candidate count that achieves ``recall`` on a sample of at most ``sample_size`` queries.

        Ground-truth neighbours come from one brute-force pass over all entries. A neighbour is retrieved once
        the candidate count exceeds its depth, the number of entries scanned before the query reaches its cell.
        """
        quantiser, cell_sizes = self.quantiser, self.sizes
        valid_df = self._usable(queries_df)
        sample_df = deduplicate_queries(
            sample_by_hash(valid_df, valid_df.count(), sample_size)
        )
        all_probes_df = self.cells.probes(
            sample_df, lambda _query, _min_score: np.flatnonzero(cell_sizes.value)
        )
        ground_truth = rank_top_k(self.cells.hits(all_probes_df, k), k).groupBy(
            F.col("query_id").alias("vec_id")
        )

        def compute_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for query, cells in zip(
                    as_matrix(batch["vector"]), batch["cells"].to_pylist()
                ):
                    depth_by_cell, cell_iter = {}, quantiser.value.walk(
                        query, cell_sizes.value
                    )
                    for cell in cells:
                        while cell not in depth_by_cell:
                            depth_by_cell.update([next(cell_iter)])
                    yield ([depth_by_cell[cell] for cell in cells],)

        true_cells_df = ground_truth.agg(F.collect_list("cell").alias("cells")).join(
            sample_df, "vec_id"
        )
        depths = (
            map_batches(true_cells_df, compute_depths, "depth long")
            .toArrow()["depth"]
            .to_numpy()
        )
        if not len(depths):
            return Calibration(int(self.cells.layout.sizes.sum()), 1.0)
        min_candidates = 1 + int(np.quantile(depths, recall, method="inverted_cdf"))
        calibration = Calibration(
            min_candidates, float(np.mean(depths < min_candidates))
        )
        log.info(
            "%d candidates per query give a recall of %.3f on the sample", *calibration
        )
        return calibration

    def _usable(self, queries_df: DataFrame) -> DataFrame:
        return _filter_nonzero_vectors(
            queries_df, self.quantiser.value.sphere.dimension
        )
