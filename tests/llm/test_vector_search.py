"""Tests for the MultiIndex and PivotIndex vector indexes, validated against brute-force search."""

import math
from itertools import product

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from blocktime.llm import queries, queries_sql
from blocktime.llm.multi_index import MultiIndex, pairs_by_summed_distance
from blocktime.llm.pivot_index import PivotIndex, quantise
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    clustered_vectors,
    embeddings,
    brute_force_neighbours,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")

INVALID_VECTOR_ROWS = [
    (90, None),
    (91, []),
    (92, [1.0, None]),
    (93, [math.nan, 1.0]),
    (94, [1.0, math.inf]),
    (95, [1.0, 2.0, 3.0]),
    (96, [1e300, 1e300]),
    (None, [1.0, 1.0]),
]


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_yields_each_pair_once_ordered_by_summed_distance():
    row_distances = np.array([3.0, 0.0, 3.0, 1.5])
    column_distances = np.array([2.0, 0.5, 4.0])
    pairs = list(pairs_by_summed_distance(row_distances, column_distances))
    sums = [row_distances[row] + column_distances[column] for row, column in pairs]
    assert sums == sorted(sums) and sorted(pairs) == list(product(range(4), range(3)))


def test_approximate_neighbours_have_exact_scores_and_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = values(queries.read_embeddings(spark, data_dir), "vec_id", "embedding")
    actual = sorted(
        values(queries.approximate_neighbours(spark, data_dir), *RESULT_COLUMNS)
    )
    vectors = dict(rows)
    expected = brute_force_neighbours(rows, range(0, len(rows), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        abs(score - np.dot(vectors[query_id], vectors[vec_id])) < 1e-14
        for query_id, _, vec_id, score in actual
    )


def test_calibrated_search_reaches_recall_on_held_out_queries_with_few_candidates(
    spark,
):
    rows = list(enumerate(clustered_vectors(6000).tolist()))
    embeddings_df = embeddings(spark, rows)
    index = MultiIndex.build(embeddings_df, training_rows=1000, segment_rows=500)
    calibration = index.calibrate(embeddings_df.filter("vec_id % 20 = 1"), k=10)
    assert calibration.recall >= 0.96 and calibration.candidates < len(rows) / 4
    actual = values(
        index.search(
            embeddings_df.filter("vec_id % 20 = 0"), 10, calibration.candidates
        ),
        *RESULT_COLUMNS,
    )
    assert (
        recall(actual, brute_force_neighbours(rows, range(0, len(rows), 20), 10)) >= 0.9
    )


def test_exact_neighbours_match_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_root / "sf0.1" / "embeddings.parquet")
        ).create_view("embeddings")
        expected = connection.sql(queries_sql.EXACT_NEIGHBOURS).to_arrow_table()
    assert_same_rows(
        queries.exact_neighbours(spark, str(data_root / "sf0.1")), expected
    )


def test_bounds_prune_most_vectors_and_preserve_ties_with_many_duplicates(spark):
    vectors = np.floor(4 * clustered_vectors(4500)).astype(int)
    vectors[::3], vectors[50] = vectors[0], 0
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = embeddings(spark, rows, "bigint")
    index = PivotIndex.build(embeddings_df, training_rows=1000, segment_rows=300)
    expected = brute_force_neighbours(rows, range(0, len(rows), 50), 3)
    assert (
        sorted(
            values(
                index.search(embeddings_df.filter("vec_id % 50 = 0"), 3),
                *RESULT_COLUMNS,
            )
        )
        == expected
    )

    query_thresholds = [
        (vectors[query_id], score)
        for query_id, rank, _, score in expected
        if rank == 3 and query_id % 3
    ]
    candidate_cells = [
        index.directory.value.annuli(query, min_score, range(len(rows)))
        for query, min_score in query_thresholds
    ]
    assert (
        np.median([index.cells.layout.sizes[cells].sum() for cells in candidate_cells])
        < len(rows) / 2
    )
    assert max(values(index.cells.entries.groupBy("segment").count(), "count")) < 400


def test_finds_neighbours_when_duplicates_span_an_entire_search_pass(spark):
    unique_vectors = np.floor(256 * clustered_vectors(1000)).astype(int)
    rows = list(enumerate(unique_vectors.tolist() + unique_vectors[:8].tolist() * 1100))
    embeddings_df = embeddings(spark, rows, "bigint")
    index = PivotIndex.build(embeddings_df)
    directory = index.directory.value
    second_pass = range(64, 1024)
    query_ids = [
        vec_id
        for vec_id, query in enumerate(unique_vectors)
        if not len(directory.annuli(query, None, second_pass))
    ]
    actual = values(
        index.search(embeddings_df.filter(F.col("vec_id").isin(query_ids)), 1),
        *RESULT_COLUMNS,
    )
    expected = brute_force_neighbours(rows, query_ids, 1)
    assert (
        query_ids and sorted(actual) == expected
    ), f"{len(set(expected) - set(actual))} of {len(expected)} neighbours lost"


@pytest.mark.parametrize(
    ("index_type", "zero"), [(MultiIndex, []), (PivotIndex, [(5, [0.0, 0.0])])]
)
def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, index_type, zero):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [0.5, 2.0]),
        (2, [0.5, 2.0]),
        (2, [0.5, 2.0]),
        (-4, [-3.0, -1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*valid_rows, (5, [0.0, 0.0]), *INVALID_VECTOR_ROWS])
    )
    result_df = index_type.build(embeddings_df).search(embeddings_df, k=10)
    assert sorted(values(result_df, *RESULT_COLUMNS)) == brute_force_neighbours(
        valid_rows + zero, dict(valid_rows + zero), 10
    )


@pytest.mark.parametrize("index_type", [MultiIndex, PivotIndex])
def test_empty_index_or_query_set_returns_no_rows(spark, index_type):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [2.0])])
    assert index_type.build(empty_df).search(single_row_df, k=3).isEmpty()
    assert index_type.build(single_row_df).search(empty_df, k=3).isEmpty()


def test_quantise_rounds_down_and_returns_null_for_unrepresentable_values(spark):
    embeddings_df = embeddings(
        spark, [(1, [0.5, -0.001, None, math.nan, -math.inf, 1e30])]
    )
    assert values(embeddings_df, quantise(F.col("embedding"), 256)) == [
        [128, -1, None, None, None, None]
    ]
