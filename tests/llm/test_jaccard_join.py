"""Tests for the Jaccard similarity join, validated against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from blocktime.errors import JobSetupError
from blocktime.llm import queries
from blocktime.llm.jaccard_join import JaccardJoin
from blocktime.llm.minhash import Banding, jaccard_matrix, ngram_set
from blocktime.runtime import BROADCAST_LIMIT_SETTING, session_settings
from tests.builders import values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def word_ngrams(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force_similar_pairs(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    pairs = []
    for (left_id, left), (right_id, right) in combinations(
        [(doc_id, word_ngrams(text)) for doc_id, text in sorted(rows)], 2
    ):
        if min(len(left), len(right)) >= threshold * max(len(left), len(right)):
            overlap = len(left & right)
            pairs.append(
                (left_id, right_id, overlap / (len(left) + len(right) - overlap))
            )
    return [pair for pair in pairs if pair[2] >= threshold]


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    class_ids, link_counts = {doc_id: doc_id for doc_id, _ in rows}, Counter()
    for left_id, right_id, _ in brute_force_similar_pairs(rows):
        link_counts.update((left_id, right_id))
        target_id, source_id = sorted((class_ids[left_id], class_ids[right_id]))
        class_ids = {
            doc_id: target_id if class_id == source_id else class_id
            for doc_id, class_id in class_ids.items()
        }
    return sorted(
        (doc_id, class_id, link_counts[doc_id])
        for doc_id, class_id in class_ids.items()
    )


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Return near-duplicates, a chain with dissimilar ends, partial overlaps, and a pair exactly at the threshold."""
    near_duplicates = [
        replace_words(generate_text(120, 1), i, i * i % 120 if i % 3 else i)
        for i in range(70)
    ]
    chain = [
        " ".join(generate_text(400, 2).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    partial_overlaps = [
        f"{generate_text(60, 3)} {generate_text(25, seed)}" for seed in range(10, 40)
    ]
    boundary_cases = [
        " ".join(f"w{i}" for i in range(word_count)) for word_count in (14, 12, 10)
    ]
    return list(enumerate(near_duplicates + chain + partial_overlaps + boundary_cases))


@pytest.mark.parametrize(
    ("similarity", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.99)]
)
def test_banding_meets_target_recall_with_max_rows_and_min_bands(similarity, recall):
    banding = Banding.for_recall(similarity, recall, max_hashes=128)
    assert banding.bands * banding.rows <= 128 and banding.recall(similarity) >= recall
    assert Banding(banding.bands - 1, banding.rows).recall(similarity) < recall
    assert (
        Banding(128 // (banding.rows + 1), banding.rows + 1).recall(similarity) < recall
    )


def test_rejects_unreachable_recall():
    with pytest.raises(JobSetupError, match="cannot reach"):
        Banding.for_recall(0.1, 0.999999, max_hashes=16)


def test_band_collision_rate_matches_expected_probability():
    banding, collisions = Banding(24, 5), []
    for pair_id in range(400):
        texts = (
            " ".join(f"{pair_id}-{i}" for i in range(word_count))
            for word_count in (104, 84)
        )
        collisions.append(
            np.equal(*(banding.band_hashes(ngram_set(text, 5)) for text in texts))
        )
    assert (
        np.mean(collisions) == pytest.approx(0.8**5, abs=0.02)
        and np.any(collisions, axis=1).all()
    )


def test_jaccard_matrix_matches_brute_force(families):
    rows = families + [
        (len(families) + i, replace_words(generate_text(5000, 4), i)) for i in range(10)
    ]
    matrix = jaccard_matrix([ngram_set(text, 5) for _, text in rows])
    assert all(
        matrix[left_id, right_id] == similarity
        for left_id, right_id, similarity in brute_force_similar_pairs(rows, 0)
    )
    assert not np.tril(matrix).any()


def test_corpus_classes_and_link_counts_match_brute_force(spark, corpus_dir):
    expected = brute_force_classes(
        values(queries.read_documents(spark, corpus_dir), "doc_id", "text")
    )
    result_df = queries.near_duplicate_classes(spark, corpus_dir)
    assert sorted(values(result_df, "doc_id", "class_id", "n_links")) == expected


def test_counts_links_once_when_buckets_span_tiles_without_broadcast(spark, families):
    rows = families + [(1000 + i, families[i % 2][1]) for i in range(60)]
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        join = JaccardJoin(documents(spark, rows), texts_per_block=8)
        assert sorted(
            values(join.classes(), "doc_id", "class_id", "n_links")
        ) == brute_force_classes(rows)
        pairs = sorted(values(join.pairs(), "left_id", "right_id", "similarity"))
    assert pairs == brute_force_similar_pairs(families) and pairs[-1][2] == 0.8


def test_clusters_and_deduplicates_edge_case_documents(spark):
    extra_rows = [
        (9, replace_words(LONG_TEXT, *range(0, 5000, 10))),
        (10, " ".join(LONG_TEXT.split()[:40_000])),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, EDGE_CASE_ROWS + extra_rows + [(11, "THE very\nsame  row, twice")]
        )
    )
    join = JaccardJoin(docs)
    classes = values(join.classes(), "doc_id", "class_id", "n_links")
    duplicates = [
        (4, 4, 1),
        (9, 4, 1),
        (7, 7, 2),
        (7, 7, 2),
        (11, 7, 2),
        (0, 0, 1),
        (None, 0, 1),
    ]
    singletons = [(doc_id, doc_id, 0) for doc_id in (1, 2, 3, 5, 6, 7, None, -8, 10)]
    assert Counter(classes) == Counter(duplicates + singletons)
    deduplicated_df = join.one_of_each_class()
    assert Counter(values(deduplicated_df, "doc_id")) == Counter(
        [4, 7, 0] + [row[0] for row in singletons]
    )
    assert deduplicated_df.columns == docs.columns and set(
        values(deduplicated_df, "stays")
    ) == {"my stays"}


def test_empty_input_returns_no_rows(no_docs):
    join = JaccardJoin(no_docs)
    assert join.classes().isEmpty() and join.one_of_each_class().isEmpty()
