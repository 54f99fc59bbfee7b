"""Tests for sequence packing, validated against exhaustive search, per-piece best fit and the tokenizers library."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from blocktime.llm import queries
from blocktime.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from blocktime.llm.packing_plan import (
    Pattern,
    pack_best_fit_decreasing,
    reduce_by_dominance,
)
from blocktime.llm.tasks import create_small_dataframe
from blocktime.runtime import BROADCAST_LIMIT_SETTING, session_settings
from tests.builders import collect_records, values
from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns

CAPACITY = 30


@cache
def fewest_sequences(lengths: tuple[int, ...], room: int = 0) -> int:
    def count_if_packed_next(i: int) -> int:
        needs_new_sequence = lengths[i] > room
        return needs_new_sequence + fewest_sequences(
            lengths[:i] + lengths[i + 1 :],
            (CAPACITY if needs_new_sequence else room) - lengths[i],
        )

    return min(map(count_if_packed_next, range(len(lengths))), default=0)


def count_pieces(patterns: list[Pattern]) -> Counter:
    return sum(
        (
            piece_counts
            for piece_counts, num_sequences in patterns
            for _ in range(num_sequences)
        ),
        Counter(),
    )


def get_sequence_lengths(patterns: list[Pattern]) -> list[int]:
    return sorted(
        sum(piece_counts.elements())
        for piece_counts, num_sequences in patterns
        for _ in range(num_sequences)
    )


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        values(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(4, 22) | st.integers(1, CAPACITY), max_size=9))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    patterns, remaining = reduce_by_dominance(Counter(lengths), CAPACITY)
    assert count_pieces(patterns) + remaining == Counter(lengths) and all(
        load <= CAPACITY for load in get_sequence_lengths(patterns)
    )
    num_sequences = len(get_sequence_lengths(patterns)) + fewest_sequences(
        tuple(sorted(remaining.elements()))
    )
    assert num_sequences == fewest_sequences(tuple(sorted(lengths)))


def test_dominance_reduction_packs_singles_pairs_and_triples_in_bulk():
    patterns, remaining = reduce_by_dominance(
        {100: 10**9, 70: 5, 30: 5, 40: 3, 31: 3, 28: 3}, 100
    )
    assert [
        (sorted(piece_counts.elements()), num_sequences)
        for piece_counts, num_sequences in patterns[:2]
    ] == [
        ([100], 10**9),
        ([30, 70], 5),
    ]
    assert reduce_by_dominance({40: 1, 31: 1, 28: 1}, 100) == (
        [Pattern(Counter([40, 31, 28]), 1)],
        Counter(),
    )
    assert 70 not in remaining


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    patterns = pack_best_fit_decreasing(Counter(lengths), CAPACITY)
    assert get_sequence_lengths(patterns) == sorted(loads) and count_pieces(
        patterns
    ) == Counter(lengths)


def test_corpus_pieces_match_reference_tokenizer_and_pack_near_optimally(
    spark, corpus_dir, word_tokenizer
):
    doc_ids, texts = zip(
        *values(queries.read_documents(spark, corpus_dir), "doc_id", "text")
    )
    expected = []
    for doc_id, encoding in zip(
        doc_ids, word_tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        tokens = np.array([*encoding.ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(tokens), 2048)):
            piece = tokens[start : start + 2048]
            expected.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes()))
            )
    packed_df = queries.packed_pieces(spark, corpus_dir)
    assert sorted(
        values(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    ) == sorted(expected)
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= 2 + sum(row[3] for row in expected) / 2048
    )


def test_edge_case_documents_round_trip_through_packing(odd_docs, word_tokenizer):
    packed_df = pack_pieces(tokenize_into_pieces(odd_docs, capacity=64), capacity=64)
    count_gapless_sequences(packed_df, 64)
    actual = Counter()
    for sequence in collect_records(assemble_sequences(packed_df)):
        pieces = np.split(
            np.frombuffer(sequence["token_bytes"], "<u4"), sequence["offsets"][1:]
        )
        actual.update(
            zip(sequence["doc_ids"], (tuple(piece.tolist()) for piece in pieces))
        )
    encoded = [
        (doc_id, (*word_tokenizer.encode(text or "").ids, 0))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_preserves_columns_and_leaves_invalid_lengths_unassigned_without_broadcast(
    spark,
):
    lengths = [3] * 900 + [7] * 900 + [None, 0, 11]
    pieces_df = with_conflicting_columns(
        create_small_dataframe(spark, zip(lengths), "length long").repartition(5)
    )
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        packed_df = pack_pieces(pieces_df, capacity=10)
        assert (
            count_gapless_sequences(packed_df.dropna(subset="sequence_id"), 10) == 900
        )
    assert Counter(values(packed_df.filter("offset IS NULL"), "length")) == Counter(
        [None, 0, 11]
    )
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"] and set(
        values(packed_df, "rank")
    ) == {"my rank"}


def test_empty_input_returns_no_sequences(no_docs):
    assert assemble_sequences(pack_pieces(tokenize_into_pieces(no_docs))).isEmpty()
