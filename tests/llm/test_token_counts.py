"""Tests for per-section token counts, validated against tokenizers library offsets for the same vocabulary."""

import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blocktime.llm import queries
from blocktime.llm.token_counts import (
    SENTENCE_END,
    AllocationRule,
    count_field_tokens,
    count_tokens,
    split_into_sections,
)
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, get_query_plan

COUNT_COLUMNS = (
    "doc_id",
    "section",
    "start",
    "end",
    "n_tokens",
    "n_inside",
    "n_crossing",
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir) -> Tokenizer:
    bpe_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    bpe_tokenizer.encode_special_tokens, bpe_tokenizer.post_processor = True, None
    return bpe_tokenizer


def compute_expected_counts(
    tokenizer: Tokenizer, doc_id: int | None, parts: list[str], rule: AllocationRule
) -> list[tuple]:
    boundaries = np.array([0, *accumulate(map(len, parts))])
    spans = np.array(tokenizer.encode("".join(parts)).offsets).reshape(-1, 2)
    overlap = (
        np.minimum(spans[:, 1:], boundaries[1:])
        - np.maximum(spans[:, :1], boundaries[:-1])
    ).clip(0)
    has_overlap = overlap > 0
    priority = {
        "first": has_overlap,
        "last": has_overlap * np.arange(1, len(boundaries)),
        "majority": overlap,
    }[rule]
    token_counts = np.bincount(priority.argmax(axis=1), minlength=len(parts))
    is_crossing = has_overlap.sum(axis=1) > 1
    columns = (
        boundaries[:-1],
        boundaries[1:],
        token_counts,
        has_overlap[~is_crossing].sum(axis=0),
        has_overlap[is_crossing].sum(axis=0),
    )
    return [
        (doc_id, section, *row)
        for section, row in enumerate(np.column_stack(columns).tolist())
    ]


def split_sentences(text: str | None) -> list[str]:
    return re.split(r"(?:(?<=[.!?] )|(?<=\n))(?!\Z)", text or "")


def test_counts_tokens_per_corpus_sentence_without_shuffle(
    spark, data_root, tokenizer, capsys
):
    data_dir = str(data_root / "sf0.001")
    docs = values(queries.read_documents(spark, data_dir), "doc_id", "text")
    expected = [
        row
        for doc_id, text in docs
        for row in compute_expected_counts(
            tokenizer, doc_id, split_sentences(text), "majority"
        )
    ]
    counts_df = queries.sentence_token_counts(spark, data_dir)
    assert (
        sorted(values(counts_df, *COUNT_COLUMNS)) == sorted(expected)
        and sum(row[-1] for row in expected) > 1000
    )
    assert "Exchange" not in get_query_plan(counts_df, capsys)


@pytest.mark.parametrize("rule", AllocationRule)
def test_boundary_crossing_tokens_follow_allocation_rule(spark, tokenizer, rule):
    parts = ["The in", "t", "", "ernational", " n", "o", " 東", "京👩", " th", "ere"]
    sections = F.array(*(F.struct(F.lit("part"), F.lit(len(part))) for part in parts))
    counts_df = count_tokens(documents(spark, [(1, "".join(parts))]), sections, rule)
    assert values(counts_df, *COUNT_COLUMNS) == compute_expected_counts(
        tokenizer, 1, parts, rule
    )


def test_counts_tokens_for_every_edge_case_document(odd_docs, tokenizer):
    expected = [
        row
        for doc_id, text in EDGE_CASE_ROWS
        for row in compute_expected_counts(
            tokenizer, doc_id, split_sentences(text), "majority"
        )
    ]
    counts_df = count_tokens(odd_docs, split_into_sections(SENTENCE_END, "sentence"))
    assert Counter(values(counts_df, *COUNT_COLUMNS)) == Counter(expected)


@pytest.mark.parametrize(
    ("sections", "expected"),
    [
        ("NULL", [(None, 0, 7)]),
        (
            "array(('a', 3), NULL, ('b', -2))",
            [("a", 0, 3), (None, 3, 3), ("b", 3, 3), (None, 3, 7)],
        ),
        ("array(('a', 99), ('b', 1))", [("a", 0, 7), ("b", 7, 7)]),
    ],
)
def test_invalid_sections_preserve_total_token_count(spark, sections, expected):
    counts_df = count_tokens(documents(spark, [(1, "one two")]), F.expr(sections))
    assert (
        values(counts_df, "name", "start", "end") == expected
        and sum(values(counts_df, "n_tokens")) == 2
    )


def test_allocates_tokens_of_concatenated_text_to_fields(spark):
    fields = {"label": F.col("lang"), "question": F.lit("Why"), "answer": F.col("text")}
    counts_df = count_field_tokens(
        documents(spark, [(1, "because of it")]), fields, separator=" "
    )
    assert values(counts_df, "name", "n_tokens", "n_crossing") == [
        ("label", 0, 1),
        ("question", 1, 2),
        ("answer", 3, 1),
    ]


def test_tokenizes_very_long_whitespace_run(spark):
    counts_df = count_tokens(
        documents(spark, [(1, " " * 1_500_000 + "a")]), F.lit(None)
    )
    assert values(counts_df, "n_tokens") == [1_500_000]


def test_empty_input_returns_no_rows(no_docs):
    assert count_tokens(
        no_docs, split_into_sections(SENTENCE_END, "sentence")
    ).isEmpty()
