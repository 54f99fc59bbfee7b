"""Count tokens per field or section by tokenizing each full document once.

Tokenizing sections separately would change the tokens at their boundaries, so totals would not match model input.
"""

import base64
from collections.abc import Iterator, Mapping
from enum import StrEnum
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.llm.documents import doc_id, sanitised_text
from blocktime.llm.tasks import (
    Columns,
    map_batches,
    lengths_to_offsets,
    split_batches_by_text_size,
)
from blocktime.llm.vocabulary import BYTE_BPE_RANKS, read_tokenizer_file

# The standard byte-level BPE split pattern. Long whitespace is matched in chunks to limit regex stack usage.
_SPLIT_PATTERN = r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"

LINE_END = r"\n"
SENTENCE_END = r"[.!?] |\n"

_TEXT_BYTES_PER_BATCH = 1 << 20
_SCHEMA = "doc_id long, section int, name string, start long, end long, n_tokens long, n_inside long, n_crossing long"


class AllocationRule(StrEnum):
    """How to allocate a token that spans multiple sections."""

    FIRST = "first"
    LAST = "last"
    # The section with the largest character overlap; ties go to the earliest section.
    MAJORITY = "majority"


def split_into_sections(end_pattern: str, name: str) -> Column:
    """Build sections for :func:`count_tokens` by splitting ``text`` after each match of a bounded-length pattern."""
    parts = F.split(sanitised_text(), rf"(?<={end_pattern})(?!\z)")
    return F.transform(
        parts,
        lambda part: F.struct(
            F.lit(name).alias("name"), F.length(part).alias("length")
        ),
    )


def count_field_tokens(
    df: DataFrame,
    fields: Mapping[str, Column],
    separator: str = "\n",
    **options: AllocationRule | str,
) -> DataFrame:
    """Concatenate the named ``fields`` with ``separator`` and run :func:`count_tokens` with one section per field.

    Each separator belongs to the preceding field, and null fields are treated as empty.
    """
    suffixes = [separator] * (len(fields) - 1) + [""]
    parts = [
        F.concat_ws("", value.cast("string"), F.lit(suffix))
        for value, suffix in zip(fields.values(), suffixes)
    ]
    sections = F.array(
        *(F.struct(F.lit(name), F.length(part)) for name, part in zip(fields, parts))
    )
    docs = df.select(
        doc_id(), F.concat(*parts).alias("text"), sections.alias("sections")
    )
    return count_tokens(docs, F.col("sections"), **options)


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: AllocationRule = AllocationRule.MAJORITY,
    ranks_path: str | None = None,
) -> DataFrame:
    """Return one row per document and section, with the ``n_tokens`` allocated to it by ``rule``.

    ``sections`` is an array of consecutive ``(name, length)`` entries from the start of ``text``, in code
    points. ``ranks_path`` points to a tiktoken rank file. Token character spans are interval-joined to the
    sections within the task that encoded them, so no shuffle is required. Each row also has the ``section``
    index, its ``start`` and exclusive ``end``, and counts of fully contained (``n_inside``) and partially
    overlapping (``n_crossing``) tokens. A document's ``n_tokens`` sum to exactly its total token count.

    Sections are truncated at the end of the text, null or negative lengths are treated as 0, and any text after
    the last section forms an extra unnamed section. Every input row yields at least one output row, even with
    a null or empty text or a null or duplicate id. Texts are never truncated. Other columns are ignored.
    """
    spark, rule = docs.sparkSession, AllocationRule(rule)
    broadcast_ranks = spark.sparkContext.broadcast(
        read_tokenizer_file(spark, ranks_path, BYTE_BPE_RANKS)
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            yield _count_batch_tokens(batch, broadcast_ranks.value, rule)

    parts = F.coalesce(
        sections.cast("array<struct<name: string, length: bigint>>"), F.array()
    )
    tail = F.struct(
        F.lit(None).cast("string").alias("name"), F.lit(2**31).alias("length")
    )
    return map_batches(
        docs.select(
            doc_id(), sanitised_text(), F.array_append(parts, tail).alias("parts")
        ),
        count_batches,
        _SCHEMA,
    )


def _count_batch_tokens(
    batch: pa.RecordBatch, ranks: str, rule: AllocationRule
) -> Columns:
    """Count tokens per section with a single sorted interval join over the batch's concatenated texts."""
    text_lengths = pc.utf8_length(batch["text"]).to_numpy()
    sections = batch["parts"].flatten()
    sections_per_doc = pc.list_value_length(batch["parts"]).to_numpy()
    doc_idx = np.repeat(np.arange(len(batch)), sections_per_doc)
    first_section = lengths_to_offsets(sections_per_doc)[doc_idx]
    section_idx = np.arange(len(doc_idx)) - first_section
    offsets = lengths_to_offsets(
        pc.struct_field(sections, "length").fill_null(0).to_numpy().clip(0, 2**31)
    )
    start, end = (
        np.minimum(bound - offsets[first_section], text_lengths[doc_idx])
        for bound in (offsets[:-1], offsets[1:])
    )
    doc_start = lengths_to_offsets(text_lengths)[doc_idx]
    counts = _allocate_tokens(
        *_compute_token_spans(batch["text"].to_pylist(), ranks),
        doc_start + start,
        doc_start + end,
        rule,
    )
    is_empty_tail = (
        (section_idx == sections_per_doc[doc_idx] - 1)
        & (section_idx > 0)
        & (start == end)
    )
    output_idx = np.flatnonzero(~is_empty_tail)
    names = pc.struct_field(sections, "name")
    return [
        column.take(output_idx)
        for column in (
            batch["doc_id"].take(doc_idx),
            section_idx,
            names,
            start,
            end,
            *counts,
        )
    ]


@lru_cache(maxsize=1)
def _load_encoding(ranks: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Return the tokenizer and each token's byte length, indexed by token id."""
    vocab = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, ranks.splitlines())
    }
    byte_lengths = np.zeros(max(vocab.values()) + 1, np.int32)
    byte_lengths[list(vocab.values())] = list(map(len, vocab))
    return (
        tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=vocab, special_tokens={}
        ),
        byte_lengths,
    )


def _compute_token_spans(texts: list[str], ranks: str) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets in the concatenated texts, including partially covered characters."""
    encoding, byte_lengths = _load_encoding(ranks)
    byte_offsets = lengths_to_offsets(
        byte_lengths[np.concatenate([encoding.encode_to_numpy(text) for text in texts])]
    )
    is_char_start = np.frombuffer("".join(texts).encode(), np.uint8) & 0xC0 != 0x80
    cumulative_chars = np.cumsum(is_char_start, dtype=np.int32)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _allocate_tokens(
    token_start: np.ndarray,
    token_end: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    rule: AllocationRule,
) -> list[np.ndarray]:
    """Return per-section counts of allocated, fully contained and boundary-crossing tokens."""
    first = np.searchsorted(end, token_start, side="right")
    is_crossing = token_end > end[first]
    n_inside = np.bincount(first[~is_crossing], minlength=len(end))

    token_start = token_start[is_crossing]
    token_end = token_end[is_crossing]
    first = first[is_crossing]
    last = np.searchsorted(end, token_end)
    pair_offsets = lengths_to_offsets(last - first + 1)
    token_idx = np.repeat(np.arange(len(first)), last - first + 1)
    section_idx = first[token_idx] + np.arange(len(token_idx)) - pair_offsets[token_idx]
    overlap = np.minimum(token_end[token_idx], end[section_idx]) - np.maximum(
        token_start[token_idx], start[section_idx]
    )
    majority = section_idx[np.lexsort((-overlap, token_idx))[pair_offsets[:-1]]]

    assigned = {
        AllocationRule.FIRST: first,
        AllocationRule.LAST: last,
        AllocationRule.MAJORITY: majority,
    }[rule]
    n_assigned, n_crossing = (
        np.bincount(indices, minlength=len(end))
        for indices in (assigned, section_idx[overlap > 0])
    )
    return [n_inside + n_assigned, n_inside, n_crossing]
