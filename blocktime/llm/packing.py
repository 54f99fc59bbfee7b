"""Best-fit packing of documents into training sequences. Only documents longer than a sequence are split."""

import logging
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktime.errors import JobSetupError
from blocktime.llm.documents import nest_input_columns, doc_id, sanitised_text
from blocktime.llm.packing_plan import (
    Pattern,
    pack_best_fit_decreasing,
    reduce_by_dominance,
)
from blocktime.llm.tasks import (
    Columns,
    map_batches,
    lengths_to_offsets,
    create_small_dataframe,
    split_batches_by_text_size,
)
from blocktime.llm.vocabulary import read_word_tokenizer, word_encoder
from blocktime.runtime import broadcast_if_small, checkpoint_reliably, staged

log = logging.getLogger(__name__)

SEQUENCE_TOKENS = 2048

# Larger batches benefit more from repeated words, but a worker needs about 15x the batch size in memory.
_TEXT_BYTES_PER_BATCH = 6 << 20
_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split the ids into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``token_bytes``
    (the ids as little-endian unsigned 32-bit integers). A null or empty text produces one piece containing only
    ``eos_token_id``. Rows with null or duplicate ids are kept; other columns are ignored.
    """
    if capacity < 1:
        raise JobSetupError("a sequence must hold at least one token")
    tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        read_word_tokenizer(docs_df.sparkSession, tokenizer_path)
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            encoded = word_encoder(tokenizer.value).encode_texts(batch["text"])
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(
                encoded.flatten().to_numpy(), offsets[1:], eos_token_id
            ).astype("<i4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            piece_lengths = np.minimum(
                capacity, doc_lengths[doc_indices] - piece_indices * capacity
            )
            token_bytes = [
                piece.tobytes()
                for piece in np.split(token_ids, np.cumsum(piece_lengths)[:-1])
            ]
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, piece_indices * capacity, piece_lengths, token_bytes

    schema = "doc_id long, piece int, start long, length long, token_bytes binary"
    return map_batches(
        docs_df.select(doc_id(), sanitised_text()), tokenize_and_split, schema
    )


def _generate_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_SCHEMA`` rows that map each piece length and rank range to sequence ids and offsets."""
    next_rank, sequence_id = Counter(), 0
    for contents, num_sequences in patterns:
        offset = 0
        for length, count in contents.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, sequence_id, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` with no gaps between pieces.

    The whole corpus is treated as one bin packing problem. Spark builds a length histogram of at most
    ``capacity`` rows, which is packed by dominance reduction followed by best-fit decreasing. Each piece is then
    joined to its slot by its rank among pieces of the same length. Ranks come from a sort within each partition
    and a running sum of the partition counts, so a skewed length (say, a third of all pieces) is never shuffled
    to a single partition. Pieces of equal length are placed in input order.

    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved. Both are null
    where ``length`` is null or not between 1 and ``capacity``. Empty input returns no rows.
    """
    length, rank = F.col("length"), F.col("rank")
    indexed_df = staged(
        nest_input_columns(
            pieces_df.drop("sequence_id", "offset"),
            F.when(length.between(1, capacity), length).alias("length"),
        )
        .sortWithinPartitions("length")
        .withColumns(
            {"task": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    counts_df = checkpoint_reliably(
        indexed_df.filter(length.isNotNull())
        .groupBy("task", "length")
        .agg(F.count("*").alias("pieces"), F.min("serial").alias("first_serial"))
    )
    dominant, remaining = reduce_by_dominance(
        dict(counts_df.groupBy("length").sum("pieces").collect()), capacity
    )
    best_fit = pack_best_fit_decreasing(remaining, capacity)
    sequence_counts = (
        sum(pattern.sequences for pattern in patterns)
        for patterns in (dominant, best_fit)
    )
    log.info(
        "%d sequences were fixed by dominance and %d best-fitted", *sequence_counts
    )

    # Safe to broadcast at any corpus size: a few patterns per length, each with fewer than sqrt(2 * capacity) lengths.
    slots_df = F.broadcast(
        create_small_dataframe(
            pieces_df.sparkSession, _generate_slots(dominant + best_fit), _SLOT_SCHEMA
        )
    )
    base_rank = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("pieces")
    shifts_df = broadcast_if_small(
        counts_df.select(
            "task", "length", (base_rank - F.col("first_serial")).alias("shift")
        )
    )
    slot_condition = (
        (length == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    return (
        indexed_df.join(shifts_df, ["task", "length"], "left")
        .withColumn("rank", F.col("serial") + F.col("shift"))
        .join(slots_df, slot_condition, "left")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * slot_length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``token_bytes``, ``doc_ids`` and their start ``offsets``."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_bytes"))
    ).alias("parts")
    sequence_bytes = F.aggregate(
        "parts.token_bytes", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", sequence_bytes, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "token_bytes", "doc_ids", "offsets")
    )
