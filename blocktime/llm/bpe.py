"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary lookup table."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from blocktime.llm.documents import doc_id, sanitised_text
from blocktime.llm.tasks import (
    Columns,
    map_batches,
    lengths_to_offsets,
    create_small_dataframe,
    rebatch_by_group,
)
from blocktime.llm.vocabulary import read_word_tokenizer, word_encoder
from blocktime.runtime import staged

MAX_BROADCAST_WORDS = 500_000

# A word has at most one token id per byte, so this limit and the word count bound the broadcast size.
_MAX_BROADCAST_WORD_LENGTH = 32
_ITEMS_PER_ROW = 16
_DOCUMENTS_PER_BATCH = 256


def _split_words() -> Column:
    """Split ``text`` on spaces and newlines. Other whitespace is left for the tokenizer to drop."""
    return F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")


def _select_id_dtype(definition: str) -> np.dtype:
    """Return the narrowest token id dtype whose maximum value is unused and can serve as a placeholder."""
    return np.dtype(
        "<u2"
        if max(word_encoder(definition).tokenizer.get_vocab().values()) < 0xFFFF
        else "<u4"
    )


def _build_word_table(
    texts: DataFrame, definition: Broadcast, id_dtype: np.dtype
) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and packed ``ids``. Words are tokenized only here."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids = word_encoder(definition.value).encode_words(batch["word"])
            buffers = ids.offsets.to_numpy() * np.int32(
                id_dtype.itemsize
            ), ids.values.to_numpy().astype(id_dtype)
            packed = pa.Array.from_buffers(
                pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
            )
            yield batch["word"], batch["count"], packed

    word_counts = (
        texts.select(F.explode(_split_words()).alias("word")).groupBy("word").count()
    )
    return staged(
        map_batches(word_counts, encode_words, "word string, count long, ids binary")
    )


def _is_frequent(word_table: DataFrame, word_budget: int) -> Column:
    """Build a predicate matching up to ``word_budget`` of the most frequent short words, breaking ties by hash."""
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    frequency_bucket = F.floor(8 * F.log2("count")) * 16 + F.pmod(
        F.xxhash64("word"), F.lit(16)
    )
    for bucket, size in sorted(
        word_table.filter(is_short).groupBy(frequency_bucket).count().collect(),
        reverse=True,
    ):
        word_budget -= size
        if word_budget < 0:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _lookup_and_concat(
    df: DataFrame,
    items: Column,
    lookup: DataFrame,
    missing: bytes,
    finish: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Join each ``row``'s ``items`` to a bounded ``item, part`` lookup and concatenate the parts as ``joined``.

    Unmatched items map to ``missing`` and null items are skipped. A broadcast join preserves the order of a
    row's items, so they are reassembled without a shuffle. Passing a row to Python costs far more than a
    lookup, so consecutive items are chunked into one row, and their joins reuse the same broadcast.
    """
    slots = range(_ITEMS_PER_ROW)
    position = F.col("position")
    last_position = (F.zeroifnull(F.array_size("items")) / _ITEMS_PER_ROW).cast("int")
    chunks = (
        df.select("row", items.alias("items"))
        .withColumn("position", F.explode(F.sequence(F.lit(0), last_position)))
        .withColumns(
            {
                f"item_{slot}": F.get("items", position * _ITEMS_PER_ROW + slot)
                for slot in slots
            }
        )
    )
    for slot in slots:
        chunks = chunks.join(
            F.broadcast(lookup.toDF(f"item_{slot}", f"part_{slot}")),
            f"item_{slot}",
            "left",
        )
    defaults = (
        F.when(F.isnull(f"item_{slot}"), b"").otherwise(missing) for slot in slots
    )
    part = F.concat(
        *(F.coalesce(f"part_{slot}", default) for slot, default in zip(slots, defaults))
    ).alias("part")
    chunks = chunks.select(
        F.when(position == 0, F.col("row")).alias("row"), position, part
    )

    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table, offsets in rebatch_by_group(
            batches, lambda table: table["position"].to_numpy() == 0
        ):
            positions = table["position"].to_numpy()
            if np.any((np.diff(positions, prepend=-1) != 1) & (positions != 0)):
                raise RuntimeError(
                    "the join did not keep the items of a document in order"
                )
            parts_by_row = pa.ListArray.from_arrays(
                offsets, table["part"].combine_chunks()
            )
            yield table["row"].drop_null().combine_chunks(), finish(
                pc.binary_join(parts_by_row, b"")
            )

    schema = (
        StructType().add("row", df.schema["row"].dataType).add("joined", BinaryType())
    )
    return map_batches(chunks, concatenate, schema.toNullable())


def _compress_drafts(drafts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([compress(draft.as_buffer()) for draft in drafts], pa.binary())


def _fill_rare_word_ids(batch: pa.RecordBatch, id_dtype: np.dtype) -> Columns:
    """Replace the placeholders in each document's draft with its rare-word ids, which are sorted by position."""
    decompress = zstandard.ZstdDecompressor().decompress
    drafts = [decompress(draft.as_buffer()) for draft in batch["draft"]]
    draft_ids = np.frombuffer(b"".join(drafts), id_dtype)
    rare_ids = batch["rare"].flatten()
    is_placeholder = draft_ids == np.iinfo(id_dtype).max
    widths = np.ones(len(draft_ids), np.int32)
    widths[is_placeholder] = pc.binary_length(rare_ids).to_numpy() // id_dtype.itemsize
    ids = np.repeat(draft_ids, widths).astype("<i4")
    ids[np.repeat(is_placeholder, widths)] = np.frombuffer(
        b"".join(rare_ids.to_numpy(zero_copy_only=False)), id_dtype
    )
    offsets = lengths_to_offsets(widths)[
        lengths_to_offsets([len(draft) // id_dtype.itemsize for draft in drafts])
    ]
    token_bytes = [part.tobytes() for part in np.split(ids, offsets[1:-1])]
    return batch["doc_id"], pa.ListArray.from_arrays(offsets, ids), token_bytes


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Encode each document as ``token_ids`` and ``token_bytes`` (little-endian unsigned 32-bit integers).

    The ids match the tokenizers library without added special tokens, truncation or padding. Spark splits the
    texts into words, each distinct word in the corpus is encoded once, and the ids are joined back by
    position. Up to ``broadcast_words`` frequent words are broadcast-joined to build a draft: a compressed
    partial encoding with a placeholder for each remaining word. The placeholders are filled by a shuffle
    join, which has no hot keys because the frequent words are excluded.

    Each input row produces one output row, even if its id is null or duplicated. Null or blank text produces
    no token ids, and text of any length is encoded in full. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_word_tokenizer(docs.sparkSession, tokenizer_path)
    )
    id_dtype = _select_id_dtype(definition.value)
    texts = docs.select(doc_id(), sanitised_text())
    word_table = _build_word_table(texts, definition, id_dtype)
    is_frequent = _is_frequent(word_table, broadcast_words)
    frequent, rare = (
        word_table.filter(predicate).select("word", "ids")
        for predicate in (is_frequent, ~is_frequent)
    )

    # The text hash distinguishes documents that share an id, and the id prevents skew from duplicate texts.
    join_keys = {"id_key": F.zeroifnull("doc_id"), "text_key": F.xxhash64("text")}
    keyed_texts = texts.withColumns(join_keys)
    rare_by_document = staged(
        keyed_texts.select(
            *join_keys, F.posexplode(_split_words()).alias("position", "word")
        )
        .join(F.broadcast(frequent.select("word")), "word", "left_anti")
        .join(rare, "word")
        .groupBy(*join_keys)
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
                "rare"
            )
        )
    )
    rows = keyed_texts.select(F.struct("doc_id", *join_keys).alias("row"), "text")
    drafts = _lookup_and_concat(
        rows,
        _split_words(),
        frequent,
        missing=b"\xff" * id_dtype.itemsize,
        finish=_compress_drafts,
    )
    combined = drafts.select("row.*", F.col("joined").alias("draft")).join(
        rare_by_document, list(join_keys), "left"
    )

    def fill_placeholders(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                yield _fill_rare_word_ids(
                    batch.slice(start, _DOCUMENTS_PER_BATCH), id_dtype
                )

    schema = "doc_id long, token_ids array<int>, token_bytes binary"
    return map_batches(
        combined.select("doc_id", "draft", "rare"), fill_placeholders, schema
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace ``token_ids`` with decoded ``text``, matching the tokenizers library with special tokens kept.

    Ids are broadcast-joined to the vocabulary, whose size is bounded by the tokenizer file; there is no shuffle.
    Tokens are space-separated and keep their end-of-word suffixes. Null and unknown ids are skipped, and a null or
    empty list decodes to an empty string. All rows and other columns are preserved; existing ``text`` is overwritten.
    """
    spark = encoded.sparkSession
    vocabulary = word_encoder(
        read_word_tokenizer(spark, tokenizer_path)
    ).tokenizer.get_vocab()
    prefixed_tokens = (
        (token_id, f" {token}".encode()) for token, token_id in vocabulary.items()
    )
    token_lookup = create_small_dataframe(
        spark, prefixed_tokens, "id int, piece binary"
    )
    # A placeholder preserves the position of the text column and keeps the struct from being empty.
    passthrough = F.struct("*").withField("text", F.lit(True)).dropFields("token_ids")
    rows = encoded.select(passthrough.alias("row"), "token_ids")
    decoded = _lookup_and_concat(
        rows, F.col("token_ids"), token_lookup, missing=b"", finish=_strip_first_byte
    )
    return decoded.select(
        F.col("row").withField("text", F.col("joined").cast("string")).alias("row")
    ).select("row.*")


def _strip_first_byte(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts, 0, 1, b"")
