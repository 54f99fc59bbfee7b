"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH banding.

Exact duplicates are collapsed first. Texts that share a band hash form a bucket, whose candidate pairs are
verified on their full n-gram sets. Each bucket is split into tiles of bounded size, and each tile is verified
as a matrix within one task, so pairs are only materialised as rows when explicitly requested.
Every match is counted, so the number of tiles for a group of n distinct near-duplicates is still O(n^2).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktime.llm.documents import nest_input_columns, doc_id, sanitised_text
from blocktime.llm.minhash import Banding, jaccard_matrix, ngram_set
from blocktime.llm.tasks import (
    Columns,
    as_matrix,
    map_batches,
    map_groups,
    split_batches_by_text_size,
)
from blocktime.operators.graphs import connected_components
from blocktime.runtime import broadcast_if_small, measure_size, staged

# A tile pairs two blocks. Each block holds about this many texts or n-grams, whichever limit is reached first.
TEXTS_PER_BLOCK = 512
_GRAMS_PER_BLOCK = 400_000

_TILE_KEYS = ("bucket", "low_block", "high_block")
_TEXT_BYTES_PER_BATCH = 4 << 20


def _text_key() -> Column:
    return F.unhex(F.md5(sanitised_text())).alias("text_key")


@dataclass(frozen=True)
class _Verifier:
    """Executor-side logic for computing MinHash signatures and verifying a tile's candidate pairs."""

    words_per_gram: int
    threshold: float
    banding: Banding

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            sets = self._sets(batch["text"])
            yield batch["doc_id"], batch["text_key"], list(map(len, sets)), list(
                map(self.banding.band_hashes, sets)
            )

    def _sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        return [ngram_set(text.as_py(), self.words_per_gram) for text in texts]

    def _verify(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tile's similarity matrix, a mask of all matches, and a mask of the matches it owns.

        To avoid double counting, each match is owned by the tile of its two blocks in the first colliding band.
        """
        similarity = jaccard_matrix(self._sets(tile["text"]))
        matches = similarity >= self.threshold
        block = tile["block"].to_numpy()
        owned = matches & (
            (block[:, None] != block) | (tile["low_block"][0] == tile["high_block"][0])
        )
        for hashes in as_matrix(tile["earlier_hashes"]).T:
            owned &= hashes[:, None] != hashes
        return similarity, matches, owned

    def pairs(self, tile: pa.Table) -> Columns:
        similarity, _, owned = self._verify(tile)
        return (
            *(
                tile["doc_id"].combine_chunks().take(indices)
                for indices in np.nonzero(owned)
            ),
            similarity[owned],
        )

    def summary(self, tile: pa.Table) -> Columns:
        """Return each matched node, the document matches this tile adds for it, and its smallest reachable node."""
        _, matches, owned = self._verify(tile)
        nodes = tile["node"].to_numpy()
        matches = matches | matches.T
        match_counts = np.einsum("ij,j->i", owned | owned.T, tile["copies"].to_numpy())
        roots = nodes.copy()
        unvisited = matches.any(axis=1)
        matched_indices = np.flatnonzero(unvisited)
        for start in matched_indices[np.argsort(nodes[matched_indices])]:
            frontier = [start] if unvisited[start] else []
            while len(frontier):
                roots[frontier], unvisited[frontier] = nodes[start], False
                frontier = np.flatnonzero(matches[frontier].any(axis=0) & unvisited)
        return (
            nodes[matched_indices],
            match_counts[matched_indices],
            roots[matched_indices],
        )


class JaccardJoin:
    """Self-join that matches rows of ``docs`` whose n-gram sets have a similarity of at least ``threshold``.

    Candidates are verified on 64-bit n-gram hashes to rule out false positives. A pair exactly at the threshold
    is found with probability ``recall``, and more similar pairs with higher probability. Matches per document
    are not capped. Texts are lowercased, split on whitespace and never truncated; a text shorter than an n-gram
    counts as one n-gram. Null and blank texts never match. Every row is a document, even with a null or
    duplicate id. Other columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        words_per_gram: int = 5,
        threshold: float = 0.8,
        recall: float = 0.9999,
        max_hashes: int = 128,
        texts_per_block: int = TEXTS_PER_BLOCK,
    ):
        self._docs = docs
        self._texts_per_block = texts_per_block
        self._verifier = _Verifier(
            words_per_gram, threshold, Banding.for_recall(threshold, recall, max_hashes)
        )

    def classes(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``class_id`` and ``n_links``.

        A class is a connected component of the match graph, identified by its smallest id. ``n_links`` counts
        the other documents that match this one directly, including exact duplicates.
        """
        return self._signed.join(
            self._linked_texts.drop("doc_id"), "text_key", "left"
        ).select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return one row per matching pair of distinct texts with ``left_id``, ``right_id`` and ``similarity``.

        Each text uses the smallest id among its exact duplicates. Note that n near-duplicates produce
        n * (n - 1) / 2 rows.
        """
        schema = "left_id long, right_id long, similarity double"
        return map_groups(
            self._tiles(), _TILE_KEYS, self._verifier.pairs, schema, order=["doc_id"]
        )

    def one_of_each_class(self) -> DataFrame:
        """Deduplicate to the document with the smallest id in each class, preserving all columns.

        If that id is duplicated, only one row is kept.
        """
        keep_flags = self._linked_texts.select(
            "text_key", "stays", F.col("doc_id").alias("least_id")
        )
        flagged = nest_input_columns(self._docs, doc_id(), _text_key()).join(
            measure_size(keep_flags).for_join(), "text_key", "left"
        )
        canonical = flagged.filter(
            F.col("stays") & F.col("doc_id").eqNullSafe(F.col("least_id"))
        )
        return (
            flagged.filter(F.col("stays").isNull())
            .union(canonical.dropDuplicates(["text_key"]))
            .select("row.*")
        )

    @cached_property
    def _signed(self) -> DataFrame:
        keyed_docs = self._docs.select(doc_id(), _text_key(), sanitised_text())
        schema = "doc_id long, text_key binary, grams long, hashes array<bigint>"
        return staged(map_batches(keyed_docs, self._verifier.sign, schema))

    @cached_property
    def _texts(self) -> DataFrame:
        """The distinct texts, each with a ``node`` id, its number of ``copies`` and their minimum ``doc_id``."""
        aggs = (F.min(name).alias(name) for name in ("doc_id", "grams", "hashes"))
        distinct = (
            self._signed.filter("grams > 0")
            .groupBy("text_key")
            .agg(F.count("*").alias("copies"), *aggs)
        )
        return staged(distinct.withColumn("node", F.monotonically_increasing_id()))

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the texts matching ``condition``."""
        n_texts = F.count_if(condition)
        n_grams = F.sum(F.when(condition, F.col("grams")))
        return F.least(
            n_texts,
            F.ceil(
                F.greatest(n_texts / self._texts_per_block, n_grams / _GRAMS_PER_BLOCK)
            ),
        )

    def _collisions(self) -> DataFrame:
        """Return one row per ``node`` and shared ``bucket``, with ``crowd`` set to a multi-block bucket's smallest node.

        Near-duplicates collide in most bands. Buckets with identical members are deduplicated to the earliest
        band, since no pair can have its first collision in a later one.
        """
        members = self._texts.select(
            "node", "grams", F.posexplode("hashes").alias("band", "bucket")
        )
        fingerprint = {
            "low": F.min("node"),
            "high": F.max("node"),
            "digest": F.bit_xor(F.xxhash64("node")),
        }
        group_id = F.when(self._blocks(F.lit(True)) > 1, F.min("node")).alias("crowd")
        buckets = (
            members.groupBy("bucket", "band")
            .agg(group_id, *(expr.alias(name) for name, expr in fingerprint.items()))
            .filter("low < high")
            .groupBy(*fingerprint)
            .agg(
                F.min_by("bucket", "band").alias("bucket"),
                F.min("crowd").alias("crowd"),
            )
            .drop(*fingerprint)
        )
        return staged(members.join(measure_size(staged(buckets)).for_join(), "bucket"))

    def _memberships(self) -> DataFrame:
        """Assign each ``node`` a ``block`` in each of its ``buckets``, to be compared with the first ``faces`` blocks.

        A large group of near-duplicates produces an almost identical bucket in every band. To avoid repeating
        comparisons, each text is assigned the smallest group id (``crowd``) among its buckets, and each group is
        verified once, in a synthetic band before all others. Within a bucket, texts with the smallest group id
        are then already verified (``acquainted``) and are only compared with the blocks of the remaining texts.
        """
        is_verified = F.col("acquainted")
        n_unverified_blocks = F.col("strange_blocks")
        salt = F.xxhash64("node")
        collisions = self._collisions().withColumn(
            "crowd", F.min("crowd").over(Window.partitionBy("node"))
        )
        groups = (
            collisions.dropna()
            .selectExpr("node", "grams", "-1 AS band", "xxhash64(crowd) AS bucket")
            .distinct()
        )
        members = staged(collisions.unionByName(groups, allowMissingColumns=True))
        min_group_ids = broadcast_if_small(
            members.dropna().groupBy("bucket").agg(F.min("crowd").alias("least"))
        )
        members = members.join(min_group_ids, "bucket", "left").withColumn(
            "acquainted", F.expr("(crowd = least) IS TRUE")
        )
        block_counts = self._blocks(~is_verified).alias("strange_blocks"), self._blocks(
            is_verified
        ).alias("acquainted_blocks")
        block = F.when(
            is_verified, n_unverified_blocks + F.pmod(salt, "acquainted_blocks")
        ).otherwise(F.pmod(salt, n_unverified_blocks))
        n_compared_blocks = F.when(is_verified, n_unverified_blocks).otherwise(
            n_unverified_blocks + F.col("acquainted_blocks")
        )
        assignment = F.struct(
            "bucket",
            "band",
            "crowd",
            block.alias("block"),
            n_compared_blocks.alias("faces"),
        )
        pending_buckets = broadcast_if_small(
            members.groupBy("bucket").agg(*block_counts).filter(n_unverified_blocks > 0)
        )
        return (
            members.join(pending_buckets, "bucket")
            .groupBy("node")
            .agg(F.collect_list(assignment).alias("buckets"))
        )

    def _tiles(self) -> DataFrame:
        """Replicate each text in a shared bucket to every tile that includes its block."""
        members = staged(self._texts.join(self._memberships(), "node"))
        member_keys = members.select(
            "text_key", F.zeroifnull("doc_id").alias("id_key"), "node"
        )
        # Including the id in the join key avoids skew from exact duplicates and leaves only repeated rows to drop.
        texts = (
            self._docs.select(
                _text_key(), F.zeroifnull(doc_id()).alias("id_key"), sanitised_text()
            )
            .join(measure_size(member_keys).for_join(), ["text_key", "id_key"])
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        hashes_with_group = F.array_prepend(
            "hashes", F.coalesce("crowd", -1 - F.col("node"))
        )
        return (
            texts.join(members, "node")
            .select("*", F.inline("buckets"))
            .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("faces") - 1)))
            .select(
                "bucket",
                F.least("block", "facing").alias("low_block"),
                F.greatest("block", "facing").alias("high_block"),
                F.slice(hashes_with_group, 1, F.col("band") + 1).alias(
                    "earlier_hashes"
                ),
                *("block", "node", "doc_id", "copies", "text"),
            )
        )

    @cached_property
    def _linked_texts(self) -> DataFrame:
        """Texts with a duplicate or match, with ``class_id``, ``n_links`` and a canonical-text flag (``stays``)."""
        summaries = staged(
            map_groups(
                self._tiles(),
                _TILE_KEYS,
                self._verifier.summary,
                "node long, partners long, root long",
            )
        )
        match_counts = summaries.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        components = connected_components(
            summaries.selectExpr("node AS source", "root AS target"), []
        )
        matched = staged(
            self._texts.join(match_counts.join(components, "node"), "node", "left")
            .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("partners"))
            .filter("n_links > 0")
            .select(
                "text_key",
                "doc_id",
                "n_links",
                F.coalesce("component", "node").alias("component"),
            )
        )
        first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("first")
        canonical = staged(
            matched.groupBy("component")
            .agg(first)
            .select("component", "first.doc_id", "first.text_key")
        )
        return staged(
            matched.join(
                canonical.toDF("component", "class_id", "leader"), "component"
            ).select(
                "text_key",
                "doc_id",
                "class_id",
                "n_links",
                (F.col("text_key") == F.col("leader")).alias("stays"),
            )
        )
