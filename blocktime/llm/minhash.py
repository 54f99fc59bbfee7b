"""Word n-gram hashing, MinHash LSH banding, and exact pairwise Jaccard similarity for a bounded number of sets."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from blocktime.errors import JobSetupError

# Odd 64-bit constants that mix bits well.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

_GRAMS_PER_BATCH = 2048
_RARE_GRAM_THRESHOLD = 8


def ngram_set(text: str, ngram_size: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's word n-grams, after lowercasing and splitting on whitespace.

    A text with fewer than ``ngram_size`` words produces a single n-gram of all its words. A blank text produces none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    window_size = min(ngram_size, len(word_hashes))
    ngrams = word_hashes[: len(word_hashes) - window_size + 1]
    for offset in range(1, window_size):
        ngrams = (ngrams ^ (ngrams >> 29)) * _HASH_MULTIPLIERS[0] + word_hashes[
            offset : offset + len(ngrams)
        ]
    ngrams = np.sort(ngrams)
    return np.append(ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]])


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are a candidate pair if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band (fewest false positives) that achieve ``recall`` at exactly ``similarity``."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise JobSetupError(
                "the similarity and the recall must lie between 0 and 1"
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(similarity) >= recall:
                min_bands = (
                    1
                    if similarity == 1
                    else math.log1p(-recall) / math.log1p(-(similarity**rows))
                )
                return cls(math.ceil(min_bands), rows)
        raise JobSetupError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {similarity}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(0).integers(
                2**32, size=(self.bands * self.rows, 1), dtype=np.uint32
            )
            | 1
        )

    def band_hashes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one hash per band. Each hash includes the band index, so it can serve as a bucket key on its own."""
        keys = ngrams.astype(np.uint32)
        signature = np.full(self.bands * self.rows, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _GRAMS_PER_BATCH):
            signature = np.minimum(
                signature,
                (self._multipliers * keys[start : start + _GRAMS_PER_BATCH]).min(
                    axis=1
                ),
            )
        hashes = np.arange(1, self.bands + 1, dtype=np.uint64) * _HASH_MULTIPLIERS[0]
        for row in signature.reshape(self.rows, self.bands):
            hashes = (hashes ^ (hashes >> 31) ^ row) * _HASH_MULTIPLIERS[1]
        return hashes.view(np.int64)


def jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise Jaccard similarities of non-empty sets as a strictly upper triangular matrix.

    Rare n-grams are counted pair by pair, and common ones with a matrix product. This keeps the cost low
    both for near-duplicates, which share most n-grams, and for texts that only share a passage.
    """
    sizes = np.array(list(map(len, sets)))
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    ngram_ids = np.cumsum(np.append(False, ngrams[1:] != ngrams[:-1]))
    doc_freq = np.bincount(ngram_ids)[ngram_ids]
    overlap = np.zeros((len(sets), len(sets)))

    is_rare = (doc_freq > 1) & (doc_freq <= _RARE_GRAM_THRESHOLD)
    rare_ngram_ids = ngram_ids[is_rare]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, min(_RARE_GRAM_THRESHOLD, len(sets))):
        is_match = rare_ngram_ids[lag:] == rare_ngram_ids[:-lag]
        np.add.at(
            overlap.reshape(-1),
            rare_set_ids[:-lag][is_match] * len(sets) + rare_set_ids[lag:][is_match],
            1.0,
        )

    is_common = doc_freq > _RARE_GRAM_THRESHOLD
    columns = np.unique(ngram_ids[is_common], return_inverse=True)[1]
    common_set_ids = set_ids[is_common]
    for start in range(0, columns.max(initial=-1) + 1, _GRAMS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _GRAMS_PER_BATCH]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[common_set_ids[batch], columns[batch] - start] = 1
        overlap += incidence @ incidence.T

    for index, row in enumerate(overlap):
        row[: index + 1] = 0
        row /= sizes[index] + sizes - row
    return overlap
