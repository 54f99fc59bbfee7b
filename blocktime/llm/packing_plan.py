"""Bin packing on a histogram of lengths.

Pieces of the same length are interchangeable, so the plan only records how many sequences use each combination
of lengths. Plan size and planning time depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class Pattern(NamedTuple):
    """A packing pattern: piece counts by length (``contents``) and the number of ``sequences`` that use it."""

    contents: Counter[int]
    sequences: int


class _UnplacedPieces:
    """A multiset of the lengths of pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def shortest(self, excluded: list[int], above: int = 0) -> list[int]:
        """Return the lengths of up to three of the shortest pieces longer than ``above``, skipping ``excluded``."""
        return list(
            islice(
                self._pieces(
                    self.lengths[bisect_right(self.lengths, above) :], excluded
                ),
                3,
            )
        )

    def longest(self, excluded: list[int], max_length: int) -> int | None:
        return next(
            self._pieces(
                reversed(self.lengths[: bisect_right(self.lengths, max_length)]),
                excluded,
            ),
            None,
        )

    def _pieces(self, lengths: Iterable[int], excluded: list[int]) -> Iterator[int]:
        for length in lengths:
            yield from repeat(length, self.counts[length] - excluded.count(length))

    def take_all(self, contents: Counter[int]) -> Pattern:
        """Remove as many complete copies of ``contents`` as possible and return the resulting pattern."""
        num_sequences = min(
            self.counts[length] // count for length, count in contents.items()
        )
        for length, count in contents.items():
            self.counts[length] -= count * num_sequences
            if not self.counts[length]:
                self.lengths.remove(length)
        return Pattern(contents, num_sequences)


def _find_dominant_set(
    length: int, unplaced: _UnplacedPieces, capacity: int
) -> list[int] | None:
    """Find a set of up to three pieces that dominates all other feasible sets containing a piece of ``length``.

    Set A dominates set B if B's pieces can be grouped so that each group is no longer than a distinct piece
    of A. Swapping the groups with those pieces turns any optimal packing into one that contains A.
    """
    free_space = capacity - length

    def can_fit(pieces: list[int], count: int) -> bool:
        return len(pieces) >= count and sum(pieces[:count]) <= free_space

    second = unplaced.longest([length], free_space)
    if second is None:
        return [length]
    shortest = unplaced.shortest([length])
    if second == free_space or not can_fit(shortest, 2):
        return [length, second]
    if can_fit(shortest, 3):
        return None
    third = unplaced.longest([length, second], free_space - second)
    if third is not None:
        return (
            None
            if can_fit(unplaced.shortest([length], above=third), 2)
            else [length, second, third]
        )
    for candidate in unplaced.lengths[
        : bisect_right(unplaced.lengths, free_space // 2)
    ]:
        if unplaced.counts[candidate] > (candidate == length):
            if (
                candidate
                + (unplaced.longest([length, candidate], free_space - candidate) or 0)
                > second
            ):
                return None
    return [length, second]


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], Counter[int]]:
    """Return patterns guaranteed to appear in some optimal packing, and the histogram of the remaining pieces.

    This is the reduction of Martello and Toth ("Lower bounds and reduction procedures for the bin packing
    problem", 1990). Removing pieces only removes alternatives, so all copies of a dominant set are assigned
    at once. Passes repeat until no new dominant set is found.
    """
    unplaced = _UnplacedPieces(histogram)
    patterns = []
    while True:
        previous_count = len(patterns)
        for length in unplaced.lengths[::-1]:
            while unplaced.counts[length] and (
                dominant_set := _find_dominant_set(length, unplaced, capacity)
            ):
                patterns.append(unplaced.take_all(Counter(dominant_set)))
        if len(patterns) == previous_count:
            return patterns, +unplaced.counts


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Pack pieces longest first, each where it leaves the least free space. Identical sequences are updated in bulk."""
    bins: list[tuple[int, Pattern]] = []

    def get_free_space(entry: tuple[int, Pattern]) -> int:
        return entry[0]

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, length, key=get_free_space)
            free_space, pattern = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, Pattern(Counter(), remaining))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(pattern.sequences, remaining // per_sequence)
            remaining -= per_sequence * num_filled
            extended_pattern = Pattern(
                pattern.contents + Counter({length: per_sequence}), num_filled
            )
            insort(
                bins,
                (free_space - per_sequence * length, extended_pattern),
                key=get_free_space,
            )
            if pattern.contents and num_filled < pattern.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        Pattern(pattern.contents, pattern.sequences - num_filled),
                    ),
                    key=get_free_space,
                )
    return [pattern for _, pattern in bins]
