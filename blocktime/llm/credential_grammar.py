"""Probabilistic automata for credential formats, learned by merging the states of a prefix tree.

Implements ALERGIA (Carrasco and Oncina, 1994). Transitions are keyed by character class, and each state
also counts individual characters, so fixed prefixes stay literal while random segments become loops.
"""

import math
import string
from collections import Counter
from collections.abc import Collection, Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
_CLASS_BY_CHAR = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}

ALPHABET = "".join(_CHAR_CLASSES)
_END_SYMBOL = ""


@dataclass(eq=False, slots=True)
class _State:
    """An automaton state with counts per character and end symbol, and the next state per character class."""

    counts: Counter[str] = field(default_factory=Counter)
    moves: dict[str, "_State"] = field(default_factory=dict)

    def class_counts(self) -> Counter[str]:
        return Counter(
            {
                char_class: sum(self.counts[char] for char in char_class)
                for char_class in self.moves
            }
        )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            state.counts[char] += 1
            state = state.moves.get(_CLASS_BY_CHAR[char]) or state.moves.setdefault(
                _CLASS_BY_CHAR[char], _State()
            )
        state.counts[_END_SYMBOL] += 1
    return root


def _are_compatible(state: _State, candidate: _State, significance: float) -> bool:
    """Return whether the frequencies of two states and their successors agree within the Hoeffding bound."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(state, candidate)]
    while stack:
        left, right = stack.pop()
        n_left, n_right = left.counts.total(), right.counts.total()
        tolerance = bound_factor * (n_left**-0.5 + n_right**-0.5)
        if tolerance >= 1:
            continue
        for first, second in (
            (left.counts, right.counts),
            (left.class_counts(), right.class_counts()),
        ):
            if any(
                abs(first[event] / n_left - second[event] / n_right) > tolerance
                for event in first | second
            ):
                return False
        stack += (
            (left.moves[char_class], child)
            for char_class, child in right.moves.items()
            if char_class in left.moves
        )
    return True


def _merge_states(state: _State, candidate: _State) -> None:
    stack = [(state, candidate)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for char_class, child in source.moves.items():
            if target.moves.setdefault(char_class, child) is not child:
                stack.append((target.moves[char_class], child))


def _generalise_states(states: Collection[_State]) -> None:
    """Copy missing transitions from the most visited state to every non-literal state.

    States with few observations can miss rare character classes by chance.
    """
    most_visited = max(states, key=lambda state: state.counts.total())
    for state in states:
        if len(state.moves) > 1:
            state.counts.update(
                char_class[0]
                for char_class in most_visited.moves
                if char_class not in state.moves
            )
            state.moves = most_visited.moves | state.moves


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton whose states map each allowed symbol to its log probability and next state.

    Loops lose the length of a random segment, so ``shortest`` stores the minimum training example length.
    """

    states: list[dict[str, tuple[float, int]]]
    shortest: int

    @classmethod
    def learn(cls, examples: Sequence[str], significance: float = 0.01) -> "Automaton":
        """Fit an automaton to one or more strings over ``ALPHABET``.

        A smaller ``significance`` merges more states and generalises more.
        """
        root = _build_prefix_tree(sorted(examples))
        state_ids = {root: 0}
        while frontier := [
            (state, char_class, child)
            for state in state_ids
            for char_class, child in state.moves.items()
            if child not in state_ids
        ]:
            parent, char_class, candidate = max(
                frontier, key=lambda transition: transition[2].counts.total()
            )
            if target := next(
                (
                    state
                    for state in state_ids
                    if _are_compatible(state, candidate, significance)
                ),
                None,
            ):
                parent.moves[char_class] = target
                _merge_states(target, candidate)
            else:
                state_ids[candidate] = len(state_ids)
        _generalise_states(state_ids)
        return cls(
            [_transition_probabilities(state, state_ids) for state in state_ids],
            min(map(len, examples)),
        )

    def log_likelihood(self, text: str) -> float:
        """Return the log likelihood of ``text``, or ``-inf`` if the automaton cannot generate it."""
        if len(text) < self.shortest:
            return -math.inf
        return result[0] if (result := self._walk((*text, _END_SYMBOL))) else -math.inf

    def best_parts(
        self,
        text: str,
        start_scores: Mapping[int, float],
        ends: Container[int],
        min_length: int,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, score)`` for the highest-scoring substring ending at each position in ``ends``.

        Substrings have at least ``min_length`` characters, and score their log likelihood plus
        ``start_scores[start]``. Once paths reach the minimum length, only the best one per state is kept
        (as in Viterbi decoding), so the cost is linear rather than quadratic in the text length.
        """
        min_length, pending_paths, paths = max(min_length, self.shortest), {}, {}
        for start, start_score in start_scores.items():
            if start + min_length <= len(text) and (
                result := self._walk(text[start : start + min_length])
            ):
                pending_paths[start + min_length] = result[1], (
                    start_score + result[0],
                    start,
                )
        for position in range(min(pending_paths, default=len(text) + 1), len(text) + 1):
            if position in pending_paths:
                state, path = pending_paths[position]
                paths[state] = max(path, paths.get(state, path))
            if paths and position in ends:
                yield from (
                    (start, position, score)
                    for score, start in self._advance(paths, _END_SYMBOL).values()
                )
            if paths and position < len(text):
                paths = self._advance(paths, text[position])

    def _walk(self, symbols: Iterable[str]) -> tuple[float, int] | None:
        log_prob, state = 0.0, 0
        for symbol in symbols:
            if (transition := self.states[state].get(symbol)) is None:
                return None
            log_prob = log_prob + transition[0]
            state = transition[1]
        return log_prob, state

    def _advance(
        self, paths: dict[int, tuple[float, int]], symbol: str
    ) -> dict[int, tuple[float, int]]:
        next_paths = {}
        for state, (score, start) in paths.items():
            if transition := self.states[state].get(symbol):
                path = score + transition[0], start
                next_paths[transition[1]] = max(
                    path, next_paths.get(transition[1], path)
                )
        return next_paths


def _transition_probabilities(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[float, int]]:
    """Build a state's transition table, with additive smoothing within each observed character class.

    Unseen characters get a small share of their class's probability. Unseen classes get none.
    """
    total = state.counts.total()
    transitions = (
        {_END_SYMBOL: (math.log(state.counts[_END_SYMBOL] / total), 0)}
        if state.counts[_END_SYMBOL]
        else {}
    )
    for char_class, class_count in state.class_counts().items():
        for char in char_class:
            prob_in_class = (state.counts[char] + 0.5) / (
                class_count + 0.5 * len(char_class)
            )
            transitions[char] = (
                math.log(class_count / total * prob_in_class),
                state_ids[state.moves[char_class]],
            )
    return transitions
