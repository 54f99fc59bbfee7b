"""Detect and redact credentials using regex rules and formats learned from labelled examples.

The rules match credentials by context or by a known pattern. Their matches, plus examples of other formats,
are used to train automata that also detect credentials with no identifying context.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.llm.credential_formats import generate_example_credentials
from blocktime.llm.credential_grammar import ALPHABET, Automaton
from blocktime.llm.documents import sanitised_text
from blocktime.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    make_text_udf,
    create_small_dataframe,
)
from blocktime.llm.training_samples import sample_per_label
from blocktime.runtime import staged

RULES = ("assign", "access", "hex")
LEARNED = "learned"
PLACEHOLDER = "[SECRET]"

# Only the kinds with the most examples get an automaton. This bounds the size of the broadcast model.
MAX_FORMATS = 200

# Rule patterns, and the keywords used to prefilter texts for assignments.
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_MIN_ASSIGNED_LENGTH = 12
_RULE_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}

# Every _RULE_PATTERNS match is contained in a candidate token.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{16,}={0,2}")
_BOUNDARY = " "

# Delimiters that can surround a credential embedded in a candidate, such as a URL or path.
_PUNCTUATION = re.compile(r"[+/_.=-]")
_MIN_PART_LENGTH = 16

# Matches each punctuation-delimited word in a candidate, including the delimiter on either side.
_DELIMITED_WORD = re.compile(r"(?=([^A-Za-z0-9][A-Za-z0-9]*[^A-Za-z0-9]))")
_MAX_PREFIX_LENGTH = 8

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long, format: string, log_odds: double>>"


class _Match(NamedTuple):
    """A span in code points. The value excludes an assignment's name; ``kind`` is None for unlabelled candidates."""

    kind: str | None
    start: int
    end: int
    value_start: int


def _find_matches(text: str) -> list[_Match]:
    """Return rule matches and unlabelled candidates (other long runs of credential characters)."""
    matches = []
    lowercase_bytes = text.encode().lower()
    if any(keyword in lowercase_bytes for keyword in _KEYWORDS):
        assignments = (
            match
            for match in _ASSIGNMENT.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH
        )
        matches += (
            _Match("assign", *match.span(), match.start(2)) for match in assignments
        )
    covered = bytearray(len(text))
    for match in matches:
        covered[match.start : match.end] = b"\1" * (match.end - match.start)
    for candidate in _CANDIDATE.finditer(text):
        start = candidate.start()
        end = candidate.start() + len(candidate[0].rstrip("."))
        for kind, pattern in _RULE_PATTERNS.items():
            for match in pattern.finditer(text, start, end):
                matches.append(_Match(kind, *match.span(), match.start()))
                covered[match.start() : match.end()] = b"\1" * len(match[0])
        if 0 in covered[start:end]:
            matches.append(_Match(None, start, end, start))
    return matches


def _extract_segments(value: str) -> set[tuple[str, str]]:
    """Split a candidate into ``(context, segment)`` pairs, so that a segment's bigrams count once per context.

    The context comes from the segment's word. Near the start of a word, it is only the prefix leading to the segment.
    """
    segments = set()
    for delimited_word in _DELIMITED_WORD.findall(f"{_BOUNDARY}{value}{_BOUNDARY}"):
        word = delimited_word[1:-1]
        segments.add((word[:3], delimited_word[:2]))
        segments.update(
            (word[:i], word[i : i + 2])
            for i in range(min(len(word), _MAX_PREFIX_LENGTH) - 1)
        )
        if len(word) > _MAX_PREFIX_LENGTH:
            segments.add(
                (word[: _MAX_PREFIX_LENGTH - 1], word[_MAX_PREFIX_LENGTH - 1 :])
            )
        if word:
            segments.add((word[:-1], delimited_word[-2:]))
    return segments


@dataclass(frozen=True)
class SecretModel:
    """One automaton per labelled format, plus background character bigram counts from unlabelled tokens."""

    formats: Mapping[str, Automaton]
    ordinary: Mapping[str, int]

    @cached_property
    def _totals(self) -> Counter[str]:
        totals = Counter()
        for bigram, count in self.ordinary.items():
            totals[bigram[0]] += count
        return totals

    def _chain_without(self, value: str) -> Callable[[str, str], float]:
        """Return a leave-one-out bigram log probability function, so that ``value`` cannot bias its own score."""
        bigrams = Counter(
            first + second
            for _, segment in _extract_segments(value)
            for first, second in pairwise(segment)
        )
        held_out = {
            bigram: min(n, self.ordinary.get(bigram, 0))
            for bigram, n in bigrams.items()
        }
        held_out_totals = Counter()
        for bigram, count in held_out.items():
            held_out_totals[bigram[0]] += count

        def log_probability(first: str, second: str) -> float:
            count = self.ordinary.get(first + second, 0) - held_out.get(
                first + second, 0
            )
            return math.log(
                (count + 1)
                / (
                    self._totals[first]
                    - held_out_totals[first]
                    + len(ALPHABET)
                    + len(_BOUNDARY)
                )
            )

        return log_probability

    def score(self, value: str) -> tuple[str | None, float | None]:
        """Return the most likely format and its log odds against the background, or ``(None, None)`` if none match."""
        log_likelihoods = (
            (automaton.log_likelihood(value), name)
            for name, automaton in self.formats.items()
        )
        log_likelihood, name = max(log_likelihoods, default=(-math.inf, None))
        if log_likelihood == -math.inf:
            return None, None
        return name, log_likelihood - sum(
            map(self._chain_without(value), _BOUNDARY + value, value + _BOUNDARY)
        )

    def _parts(
        self, token: str, min_log_odds: float
    ) -> list[tuple[int, int, float, str]]:
        """Return ``(start, end, log_odds, format)`` for each punctuation-delimited credential, merging overlaps."""
        delimiter_offsets = [match.start() for match in _PUNCTUATION.finditer(token)]
        if not delimiter_offsets:
            return []
        log_prob = self._chain_without(token)
        prefix_sums = [0.0, *accumulate(map(log_prob, token, token[1:]))]
        start_offsets = (
            0,
            *(offset + 1 for offset in delimiter_offsets if offset + 1 < len(token)),
        )
        start_scores = {
            start: prefix_sums[start] - log_prob(_BOUNDARY, token[start])
            for start in start_offsets
        }
        end_scores = {
            i: prefix_sums[i - 1] + log_prob(token[i - 1], _BOUNDARY)
            for i in (*delimiter_offsets, len(token))
            if i
        }
        matches = (
            (start, end, score - end_scores[end], name)
            for name, automaton in self.formats.items()
            for start, end, score in automaton.best_parts(
                token, start_scores, end_scores, _MIN_PART_LENGTH
            )
            if score - end_scores[end] >= min_log_odds
        )
        merged = []
        for span in sorted(matches):
            if merged and span[0] < (previous := merged[-1])[1]:
                merged[-1] = (
                    previous[0],
                    max(previous[1], span[1]),
                    *max(previous[2:], span[2:]),
                )
            else:
                merged.append(span)
        return merged

    def spans(self, text: str, min_log_odds: float) -> list[tuple]:
        spans, covered = [], bytearray(len(text))
        for kind, start, end, value_start in _find_matches(text):
            name, log_odds = self.score(text[value_start:end])
            if kind or (log_odds is not None and log_odds >= min_log_odds):
                spans.append((kind or LEARNED, start, end, value_start, name, log_odds))
                covered[start:end] = b"\1" * (end - start)
                continue
            for part_start, part_end, log_odds, name in self._parts(
                text[start:end], min_log_odds
            ):
                if 0 in covered[start + part_start : start + part_end]:
                    spans.append(
                        (
                            LEARNED,
                            start + part_start,
                            start + part_end,
                            start + part_start,
                            name,
                            log_odds,
                        )
                    )
        return sorted(
            spans, key=lambda span: (span[1], (*RULES, LEARNED).index(span[0]))
        )

    def redacted(self, text: str, min_log_odds: float) -> str | None:
        """Replace secret values with placeholders, merging overlaps. Return None if the text has no secrets."""
        value_spans = sorted(
            (value_start, end)
            for _, _, end, value_start, *_ in self.spans(text, min_log_odds)
        )
        parts, cursor = [], 0
        for start, end in value_spans:
            if start >= cursor:
                parts += text[cursor:start], PLACEHOLDER
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if value_spans else None


def _extract_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        texts = (text.as_py() for text in batch["text"])
        tokens = {
            (kind, text[start:end])
            for text in texts
            for kind, _, end, start in _find_matches(text)
        }
        yield [kind for kind, _ in tokens], [value for _, value in tokens]


def _extract_batch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        segments = {
            segment
            for value in batch["value"].unique().to_pylist()
            for segment in _extract_segments(value)
        }
        yield [context for context, _ in segments], [segment for _, segment in segments]


def _count_background_bigrams(tokens_df: DataFrame) -> dict[str, int]:
    """Count character bigrams across all unlabelled candidates. The alphabet size bounds the collected result.

    Words and prefixes are deduplicated, so a key cannot inflate the background counts by being duplicated,
    appearing in many paths, or sharing its format's prefix with many other keys.
    """
    segments_df = map_batches(
        tokens_df.select("value"),
        _extract_batch_segments,
        "context string, stretch string",
    ).distinct()
    positions = F.explode(F.sequence(F.lit(1), F.length("stretch") - 1)).alias("place")
    exploded_df = segments_df.select(F.col("stretch").cast("binary")).select(
        "stretch", positions
    )
    return dict(
        exploded_df.groupBy(F.substring("stretch", "place", 2).cast("string"))
        .count()
        .collect()
    )


def _learn_format(examples: pa.Table) -> Columns:
    automaton = Automaton.learn(examples["value"].to_pylist())
    return (
        [examples["label"][0].as_py()],
        [json.dumps(automaton.states)],
        [automaton.shortest],
    )


def fit_secret_model(
    docs: DataFrame,
    credentials_df: DataFrame | None = None,
    examples_per_kind: int = 1000,
    max_example_length: int = 200,
) -> SecretModel:
    """Learn formats from each rule's matches in ``docs`` and from labelled ``credentials_df`` (``kind``, ``value``).

    ``credentials_df`` defaults to examples of widely used formats. Each automaton is fitted inside a task on
    at most ``examples_per_kind`` distinct values of at most ``max_example_length`` characters, sampled by
    hash. Null or empty values, and those with characters outside ``ALPHABET``, are dropped. A kind without
    examples gets no automaton. Background bigram counts are computed over all documents and are not affected
    by duplicate tokens.
    """
    if credentials_df is None:
        credentials_df = create_small_dataframe(
            docs.sparkSession,
            generate_example_credentials(),
            "kind string, value string",
        )
    tokens_df = staged(
        map_batches(
            docs.select(sanitised_text()), _extract_tokens, "kind string, value string"
        )
    )
    labelled_df = tokens_df.select("kind", "value").union(
        credentials_df.select("kind", "value")
    )
    is_valid = F.length("value").between(1, max_example_length) & (
        F.translate("value", ALPHABET, "") == ""
    )
    _, sample_df = sample_per_label(
        labelled_df.dropna().filter(is_valid), examples_per_kind, MAX_FORMATS
    )
    format_rows = map_groups(
        sample_df, ["label"], _learn_format, "kind string, states string, shortest int"
    ).collect()
    formats = {
        kind: Automaton(json.loads(states), min_length)
        for kind, states, min_length in format_rows
    }
    return SecretModel(
        formats, _count_background_bigrams(tokens_df.filter(F.col("kind").isNull()))
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, min_log_odds: float = 12.0
) -> DataFrame:
    """Add a ``secrets`` column of spans detected in the full ``text``, sorted by ``start``, then by kind precedence.

    Rule matches are leftmost and non-overlapping within a kind: ``assign``, a name such as ``password`` with a
    value of 12 or more characters; ``access``, an ``AKIA`` key of 18 or more; and ``hex``, 16 or more lower-case
    hex digits. Any other run of 16 or more credential characters is reported as ``learned`` if a format's log
    odds against the background model reach ``min_log_odds``. Otherwise, the same threshold is applied to its
    punctuation-delimited substrings, to detect keys in URLs and paths. Each span has its ``kind``; ``start``,
    exclusive ``end`` and ``value_start`` in code points; and the most likely ``format`` with its ``log_odds``.

    No shuffle is required. Null or empty texts have no spans. All rows and columns are preserved, except that
    an existing ``secrets`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    spans_udf = make_text_udf(
        docs.sparkSession,
        lambda text: broadcast_model.value.spans(text, min_log_odds),
        _SPANS_SCHEMA,
    )
    return docs.withColumn("secrets", spans_udf(sanitised_text()))


def redact_secrets(
    docs: DataFrame, model: SecretModel, min_log_odds: float = 12.0
) -> DataFrame:
    """Replace each value detected by :func:`find_secrets` with ``[SECRET]``; overlapping values share one placeholder.

    Texts without secrets, including nulls, and all other columns are unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    redact_udf = make_text_udf(
        docs.sparkSession,
        lambda text: broadcast_model.value.redacted(text, min_log_odds),
        "string",
    )
    return docs.withColumn("text", F.coalesce(redact_udf(sanitised_text()), "text"))
