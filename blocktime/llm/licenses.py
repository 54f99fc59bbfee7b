"""Detect license notices in documents using only built-in Spark functions.

A notice is a tiny part of its document, so a document-level MinHash signature would never match it. Instead,
signatures are computed over short sliding windows and joined against the signatures of template chunks.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.errors import JobSetupError
from blocktime.llm.documents import doc_id, sanitised_text
from blocktime.llm.license_templates import TEMPLATES, Template
from blocktime.llm.tasks import create_small_dataframe
from blocktime.operators.frames import explode_records

SHINGLE_WORDS = 3

# Bound the size of broadcasts and candidate passages. Long licenses are detected by individual sentences.
MAX_TEMPLATES = 2_000
MAX_TEMPLATE_WORDS = 100

# Sizes are in shingles. Windows overlap enough that a template chunk at any offset fits entirely within one.
_PIECE_SIZE = 4
_WINDOW_SIZE = 8
_STRIDE = _WINDOW_SIZE - _PIECE_SIZE + 1

# Limit hashes and multipliers to 31 bits so their product cannot overflow.
_HASH_MASK = 2**31 - 1


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingle_hashes(words: Column) -> Column:
    """Hash the shingle starting at each word. The last few shingles are incomplete and never match."""

    def hash_shingle(word: Column, index: Column) -> Column:
        return F.hash(
            word, *(F.get(words, index + offset) for offset in range(1, SHINGLE_WORDS))
        )

    return F.transform(words, hash_shingle)


def _shingles(words: Column) -> Column:
    starts = F.slice(
        words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))
    )
    return F.transform(
        starts,
        lambda _, index: F.array_join(F.slice(words, index + 1, SHINGLE_WORDS), " "),
    )


def _with_band_keys(
    df: DataFrame, width: int, n_bands: int, rows_per_band: int
) -> DataFrame:
    """Explode each row by ``band`` and add a MinHash LSH ``key`` computed over ``hashes[start : start + width]``."""
    shingle_cols = {
        f"shingle_{i}": F.get("hashes", F.col("start") + i).bitwiseAND(_HASH_MASK)
        for i in range(width)
    }
    rng = random.Random(0)
    multipliers = [
        [rng.getrandbits(31) | 1 for _ in range(n_bands)] for _ in range(rows_per_band)
    ]
    band_multipliers = (
        F.get(F.lit(row).cast("array<bigint>"), F.col("band")) for row in multipliers
    )
    minhashes = (
        F.least(
            *((F.col(name) * factor).bitwiseAND(_HASH_MASK) for name in shingle_cols)
        )
        for factor in band_multipliers
    )
    return (
        df.select("*", explode_records(shingle_cols))
        .withColumn("band", F.explode(F.lit(list(range(n_bands)))))
        .withColumn("key", F.xxhash64("band", *minhashes))
        .drop("hashes", *shingle_cols)
    )


def _build_template_keys(
    templates_df: DataFrame,
    threshold: float,
    miss_probability: float,
    rows_per_band: int,
) -> tuple[DataFrame, int]:
    """Return the band keys of all template chunks and the number of bands required by the shortest chunk.

    A passage containing a ``threshold`` fraction of a template contains that fraction of at least one chunk.
    This gives a lower bound ``J`` on the chunk's Jaccard similarity with the enclosing window, so the probability
    that no band collides is at most ``(1 - J ** rows) ** bands``. Each chunk uses the fewest bands that bring
    this below ``miss_probability``.
    """
    size, chunk_index = F.col("size"), F.col("number")
    n_chunks = F.ceil(size / _PIECE_SIZE)
    start, end = (
        (size * boundary / n_chunks).cast("int")
        for boundary in (chunk_index, chunk_index + 1)
    )
    min_overlap = F.ceil((end - start) * threshold - 1e-9)
    min_similarity = min_overlap / (_WINDOW_SIZE + end - start - min_overlap)
    chunks = templates_df.withColumn(
        "number", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    ).select(
        "template",
        "span",
        F.slice(_shingle_hashes(F.col("words")), start + 1, end - start).alias(
            "hashes"
        ),
        F.lit(0).alias("start"),
        F.ceil(
            math.log(miss_probability) / F.log1p(-(min_similarity**rows_per_band))
        ).alias("bands"),
    )
    (n_bands,) = chunks.agg(F.max("bands")).first()
    keyed_chunks = _with_band_keys(chunks, _PIECE_SIZE, n_bands, rows_per_band).filter(
        F.col("band") < F.col("bands")
    )
    return keyed_chunks.select("key", "template", "span"), n_bands


def _build_template_table(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Build and validate the template DataFrame.

    Adds each template's ``words``, its ``size`` in shingles, and the maximum ``span`` of an edited copy.
    """
    rows = ((template_id, *template) for template_id, template in enumerate(templates))
    templates_df = (
        create_small_dataframe(
            docs.sparkSession,
            rows,
            "template int, license string, category string, text string",
        )
        .withColumn("words", _split_words(sanitised_text()))
        .withColumn("size", F.size("words") - (SHINGLE_WORDS - 1))
        .withColumn("span", (1.25 * F.col("size") + SHINGLE_WORDS).cast("int"))
    )
    if not 1 <= len(templates) <= MAX_TEMPLATES:
        raise JobSetupError(f"a scan takes 1 to {MAX_TEMPLATES} templates")
    if invalid := templates_df.filter(
        ~F.size("words").between(SHINGLE_WORDS, MAX_TEMPLATE_WORDS)
    ).first():
        raise JobSetupError(
            f"a template of {invalid.license} lacks {SHINGLE_WORDS} to {MAX_TEMPLATE_WORDS} words"
        )
    return templates_df


def _find_candidates(
    docs: DataFrame, template_keys: DataFrame, n_bands: int, rows_per_band: int
) -> DataFrame:
    """Return the distinct snippets around windows that collide with a ``template``, with their word ``offset``."""
    span = F.col("span")
    windows = (
        docs.select(doc_id(), _split_words(sanitised_text()).alias("words"))
        .withColumn("hashes", _shingle_hashes(F.col("words")))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("hashes"), F.lit(_STRIDE)))
        )
    )
    # Align offsets to multiples of the span so the many collisions of one notice deduplicate to a few snippets.
    offset = F.greatest(F.col("start") - F.col("start") % span - span, F.lit(0))
    snippet = F.slice("words", offset + 1, 3 * span + _WINDOW_SIZE + SHINGLE_WORDS)
    return (
        _with_band_keys(windows, _WINDOW_SIZE, n_bands, rows_per_band)
        .join(F.broadcast(template_keys), "key")
        .select(
            "doc_id",
            "template",
            offset.alias("offset"),
            F.array_join(snippet, " ").alias("stretch"),
        )
        .distinct()
    )


def _find_best_passages(candidates: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Find each snippet's earliest passage of ``span`` shingles with the most distinct template shingles."""
    template_shingles = F.array_distinct(_shingles(F.col("words"))).alias("wanted")
    matches = F.col("matches")

    def score_passage(first_match: Column) -> Column:
        in_span = F.filter(
            matches,
            lambda match: (match.place - first_match.place).between(
                0, F.col("span") - 1
            ),
        )
        n_missing = F.size("wanted") - F.size(F.array_distinct(in_span.shingle))
        return F.struct(
            n_missing.alias("missing"),
            first_match.place.alias("first"),
            F.array_max(in_span.place).alias("last"),
        )

    indexed_shingles = F.transform(
        "found",
        lambda shingle, index: F.struct(shingle.alias("shingle"), index.alias("place")),
    )
    return (
        candidates.join(
            F.broadcast(
                templates_df.select(
                    "template", "license", "category", "span", template_shingles
                )
            ),
            "template",
        )
        .withColumn("words", F.split("stretch", " "))
        .withColumn("found", _shingles(F.col("words")))
        .withColumn(
            "matches",
            F.filter(
                indexed_shingles,
                lambda match: F.array_contains("wanted", match.shingle),
            ),
        )
        .select(
            "*", F.inline(F.array(F.array_min(F.transform(matches, score_passage))))
        )
        .selectExpr(
            "doc_id",
            "license",
            "category",
            "(size(wanted) - missing) / size(wanted) AS containment",
            "offset + first AS start_word",
            f"offset + last + {SHINGLE_WORDS} AS end_word",
        )
    )


def _resolve_overlapping_matches(passages: DataFrame) -> DataFrame:
    """Keep the best passage per document and license, unless it overlaps another with higher containment."""
    sort_key = F.struct(-F.col("containment"), "start_word", -F.col("end_word"))
    best = passages.groupBy("doc_id", "license").agg(
        F.min_by(F.struct(*passages.columns[1:]), sort_key).alias("found")
    )

    def overlaps_better_match(match: Column) -> Column:
        return F.exists(
            "found",
            lambda other: (other.containment > match.containment)
            & (other.start_word < match.end_word)
            & (match.start_word < other.end_word),
        )

    per_document = best.groupBy("doc_id").agg(F.collect_list("found").alias("found"))
    return per_document.select(
        "doc_id",
        F.inline(F.filter("found", lambda match: ~overlaps_better_match(match))),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    miss_probability: float = 1e-4,
    rows_per_band: int = 1,
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with its ``category`` and location.

    Text is tokenised into lowercase alphanumeric words and three-word shingles. A passage matches if it contains
    at least a ``threshold`` fraction of a template's shingles within 1.25 times the template's length.
    ``containment`` is the exact fraction, and the passage runs from ``start_word`` to ``end_word`` (exclusive).
    For copies that preserve the template's order, the LSH false negative rate is at most ``miss_probability``.
    Texts are scanned in full, but only the short snippets around collisions are shuffled.

    If a license matches several passages, the best is returned, with ties broken by earliest position. If
    passages of two licenses overlap, only the better one is kept, or both if they tie. Null, empty and unmatched
    texts produce no rows. Rows with the same id, including null, count as one document. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise JobSetupError(
            "the threshold and the miss probability must lie between 0 and 1"
        )
    templates_df = _build_template_table(docs, templates)
    template_keys, n_bands = _build_template_keys(
        templates_df, threshold, miss_probability, rows_per_band
    )
    passages = _find_best_passages(
        _find_candidates(docs, template_keys, n_bands, rows_per_band), templates_df
    )
    return _resolve_overlapping_matches(
        passages.filter(F.col("containment") >= threshold)
    )
