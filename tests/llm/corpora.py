"""Synthetic texts and vectors, with brute-force reference results."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.llm.tasks import create_small_dataframe

SYLLABLES = ("th", "er", "on", "an", "re", "ing", "ed", "st", "ou", "ble", "sh", "ly")


def generate_text(
    num_words: int, seed: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(60_000, seed=1)
UNICODE_EDGE_CASES = "e\N{COMBINING ACUTE ACCENT} J\N{COMBINING CARON} 👩\N{ZERO WIDTH JOINER}🚀 \x00 a\xa0b\x85c\x1fd"

# Null and duplicate IDs, duplicate rows, and texts that are null, blank, very long or full of unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\xa0 "),
    (4, LONG_TEXT),
    (5, f"It's 12 o'clock, isn't it?\r\nİstanbul ΟΔΟΣ 東京 {UNICODE_EDGE_CASES}"),
    (6, "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>"),
    (7, "the very same row, twice"),
    (7, "the very same row, twice"),
    (7, "another text under that id"),
    (None, "a text without an id"),
    (0, "a text without an id"),
    (None, None),
    (-8, "z" * 30_000),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "count",
        "word",
        "words",
        "position",
        "item",
        "part",
        "ids",
        "rank",
        "task",
        "serial",
        "slot",
    ),
    *(
        "start",
        "span",
        "band",
        "node",
        "text_key",
        "stays",
        "prediction",
        "score",
        "kind",
        "value",
        "vector",
        "cell",
    ),
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    df = create_small_dataframe(
        spark,
        ((*row, None)[:3] for row in rows),
        "doc_id long, text string, lang string",
    )
    return df.repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in (*CONFLICTING_COLUMN_NAMES, "odd name")}
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    return create_small_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def clustered_vectors(
    num_vectors: int, dimension: int = 12, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(20, dimension))
    return centroids[
        rng.integers(len(centroids), size=num_vectors)
    ] + 0.15 * rng.normal(size=(num_vectors, dimension))


def brute_force_neighbours(
    rows: Sequence[tuple], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return each query's exact top-k neighbours by dot product as ``(query_id, rank, vec_id, score)`` tuples."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    neighbours = []
    for query_id in sorted(query_ids):
        scores = (vectors * vectors[ids == query_id][0]).sum(axis=1)
        top_k = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, ids[index].item(), scores[index].item())
            for rank, index in enumerate(top_k, 1)
        ]
    return neighbours


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
