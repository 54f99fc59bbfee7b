"""Graph algorithms implemented as iterative joins and aggregations.

Each runs until convergence, never for a fixed number of iterations, and checkpoints its intermediate
state to the shared directory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.operators.frames import explode_records
from blocktime.runtime import checkpoint_reliably, measure_size, staged

_STEPS_PER_CHECKPOINT = 8


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Compute each edge's transition probability (``chance``).

    Every node also gets a zero-probability self-loop, flagged ``stays``, so that joins do not drop it.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    probability = (F.col("weight") / F.col("outflow")).alias("chance")
    transitions = edges.join(out_weights, "source").select(
        "source", "target", probability, F.lit(False).alias("stays")
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return transitions.union(nodes.select("node", "node", F.lit(0.0), F.lit(True)))


def _walk(
    ranks: DataFrame, transitions: DataFrame, damping: float, momentum: float
) -> DataFrame:
    """Run a batch of PageRank iterations and checkpoint the result.

    Each node has its current ``rank``, its previous rank (``before``) and the update without momentum (``makes``).
    """
    new_rank = 1 + damping * F.sum(F.col("chance") * F.col("rank"))
    rank, prev_rank = (
        F.max(F.when(F.col("stays"), F.col(name))) for name in ("rank", "before")
    )
    aggs = (
        (new_rank + momentum * (new_rank - prev_rank)).alias("rank"),
        rank.alias("before"),
        new_rank.alias("makes"),
    )
    for _ in range(_STEPS_PER_CHECKPOINT):
        ranks = (
            ranks.join(transitions, "source")
            .groupBy(F.col("target").alias("source"))
            .agg(*aggs)
        )
    return checkpoint_reliably(ranks)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the normalised PageRank (``share``) of each ``node`` from distinct edges ``source, target, weight``.

    With probability ``damping`` the random walk follows an edge in proportion to its weight. Otherwise, and from
    a dangling node, it teleports to a random node. Teleportation contributes equally to every node, so the
    unnormalised ranks solve ``rank = 1 + damping * inflow`` and an iteration needs no global sum. The L1 error
    of the result is at most ``tolerance``. ``edges`` is read three times, so it should be checkpointed.

    When most edges are bidirectional, momentum (Chebyshev semi-iteration) cuts the iteration count to a third.
    It is disabled as soon as convergence is slower than the rate guaranteed without it, as on directed cycles.
    """
    transitions = measure_size(checkpoint_reliably(_build_transitions(edges)))
    initial_rank = F.lit(1 / (1 - damping))
    ranks = transitions.rows.filter("stays").select(
        "source", initial_rank.alias("rank"), initial_rank.alias("before")
    )
    momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1
    prev_residual = math.inf
    while True:
        ranks = _walk(ranks, transitions.for_join(), damping, momentum)
        total, residual = ranks.agg(
            F.sum("makes"), F.sum(F.abs(F.col("makes") - F.col("before")))
        ).first()
        if total is None or 2 * damping / (1 - damping) * residual <= tolerance * total:
            return ranks.select(
                F.col("source").alias("node"),
                (F.col("makes") / F.lit(total)).alias("share"),
            )
        if residual > prev_residual * damping**_STEPS_PER_CHECKPOINT:
            momentum = 0.0
        prev_residual = residual


def _min_smaller_neighbours(
    edges: DataFrame, graph_keys: Sequence[str], join_key: str
) -> DataFrame:
    """Return the minimum neighbour (``least``) of each node that has a smaller one, keyed by ``join_key``."""
    return edges.groupBy(*graph_keys, F.col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )


def _is_star_forest(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every node is either the centre of a star or one of its leaves."""
    endpoints = explode_records(
        {"node": F.col("high"), "down": F.lit(1)},
        {"node": F.col("low"), "down": F.lit(0)},
    )
    violates_star = ((F.max("down") == 1) & (F.count("*") > 1)).alias("is_neither")
    return (
        edges.select(*graph_keys, endpoints)
        .groupBy(*graph_keys, "node")
        .agg(violates_star)
        .filter("is_neither")
        .isEmpty()
    )


def connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given undirected edges ``source, target``.

    The ``graph_keys`` columns identify independent graphs, which are all processed together. The algorithm
    alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), so even a long chain takes only a logarithmic number of iterations. A high-degree node's
    neighbours are never collected: their minimum is aggregated, materialised and joined back.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    endpoints = F.greatest("source", "target").alias("high"), F.least(
        "source", "target"
    ).alias("low")
    canonical_edges = staged(edges.select(*graph_keys, *endpoints).distinct())
    current_edges = canonical_edges.filter(high != low)
    while not _is_star_forest(current_edges, graph_keys):
        minima = measure_size(
            staged(_min_smaller_neighbours(current_edges, graph_keys, "low"))
        ).for_join()
        large_star = (
            current_edges.join(minima, [*graph_keys, "low"], "left")
            .withColumn("low", F.coalesce(min_neighbour, low))
            .drop("least")
        )
        minima = measure_size(
            staged(_min_smaller_neighbours(large_star, graph_keys, "high"))
        ).for_join()
        small_star = (
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        current_edges = staged(
            large_star.join(minima, [*graph_keys, "high"])
            .select(*graph_keys, *small_star)
            .distinct()
        )
    self_loops = canonical_edges.select(*graph_keys, low.alias("high"), low)
    return (
        current_edges.union(self_loops)
        .groupBy(*graph_keys, high.alias("node"))
        .agg(F.min(low).alias("component"))
    )


def _extend_paths(paths: DataFrame, next_edges: DataFrame) -> DataFrame:
    """Extend the paths flagged ``improved`` by one edge, and keep the minimum length and hops per node pair."""
    candidate_paths = (
        paths.filter("improved")
        .join(next_edges, "target")
        .filter(F.col("source") != F.col("next"))
        .selectExpr(
            "source", "next AS target", "length + further AS length", "hops + 1 AS hops"
        )
    )
    return (
        paths.withColumn("known", F.col("length"))
        .unionByName(candidate_paths, allowMissingColumns=True)
        .groupBy("source", "target")
        .agg(
            F.min("length").alias("length"),
            F.min("hops").alias("hops"),
            (~F.min("known").eqNullSafe(F.min("length"))).alias("improved"),
        )
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` and minimum ``length`` from every ``source`` to every other reachable ``target``.

    ``edges`` must have distinct rows ``source, target, length`` with positive lengths. Each iteration extends only
    the paths improved by the previous one, and candidates are partially aggregated before the shuffle.
    """
    sized_edges = measure_size(checkpoint_reliably(edges))
    next_edges = sized_edges.for_join().selectExpr(
        "source AS target", "target AS next", "length AS further"
    )
    paths = sized_edges.rows.withColumns({"hops": F.lit(1), "improved": F.lit(True)})
    while not paths.filter("improved").isEmpty():
        paths = checkpoint_reliably(_extend_paths(paths, next_edges))
    return paths.select("source", "target", "hops", "length")
