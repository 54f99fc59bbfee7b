"""Decompose arrival delay into additive carrier, origin and destination effects."""

from collections.abc import Callable
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.analytics.reports import filter_completed_flights
from blocktime.operators.frames import explode_records, prefix_columns
from blocktime.runtime import checkpoint_reliably

FACTOR_COLUMNS = {"carrier": "unique_carrier", "origin": "origin", "dest": "dest"}

# L2 penalty: each flight's loss is its squared residual plus PENALTY times the sum of its squared effects.
PENALTY = 0.01

# Maximum error of any effect, in minutes, relative to the exact ridge solution.
TOLERANCE = 0.005

# The penalty bounds the condition number at 301, so about 200 iterations give ten digits of accuracy.
_MOST_STEPS = 1_000


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, flights: np.ndarray
) -> np.ndarray:
    """Solve the normal equations by conjugate gradient, preconditioned with each effect's flight count.

    The matrix is bounded below by ``PENALTY * diag(flights)``, so the residual bounds the error of every effect.
    """
    effects, residual = np.zeros(len(rhs)), rhs
    direction = residual / flights
    sq_norm = residual @ (residual / flights)
    for _ in range(_MOST_STEPS):
        if np.all(sq_norm <= (TOLERANCE * PENALTY) ** 2 * flights):
            return effects
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        effects = effects + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / flights), sq_norm
        direction = residual / flights + sq_norm / prev_sq_norm * direction
    raise RuntimeError(
        f"the effects are not within {TOLERANCE} minutes after {_MOST_STEPS} steps"
    )


def _count_cooccurrences(totals: DataFrame, levels: DataFrame) -> DataFrame:
    """Count the flights shared by each pair of factor levels, giving the off-diagonal matrix entries."""
    pairs = (
        {
            "row_factor": F.lit(row),
            "row_code": F.col(left),
            "column_factor": F.lit(column),
            "column_code": F.col(right),
        }
        for (row, left), (column, right) in permutations(FACTOR_COLUMNS.items(), 2)
    )
    pair_counts = totals.select("flights", explode_records(*pairs))
    pair_counts = pair_counts.groupBy(pair_counts.columns[1:]).agg(
        F.sum("flights").alias("flights")
    )
    for axis in ("row", "column"):
        pair_counts = pair_counts.join(
            prefix_columns(levels, axis), [f"{axis}_factor", f"{axis}_code"]
        )
    return checkpoint_reliably(
        pair_counts.select("row_number", "column_number", "flights")
    )


def estimate_delay_effects(flights: DataFrame) -> DataFrame:
    """Estimate the additive ``effect``, in minutes, of every carrier, origin and destination by ridge regression.

    The flights are scanned once to build the sparse matrix of the normal equations. The matrix stays in a
    DataFrame, and each solver iteration joins it once with a vector holding one value per effect.
    """
    spark = flights.sparkSession
    totals = checkpoint_reliably(
        filter_completed_flights(flights, *FACTOR_COLUMNS.values(), "arr_delay")
        .groupBy(*FACTOR_COLUMNS.values())
        .agg(
            F.count("*").alias("flights"),
            F.sum(F.col("arr_delay").cast("double")).alias("minutes"),
        )
    )
    factor_records = (
        {"factor": F.lit(factor), "code": F.col(name)}
        for factor, name in FACTOR_COLUMNS.items()
    )
    levels = (
        totals.select("flights", "minutes", explode_records(*factor_records))
        .groupBy("factor", "code")
        .agg(
            F.sum("flights").alias("flights"),
            (F.sum("minutes") / F.sum("flights")).alias("avg_arr_delay"),
        )
        .toArrow()
    )
    counts = levels["flights"].to_numpy()
    means = levels["avg_arr_delay"].to_numpy()
    indices = np.arange(len(levels))
    pair_counts = _count_cooccurrences(
        totals, spark.createDataFrame(levels.append_column("number", pa.array(indices)))
    )

    def matvec(x: np.ndarray) -> np.ndarray:
        terms = pair_counts.join(
            spark.createDataFrame(pa.table({"column_number": indices, "x": x})),
            "column_number",
        )
        sums = (
            terms.groupBy("row_number")
            .agg(F.sum(F.col("flights") * F.col("x")).alias("sum"))
            .toArrow()
        )
        return (1 + PENALTY) * counts * x + sums.sort_by("row_number")["sum"].to_numpy()

    overall_mean = counts @ means / max(1, counts.sum())
    effects = _solve_conjugate_gradient(matvec, counts * (means - overall_mean), counts)
    return spark.createDataFrame(levels.append_column("effect", pa.array(effects)))
