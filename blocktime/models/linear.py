"""Linear models: single-pass least squares, and a fitted model that can be saved and applied as a column."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.operators.frames import single_row_df
from blocktime.sources.files import replacing_folder

# A feature is treated as collinear if the others leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11

_MODEL_SCHEMA = "intercept double, weights map<string, double>"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        """Return the linear predictor as a column, which is null if any feature is null."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        weights = F.create_map(
            *(F.lit(item) for pair in self.weights.items() for item in pair)
        )
        model_df = single_row_df(spark).select(
            F.lit(self.intercept).alias("intercept"),
            weights.cast("map<string, double>").alias("weights"),
        )
        with replacing_folder(spark, path, "json") as staging_path:
            model_df.write.json(staging_path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        (row,) = spark.read.schema(_MODEL_SCHEMA).json(path, mode="FAILFAST").take(2)
        return cls(row.intercept, dict(sorted(row.weights.items())))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit OLS per group, returning ``n``, ``intercept``, a weight column per feature, ``rmse`` and ``unique``.

    Rows are aggregated to means and covariances, and the normal equations are solved by Gauss-Jordan elimination
    on those columns, so this scales to any number and size of groups. A feature that is collinear with earlier
    ones gets weight 0; the solution is then still optimal, but ``unique`` is false.
    """
    terms = [*features, label]

    def entry_name(row: str, column: str) -> str:
        return f"{row}_by_{column}"

    def covariance(first: str, second: str) -> Column:
        return F.covar_pop(*sorted((first, second)))

    matrix = df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.lit(True).alias("unique"),
        *(F.avg(term).alias(f"mean_{term}") for term in terms),
        *(covariance(term, term).alias(f"variance_{term}") for term in features),
        *(
            covariance(row, column).alias(entry_name(row, column))
            for row in terms
            for column in terms
        ),
    )
    for position, feature in enumerate(features):
        pivot = F.col(entry_name(feature, feature))
        is_independent = pivot > F.col(f"variance_{feature}") * _COLLINEARITY_TOLERANCE
        updates = {"unique": F.col("unique") & is_independent}
        for column in terms[position + 1 :]:
            ratio = F.when(
                is_independent, F.try_divide(entry_name(feature, column), pivot)
            ).otherwise(0.0)
            for row in terms:
                reduced_entry = (
                    F.col(entry_name(row, column))
                    - F.col(entry_name(row, feature)) * ratio
                )
                updates[entry_name(row, column)] = (
                    ratio if row == feature else reduced_entry
                )
        matrix = matrix.withColumns(updates)
    weights = {feature: F.col(entry_name(feature, label)) for feature in features}
    mean_contribution = sum(
        weight * F.col(f"mean_{feature}") for feature, weight in weights.items()
    )
    return matrix.select(
        *by,
        "n",
        (F.col(f"mean_{label}") - mean_contribution).alias("intercept"),
        *(weight.alias(feature) for feature, weight in weights.items()),
        F.sqrt(F.greatest(entry_name(label, label), F.lit(0.0))).alias("rmse"),
        "unique",
    )
