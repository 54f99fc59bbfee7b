"""Bounded stratified sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktime.llm.tasks import create_small_dataframe


def sample_per_label(
    labelled_df: DataFrame, per_label: int, max_labels: int | None = None
) -> tuple[list[str], DataFrame]:
    """Return the sorted labels and a sample of up to ``per_label`` distinct values for each.

    ``labelled_df`` has two non-null string columns: label and value. If ``max_labels`` is set, only that many
    labels with the most distinct values are used. The sample has ``label``, ``value`` and a 1-based rank,
    ``place``. Values are sampled by hash, so duplicates and partitioning do not affect the result. A first pass
    estimates distinct counts so that only about twice the sample size is shuffled.
    """
    df = labelled_df.toDF("label", "value")
    counts_df = df.groupBy("label").agg(
        F.approx_count_distinct("value").alias("values")
    )
    label_counts = (
        counts_df.collect()
        if max_labels is None
        else counts_df.orderBy(F.desc("values"), "label").take(max_labels)
    )
    hash_bucket = F.pmod(F.xxhash64("value"), F.col("values"))
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(hash_bucket, "value")
    )
    sample_df = (
        df.join(
            F.broadcast(
                create_small_dataframe(
                    df.sparkSession, label_counts, "label string, values long"
                )
            ),
            "label",
        )
        .filter(hash_bucket < 2 * per_label + 32)
        .distinct()
        .select("label", "value", rank.alias("place"))
        .filter(F.col("place") <= per_label)
    )
    return sorted(label for label, _ in label_counts), sample_df
