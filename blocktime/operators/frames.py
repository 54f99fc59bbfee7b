"""General-purpose DataFrame helpers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for evaluating constant expressions."""
    return spark.sql("VALUES (0)").select()


def explode_records(*records: Mapping[str, Column]) -> Column:
    """Build a generator that explodes each input row into one row per record, with the records' keys as columns."""
    structs = (
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Predicate pushdown inlines a column's expression into every filter on it, which would re-parse a JSON or
    CSV string for each field that is tested. Spark does not inline the output of a generator.
    """
    computed = df.withColumns(
        {f"computed_{name}": value for name, value in columns.items()}
    )
    return computed.select(
        *df.columns,
        explode_records({name: F.col(f"computed_{name}") for name in columns}),
    )


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary to keep generated methods small enough for the JVM to compile.

    Coalescing to more partitions than currently exist moves no data, but ends the codegen stage.
    """
    return df.coalesce(2**31 - 1)


def sort_globally(df: DataFrame, *sort_keys: str) -> DataFrame:
    """Sort across partitions. Rows with equal keys, such as a skewed timestamp, may be split across tasks."""
    return (
        df.withColumn("came_from", F.spark_partition_id())
        .orderBy(*sort_keys, "came_from")
        .drop("came_from")
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to ``<prefix>_<name>``, so one table can be joined on both origin and destination."""
    return df.toDF(*(f"{prefix}_{name}" for name in df.columns))
