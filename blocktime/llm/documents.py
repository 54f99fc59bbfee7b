"""Shared column helpers for text operators that read a document table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitised_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def doc_id() -> Column:
    """Return ``doc_id`` as a bigint. It is nullable and not unique, so no operator uses it as a key on its own."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def nest_input_columns(df: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with an operator's working columns."""
    return df.select(F.struct("*").alias("row"), *working_columns)
