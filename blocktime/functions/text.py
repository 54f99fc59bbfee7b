"""Strict parsers for raw input strings. Each returns null for invalid input."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blocktime.functions.instants import parse_date
from blocktime.functions.predicates import is_finite

# Accepted boolean literals, matched case-insensitively.
TRUE_VALUES = ("1", "t", "true", "y", "yes", "on")
FALSE_VALUES = ("0", "f", "false", "n", "no", "off")

_DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_EXPONENT_PATTERN = r"[eE][+-]?[0-9]+"


def parse_csv_fields(line: Column, field_names: Iterable[str]) -> Column:
    """Parse the leading fields of a CSV line into a struct of strings with the given field names.

    Quoted fields may contain commas and doubled quotes. Missing and empty fields are null.
    """
    return F.from_csv(
        line,
        F.lit(", ".join(f"{name} string" for name in field_names)),
        {"escape": '"'},
    )


def parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would accept literals like ``NaN`` and read ``1e999`` as infinity."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{_DECIMAL_PATTERN}({_EXPONENT_PATTERN})?\z") & is_finite(value),
        value,
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number in any notation: ``8``, ``8.00``, ``8e0`` and ``.0`` are valid, but ``8.5`` is not."""
    value = text.try_cast("double")
    return (
        F.when(
            text.rlike(r"\A[+-]?[0-9]+(\.0*)?\z"),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(text.rlike(r"\A[+-]?\.0+\z"), 0)
        .when(
            text.rlike(rf"\A{_DECIMAL_PATTERN}{_EXPONENT_PATTERN}\z")
            & (value == F.rint(value)),
            value.try_cast("bigint"),
        )
    )


def parse_flag(text: Column) -> Column:
    normalized = F.lower(text)
    return F.when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def coerce(text: Column, data_type: str, source_is_string: Column) -> Column:
    """Coerce a raw input value to the SQL type ``data_type``.

    ``text`` is the stringified value; ``source_is_string`` distinguishes source strings from numbers and booleans.
    Numbers are rejected for string columns, since an ``HHMM`` time would already have lost its leading zeros.
    """
    if data_type == "string":
        return F.when(source_is_string, text)
    if data_type == "boolean":
        numeric_flag = F.when(~source_is_string, parse_whole_number(text)).cast(
            "string"
        )
        return F.coalesce(parse_flag(text), parse_flag(numeric_flag))
    return {"date": parse_date, "bigint": parse_whole_number, "double": parse_decimal}[
        data_type
    ](text)
