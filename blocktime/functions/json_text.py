"""JSON serialization of flights and events, and validation of incoming JSON."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from blocktime.functions.instants import format_instant
from blocktime.functions.predicates import is_finite

# Reader options that disable Spark's non-standard JSON extensions.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _format_plain_decimal(number: Column) -> Column:
    """Format a number with minimal digits and at least one decimal place. A cast renders 12000000.0 as 1.2E7."""
    magnitude = F.abs(number)
    uses_scientific_notation = magnitude.between(1e7, 1e17) | magnitude.between(
        1e-4, 1e-3
    )
    padded = number.try_cast("decimal(38, 20)").cast("string")
    return F.when(
        uses_scientific_notation, F.regexp_replace(padded, r"(?<=[0-9])0+\z", "")
    ).when(is_finite(number), number.cast("string"))


def to_json_value(value: Column, data_type: str) -> Column:
    """Serialize a value of SQL type ``data_type`` to JSON.

    A null timestamp becomes ``""``, as feed consumers expect. All other nulls become ``null``, as do
    NaN and infinity, which JSON cannot represent.
    """
    if data_type == "timestamp":
        return F.coalesce(format_instant(value, quote='"'), F.lit('""'))
    if data_type == "string":
        return F.btrim(F.to_json(F.array(value)), F.lit("[]"))
    if data_type == "date":
        serialized = F.concat(F.lit('"'), value.cast("string"), F.lit('"'))
    else:
        serialized = (
            _format_plain_decimal(value)
            if data_type == "double"
            else value.cast("string")
        )
    return F.coalesce(serialized, F.lit("null"))


def json_members(values: Mapping[str, Column]) -> Column:
    """Join serialized JSON values into a ``"name":value,"name":value`` fragment, reusable across objects."""
    parts = []
    for name, value in values.items():
        parts += [F.lit(("," if parts else "") + f'"{name}":'), value]
    return F.concat(*parts)


def json_object(*fragments: Column | str) -> Column:
    """Build a compact JSON object from :func:`json_members` fragments."""
    parts = []
    for fragment in fragments:
        parts += [F.lit("," if parts else "{"), fragment]
    return F.concat(*parts, F.lit("}"))


def is_json_object(text: Column, parse_succeeded: Column) -> Column:
    """Return true if the string is a single well-formed JSON object, optionally surrounded by whitespace.

    ``from_json`` stops after the first value, so its success (``parse_succeeded``) is sufficient only if
    the string ends at its first closing brace, which is the common case. Other strings are reparsed wrapped
    in an object and in an array, since no trailing content is valid in both.
    """
    all_but_last_byte = F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - 1
    ).cast("string")
    ends_at_first_brace = text.endswith("}") & ~all_but_last_byte.contains("}")
    wrapper_object = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')),
        "end int",
        STRICT_JSON_OPTIONS,
    )
    array_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    is_single_object = (
        text.rlike(r"\A[ \t\r\n]*\{")
        & wrapper_object["end"].isNotNull()
        & array_length.eqNullSafe(1)
    )
    return (
        F.when(parse_succeeded & ends_at_first_brace, True)
        .when(is_single_object, True)
        .otherwise(False)
    )


def is_json_string(text: Column, key: str, value: Column) -> Column:
    """Return true if ``value``, parsed by ``from_json`` from field ``key`` of ``text``, was a JSON string.

    Spark stringifies any JSON value read into a string field. Only values that look like another JSON type
    are reparsed as a variant, which preserves the type but is much slower.
    """
    is_ambiguous = value.rlike(
        r'\A([{\["]|(true|false|-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\z)'
    )
    variant = F.from_json(text, f"{key} variant", STRICT_JSON_OPTIONS)[key]
    return F.when(is_ambiguous, F.schema_of_variant(variant) == "STRING").otherwise(
        True
    )
