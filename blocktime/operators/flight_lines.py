"""Parse and validate JSON Lines flights, accepting case-insensitive keys and string-encoded numbers and booleans."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.functions.json_text import STRICT_JSON_OPTIONS, is_json_object
from blocktime.functions.predicates import all_not_null
from blocktime.functions.text import coerce
from blocktime.operators.frames import with_columns_evaluated_once
from blocktime.schemas import RAW_FLIGHT, REQUIRED_FLIGHT_FIELDS


@cache
def _tokens() -> Column:
    """Extract each flight field from ``members`` as a string, with a flag for whether it was a JSON string."""
    keys = F.map_keys("members")
    values = F.map_values("members")
    field_names = F.lit(list(RAW_FLIGHT))

    def lookup_fields(reversed_keys: Column) -> Column:
        def get_last_value(name: Column) -> Column:
            return F.try_element_at(
                values, -F.nullifzero(F.array_position(reversed_keys, name)).cast("int")
            )

        return F.transform(field_names, get_last_value)

    def to_token(value: Column) -> Column:
        is_string = F.schema_of_variant(value) == "STRING"
        return F.struct(
            value.try_cast("string").alias("text"), is_string.alias("was_text")
        )

    # Fast path: most lines have exactly the schema's fields in order and need no per-field lookup.
    keys_match_schema = (F.size(keys) == len(RAW_FLIGHT)) & (
        F.lower(F.array_join(keys, ",")) == ",".join(RAW_FLIGHT)
    )
    reordered_values = F.transform(
        F.array(F.reverse(F.transform(keys, F.lower))), lookup_fields
    )[0]
    return F.transform(
        F.when(keys_match_schema, values).otherwise(reordered_values), to_token
    )


def _get_token(name: str) -> Column:
    return F.col("tokens")[list(RAW_FLIGHT).index(name)]


@cache
def _typed_fields() -> dict[str, Column]:
    return {
        name: coerce(_get_token(name)["text"], dtype, _get_token(name)["was_text"])
        for name, dtype in RAW_FLIGHT.items()
    }


@cache
def _first_validation_error() -> Column:
    def build_error(reason: str, field_name: str | None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.lit(field_name).cast("string").alias("field_name"),
        )

    first_error = F.when(~F.col("well_formed"), build_error("malformed", None))
    for name in RAW_FLIGHT:
        is_null = F.col(name).isNull()
        first_error = first_error.when(
            is_null & _get_token(name)["text"].isNotNull(),
            build_error("bad_value", name),
        )
        if name in REQUIRED_FLIGHT_FIELDS:
            first_error = first_error.when(is_null, build_error("missing", name))
    return first_error


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into one row of typed fields. Invalid lines also get their text, ``reason`` and ``field_name``.

    ``reason`` is ``malformed`` if the line is not a single JSON object. Otherwise it describes the first invalid
    field: ``missing`` if it is required and absent or null, ``bad_value`` if it cannot be coerced to its type.
    Keys are case-insensitive, the last occurrence of a duplicate key is used, and unknown keys are ignored.
    """
    line = F.col("line_text")
    is_parsed = all_not_null("members")
    # A map of variants preserves the order of duplicate keys and the JSON type of each value.
    lines = with_columns_evaluated_once(
        lines, members=F.from_json(line, "map<string, variant>", STRICT_JSON_OPTIONS)
    )
    lines = with_columns_evaluated_once(
        lines, well_formed=is_parsed & is_json_object(line, is_parsed), tokens=_tokens()
    )
    lines = with_columns_evaluated_once(
        lines.withColumns(_typed_fields()), fault=_first_validation_error()
    )
    return lines.select(
        "file_name",
        F.when(all_not_null("fault"), line).alias("line_text"),
        *RAW_FLIGHT,
        "fault.*"
    )


def filter_valid_flights(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter(F.col("reason").isNull()).select(*RAW_FLIGHT)


def filter_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines to send back to the supplier, each with its raw text and first validation error."""
    return parsed_lines.filter(all_not_null("reason")).select(
        "file_name", "line_text", "reason", "field_name"
    )
