"""Validate raw flights and convert their local HHMM times to comparable timestamps.

The conversion uses each airport's *standard* offset all year. This avoids gaps and repeated hours, but
timestamps are an hour ahead of true UTC during daylight saving time. Use :func:`daylight_aware_times`
to get true UTC when combining with other data.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.functions.clock import hhmm_to_instant, is_hhmm, roll_overnight
from blocktime.functions.instants import DAY, MINUTE, add_seconds
from blocktime.functions.predicates import all_not_null
from blocktime.functions.text import coerce
from blocktime.operators.frames import lowercase_column_names
from blocktime.operators.zones import ZoneLookup, standard_offset
from blocktime.schemas import (
    CLOCKS_BY_SIDE,
    CORRECTED_FLIGHT,
    FLIGHT_KEY,
    RAW_FLIGHT,
    REQUIRED_FLIGHT_FIELDS,
)

# Reject reasons, in the order they are checked.
INVALID, UNKNOWN_AIRPORT, UNKNOWN_ZONE = REJECT_REASONS = (
    "invalid",
    "unknown_airport",
    "unknown_zone",
)

_TIMES_AFTER_DEPARTURE = ("wheels_off", "wheels_on", "crs_arr_time", "arr_time")


def select_flight_columns(df: DataFrame) -> DataFrame:
    """Select the 19 flight columns, matching names case-insensitively and dropping any others."""
    return lowercase_column_names(df).select(*RAW_FLIGHT)


def validate_flights(df: DataFrame) -> DataFrame:
    """Cast the flight columns to their schema types and add a ``valid`` flag.

    A flight is valid if it has all required fields and every value stored as a different type can be
    converted: ``"8.00"`` is a valid number of minutes, but ``8.5`` is not.
    """
    flights = select_flight_columns(df)
    cast_columns, casts_valid = {}, F.lit(True)
    for name, source_type in flights.dtypes:
        if source_type != RAW_FLIGHT[name]:
            value = coerce(
                F.col(name).cast("string"),
                RAW_FLIGHT[name],
                F.lit(source_type == "string"),
            )
            cast_columns[name] = value
            casts_valid &= F.col(name).isNull() | value.isNotNull()
    typed_df = flights.withColumns({**cast_columns, "valid": casts_valid})
    return typed_df.withColumn(
        "valid", F.col("valid") & all_not_null(*REQUIRED_FLIGHT_FIELDS)
    )


def _is_missing_offsets(side: str) -> Column:
    """Check whether ``side`` has a time zone and a time to convert, but no offsets for the flight date."""
    first, second, third = (is_hhmm(name) for name in CLOCKS_BY_SIDE[side])
    return (
        all_not_null(f"{side}_zone")
        & F.col(f"{side}_utc_offset").isNull()
        & (first | second | third)
    )


@cache
def _reject_reason() -> Column:
    return (
        F.when(~F.col("valid"), INVALID)
        .when(~(F.col("origin_known") & F.col("dest_known")), UNKNOWN_AIRPORT)
        .when(_is_missing_offsets("origin") | _is_missing_offsets("dest"), UNKNOWN_ZONE)
    )


def assess_flights(df: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Return one row per flight with both airports' time zones and offsets, and the reject ``reason``, if any."""
    flights = validate_flights(df)
    for side in CLOCKS_BY_SIDE:
        flights = zones.with_offsets(flights, side)
    return flights.withColumn("reason", _reject_reason())


def filter_accepted_flights(assessed_df: DataFrame) -> DataFrame:
    return assessed_df.filter(F.col("reason").isNull())


def rejected_flights(assessed_df: DataFrame) -> DataFrame:
    """Return the rejected flights in the raw schema, with their reject reason."""
    return assessed_df.filter(all_not_null("reason")).select(*RAW_FLIGHT, "reason")


@cache
def _same_day_timestamps() -> dict[str, Column]:
    return {
        name: hhmm_to_instant("fl_date", name, standard_offset(side))
        for side, names in CLOCKS_BY_SIDE.items()
        for name in names
    }


@cache
def _rollover_and_offset_columns() -> dict[str, Column]:
    def applied_offset(side: str, runway_time: str) -> Column:
        return (
            F.when(all_not_null(runway_time), standard_offset(side))
            .otherwise(0)
            .cast("double")
        )

    return {
        **{
            name: roll_overnight(F.col(name), F.col("dep_time"))
            for name in _TIMES_AFTER_DEPARTURE
        },
        "dep_airport_tzoffset": applied_offset("origin", "wheels_off"),
        "arr_airport_tzoffset": applied_offset("dest", "wheels_on"),
    }


def with_corrected_times(assessed_df: DataFrame) -> DataFrame:
    """Convert the six HHMM columns to timestamps, and add the two offsets that were applied.

    A time becomes null if it is not four digits or its airport has no time zone. All six are parsed against
    the scheduled departure date, so subsequent times that fall before the actual departure roll over to the
    next day. An airport's offset is reported only if the flight has a wheels-off or wheels-on time there,
    and is 0 otherwise.
    """
    return assessed_df.withColumns(_same_day_timestamps()).withColumns(
        _rollover_and_offset_columns()
    )


def corrected_flights(assessed_df: DataFrame) -> DataFrame:
    """Return the accepted flights in the corrected schema."""
    return with_corrected_times(filter_accepted_flights(assessed_df)).select(
        *CORRECTED_FLIGHT
    )


def daylight_aware_times(
    assessed_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return scheduled and actual times in true UTC for accepted flights with both zones and both scheduled times.

    The scheduled arrival is placed within the 24 hours after the scheduled departure. Actual times are derived
    from the reported delays, so they fall on the correct day regardless of the delay length.
    ``passthrough_columns`` are appended unchanged.
    """
    scheduled_df = filter_accepted_flights(assessed_df).filter(
        all_not_null("origin_zone", "dest_zone")
        & is_hhmm("crs_dep_time")
        & is_hhmm("crs_arr_time")
    )
    same_day_arrival = hhmm_to_instant(
        "fl_date", "crs_arr_time", F.col("dest_utc_offset")
    )
    diff_seconds = F.unix_seconds(same_day_arrival) - F.unix_seconds("scheduled_dep")
    return (
        scheduled_df.withColumn(
            "scheduled_dep",
            hhmm_to_instant("fl_date", "crs_dep_time", F.col("origin_utc_offset")),
        )
        .withColumn(
            "scheduled_arr",
            add_seconds("scheduled_dep", F.pmod(diff_seconds - 1, F.lit(DAY)) + 1),
        )
        .select(
            *FLIGHT_KEY,
            "scheduled_dep",
            "scheduled_arr",
            add_seconds("scheduled_dep", F.col("dep_delay") * MINUTE).alias(
                "actual_dep"
            ),
            add_seconds("scheduled_arr", F.col("arr_delay") * MINUTE).alias(
                "actual_arr"
            ),
            *passthrough_columns,
        )
    )
