"""Data quality checks for raw flights before loading, and for the output of time correction."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.functions.clock import is_hhmm
from blocktime.functions.geo import great_circle_miles
from blocktime.functions.instants import DAY, MINUTE, seconds_between
from blocktime.functions.predicates import all_not_null, is_finite
from blocktime.operators.correction import (
    REJECT_REASONS,
    filter_accepted_flights,
    select_flight_columns,
    with_corrected_times,
)
from blocktime.operators.frames import (
    single_row_df,
    with_columns_evaluated_once,
    prefix_columns,
)
from blocktime.runtime import required_task_count
from blocktime.schemas import CLOCKS, EVENT_TIME_COLUMNS, FLIGHT_KEY, RAW_FLIGHT

# A reported distance is suspect if it differs from the great-circle distance by more than this.
DISTANCE_TOLERANCE_MILES = 5


def profile_columns(df: DataFrame) -> DataFrame:
    """Count nulls, exact distinct values, empty strings and invalid HHMM times for each flight column.

    Each column is scanned once, unpivoted and aggregated to value counts before the shuffle. All metrics
    derive from those counts, so HHMM validation runs once per distinct value.
    """
    flights = select_flight_columns(df)

    def count_values(dtype: str) -> DataFrame:
        columns = [
            column for column, column_type in flights.dtypes if column_type == dtype
        ]
        counts = (
            flights.select(F.posexplode(F.array(columns))).groupBy("pos", "col").count()
        )
        return counts.select(
            F.lit(columns)[F.col("pos")], F.col("col").cast("string"), "count"
        )

    dtypes = sorted({dtype for _, dtype in flights.dtypes})
    value_counts = reduce(DataFrame.union, map(count_values, dtypes)).toDF(
        "column_name", "value", "count"
    )
    all_columns = single_row_df(df.sparkSession).select(
        F.explode(F.lit(flights.columns)).alias("column_name")
    )
    value = F.col("value")
    column_name = F.col("column_name")
    string_columns = [
        column for column, dtype in RAW_FLIGHT.items() if dtype == "string"
    ]

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum("count")).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(
                column_name.isin(string_columns), count_rows_where(value == "")
            ).alias("empty_count"),
            F.when(
                column_name.isin(*CLOCKS),
                count_rows_where((value != "") & ~is_hhmm(value)),
            ).alias("bad_clock_count"),
        )
    )


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Return flights that are reported more than once. ``versions`` is 1 if the rows are exact duplicates.

    Nearly all rows are unique, so map-side aggregation would hold a whole input partition in memory without
    reducing the shuffle. Repartitioning by flight key first serves both aggregations, and the partition count
    scales with the input size.
    """
    return (
        flights.filter(all_not_null(*FLIGHT_KEY))
        .repartition(required_task_count(flights), *FLIGHT_KEY)
        .groupBy(*RAW_FLIGHT)
        .count()
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("count").alias("reports"),
            F.count("*").alias("versions"),
            F.min("arr_delay").alias("min_arr_delay"),
            F.max("arr_delay").alias("max_arr_delay"),
        )
        .filter(F.col("reports") > 1)
    )


def reconcile_flight_counts(assessed_flights: DataFrame) -> DataFrame:
    """Reconcile raw row counts per date against rejections by reason, corrected flights and events by type."""
    is_accepted = F.col("reason").isNull()
    return (
        with_corrected_times(assessed_flights)
        .groupBy("fl_date")
        .agg(
            F.count("*").alias("raw_rows"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            ),
            F.count_if(is_accepted).alias("corrected"),
            *(
                F.count_if(is_accepted & all_not_null(time_col)).alias(event_type)
                for event_type, time_col in EVENT_TIME_COLUMNS.items()
            ),
            F.count_if(
                is_accepted & F.coalesce(*EVENT_TIME_COLUMNS.values()).isNull()
            ).alias("eventless"),
        )
    )


def find_clock_delay_conflicts(corrected_flights: DataFrame) -> DataFrame:
    """Return corrected flights whose timestamps contradict their reported delays, with the gaps in minutes.

    Gaps of whole days mean that the overnight correction chose the wrong date, as happens when a departure
    is delayed past midnight.
    """

    def gap_minutes(scheduled_col: str, actual_col: str, delay_col: str) -> Column:
        return (seconds_between(scheduled_col, actual_col) / MINUTE).cast(
            "bigint"
        ) - F.col(delay_col)

    dep_gap = F.col("dep_gap")
    arr_gap = F.col("arr_gap")
    minutes_per_day = DAY // MINUTE
    has_partial_day_gap = (dep_gap % minutes_per_day != 0) | (
        arr_gap % minutes_per_day != 0
    )
    return (
        with_columns_evaluated_once(
            corrected_flights,
            dep_gap=gap_minutes("crs_dep_time", "dep_time", "dep_delay"),
            arr_gap=gap_minutes("crs_arr_time", "arr_time", "arr_delay"),
        )
        .filter((dep_gap != 0) | (arr_gap != 0))
        .select(*FLIGHT_KEY, dep_gap, arr_gap)
        .withColumn(
            "finding",
            F.when(has_partial_day_gap, "inconsistent").otherwise("wrong_day"),
        )
    )


def measure_daylight_saving_effects(assessed_flights: DataFrame) -> DataFrame:
    """Count flights per time zone pair by the time shift and duration error caused by assuming standard time."""
    return (
        filter_accepted_flights(assessed_flights)
        .filter(all_not_null("origin_dst_offset", "dest_dst_offset"))
        .withColumnsRenamed(
            {
                "origin_dst_offset": "dep_shift_seconds",
                "dest_dst_offset": "arr_shift_seconds",
            }
        )
        .groupBy("origin_zone", "dest_zone", "dep_shift_seconds", "arr_shift_seconds")
        .agg(
            (F.col("arr_shift_seconds") - F.col("dep_shift_seconds")).alias(
                "duration_error_seconds"
            ),
            F.count("*").alias("flights"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
    )


def audit_route_distances(
    flights: DataFrame, airport_positions: DataFrame
) -> DataFrame:
    """Compare reported and great-circle distances per route to detect incorrect units and coordinates."""
    route_keys = ["origin_airport_seq_id", "dest_airport_seq_id"]
    coordinates = (
        F.col(f"{side}_{axis}")
        for side in ("origin", "dest")
        for axis in ("latitude", "longitude")
    )
    exceeds_tolerance = (
        F.abs(F.col("distance") - F.col("great_circle_miles"))
        > DISTANCE_TOLERANCE_MILES
    )
    return (
        flights.filter(
            is_finite("distance") & (F.col(route_keys[0]) != F.col(route_keys[1]))
        )
        .groupBy(*route_keys, "distance")
        .count()
        .join(prefix_columns(airport_positions, "origin"), route_keys[0])
        .join(prefix_columns(airport_positions, "dest"), route_keys[1])
        .withColumn("great_circle_miles", great_circle_miles(*coordinates))
        .groupBy(*route_keys, "great_circle_miles")
        .agg(
            F.sum("count").alias("flights"),
            F.sum(F.when(exceeds_tolerance, F.col("count")).otherwise(0)).alias(
                "suspect_flights"
            ),
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
        )
    )


def find_stale_airport_references(
    flights: DataFrame, airport_versions: DataFrame
) -> DataFrame:
    """Find references to an airport version on dates when a different version, or none yet, was in effect."""
    flight_date = F.col("fl_date")
    reference_counts = (
        flights.filter(all_not_null("fl_date"))
        .select(
            flight_date,
            F.explode(F.array("origin_airport_seq_id", "dest_airport_seq_id")).alias(
                "used_id"
            ),
        )
        .groupBy("used_id", flight_date)
        .count()
        .join(
            airport_versions.select(
                F.col("airport_seq_id").alias("used_id"), "airport_id"
            ),
            "used_id",
        )
    )
    is_effective_version = (
        (F.col("airport_id") == F.col("valid_airport_id"))
        & (F.col("valid_start_date") <= flight_date)
        & (F.col("valid_end_date").isNull() | (flight_date < F.col("valid_end_date")))
    )
    return (
        reference_counts.join(
            prefix_columns(airport_versions, "valid"), is_effective_version, "left"
        )
        .filter(~F.col("used_id").eqNullSafe(F.col("valid_airport_seq_id")))
        .groupBy("used_id", F.col("valid_airport_seq_id").alias("in_force_id"))
        .agg(
            F.sum("count").alias("uses"),
            F.min(flight_date).alias("first_date"),
            F.max(flight_date).alias("last_date"),
        )
    )
