"""Tests that samples and sketches stay within their error bounds."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from blocktime.analytics import estimates
from blocktime.operators.sampling import sample_rows
from blocktime.plans import reports, streams
from blocktime.plans.common_sql import COMPLETED, MESSAGES
from blocktime.runtime import session_settings
from tests.builders import make_flight, flights, collect_records, values
from tests.comparison import assert_same_rows, run_sql


def assert_binomial(sample_size: int, population_size: int, rate: float) -> None:
    assert (
        abs(sample_size - population_size * rate)
        <= 2 + 5 * (population_size * rate * (1 - rate)) ** 0.5
    )


def assert_quantile(
    estimate: int, group: list[int], quantile: float, rank_error: float
) -> None:
    group = np.array(group)
    assert estimate in group
    assert (group < estimate).mean() <= quantile + rank_error and (
        group <= estimate
    ).mean() >= quantile - rank_error


def query_lists_by_group(query: str, data_dir: str) -> dict[tuple, list[int]]:
    rows = map(dict.values, run_sql(query, data_dir).to_pylist())
    return {(origin, period): group_values for origin, period, group_values in rows}


def test_sample_rate_holds_overall_and_for_busiest_origins(spark, medium):
    source_df = medium.read("flights")
    sample_df = reports.sample_flights(spark, medium.folder)
    source_counts, sample_counts = (
        Counter(values(df, *df.columns)) for df in (source_df, sample_df)
    )
    assert sample_counts <= source_counts
    assert_binomial(sample_counts.total(), source_counts.total(), 0.1)
    sample_counts_by_origin = Counter(row[3] for row in sample_counts.elements())
    for origin, row_count in Counter(
        row[3] for row in source_counts.elements()
    ).most_common(10):
        assert_binomial(sample_counts_by_origin[origin], row_count, 0.1)


def test_sample_depends_on_seed_not_file_splits(spark, medium, tmp_path):
    medium.read("flights").repartition(6).write.option(
        "parquet.block.size", 20_000
    ).parquet(str(tmp_path / "flights"))

    def draw_sample(seed):
        return sample_rows(spark.read.parquet(str(tmp_path / "flights")), 0.1, seed)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40k"}):
        small_split_sample = draw_sample(1).toArrow()
    assert_same_rows(draw_sample(1), small_split_sample)
    assert_binomial(
        draw_sample(1).intersectAll(draw_sample(2)).count(),
        small_split_sample.num_rows,
        0.1,
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    duplicates_df = spark.range(5_000).select(F.lit("same").alias("value"))
    duplicates_df.write.parquet(str(tmp_path / "copies"))
    for df in (duplicates_df, spark.read.parquet(str(tmp_path / "copies"))):
        assert_binomial(sample_rows(df, 0.3).count(), 5_000, 0.3)


@pytest.mark.parametrize(("rate", "share"), [(None, 1), (1, 1), (1.5, 1), (0, 0)])
def test_edge_case_sample_rates_return_all_or_no_rows(medium, rate, share):
    assert (
        sample_rows(medium.read("flights"), rate).count()
        == medium.read("flights").count() * share
    )


def test_sampled_late_arrival_rates_approximate_exact_rates(spark, medium_dir):
    query = f"""SELECT unique_carrier, count(*) AS n, avg((arr_delay >= 15)::INT) AS share FROM flights
        WHERE {COMPLETED} AND unique_carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY ALL HAVING n >= 200"""
    results = {
        row["unique_carrier"]: row
        for row in collect_records(reports.sampled_delay_estimate(spark, medium_dir))
    }
    for expected in run_sql(query, medium_dir).to_pylist():
        _, sample_size, late_rate, margin_of_error = results[
            expected["unique_carrier"]
        ].values()
        assert_binomial(sample_size, expected["n"], 0.1)
        assert abs(late_rate - expected["share"]) <= 2.5 / sample_size**0.5
        assert margin_of_error == pytest.approx(
            1.96 * (late_rate * (1 - late_rate) / sample_size) ** 0.5
        )


def test_delay_quantiles_are_within_rank_error(spark, medium_dir):
    query = f"""SELECT origin, date_trunc('month', fl_date)::DATE, list(dep_delay) FROM flights
        WHERE {COMPLETED} AND origin IS NOT NULL AND fl_date IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL"""
    groups = query_lists_by_group(query, medium_dir)
    results = collect_records(reports.delay_quantiles_approx(spark, medium_dir))
    assert len(results) == len(groups)
    for origin, month, row_count, *quantiles in map(dict.values, results):
        assert row_count == len(groups[origin, month])
        for estimate, quantile in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(estimate, groups[origin, month], quantile, 0.005)


def test_taxi_quantiles_are_within_rank_error(spark, medium_dir):
    query = f"""WITH {MESSAGES} SELECT origin, time_bucket(INTERVAL 1 HOUR, notify_time), list(taxi_out) FROM usable
        WHERE channel = 'wheelsoff' AND event_type = channel AND origin IS NOT NULL AND taxi_out IS NOT NULL
        GROUP BY ALL"""
    groups = query_lists_by_group(query, medium_dir)
    results = collect_records(streams.stream_taxi_quantiles(spark, medium_dir))
    assert len(results) == len(groups)
    for origin, hour, row_count, *quantiles in map(dict.values, results):
        group = groups[origin, hour.replace(tzinfo=None)]
        assert row_count == len(group)
        for estimate, quantile in zip(quantiles, (0.5, 0.9), strict=True):
            assert_quantile(estimate, group, quantile, 0.01)


def test_service_counts_are_within_five_percent(spark, medium_dir):
    query = """SELECT origin, period, count(*), count(DISTINCT (unique_carrier, dest, crs_dep_time))
        FROM (SELECT *, unnest([strftime(fl_date, '%Y-%m'), 'all']) AS period FROM flights)
        WHERE fl_date || origin || unique_carrier || dest || crs_dep_time IS NOT NULL GROUP BY ALL"""
    exact_counts = sorted(
        tuple(row.values()) for row in run_sql(query, medium_dir).to_pylist()
    )
    result_df = reports.distinct_services_approx(spark, medium_dir)
    for estimate, expected in zip(
        sorted(values(result_df, *result_df.columns)), exact_counts, strict=True
    ):
        assert estimate[:3] == expected[:3] and abs(estimate[3] - expected[3]) <= max(
            2, 0.05 * expected[3]
        )


def test_sketches_stay_accurate_for_high_cardinality_airport(spark):
    row_id, row_count = F.col("number"), 200_000
    numbered_df = flights(spark, make_flight()).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(row_count)))
    )
    flights_df = numbered_df.withColumns(
        {
            "dest": row_id.cast("string"),
            "dep_delay": row_id,
            "fl_date": F.lit(date(2015, 1, 1)) + row_id % 20,
        }
    )
    baseline_counts, counts_with_duplicates = (
        values(
            estimates.estimate_distinct_services(
                estimates.build_daily_service_sketches(df)
            ),
            "services",
        )
        for df in (flights_df, flights_df.union(flights_df).repartition(5))
    )
    assert (
        baseline_counts
        == counts_with_duplicates
        == [pytest.approx(row_count, rel=0.05)] * 2
    )
    (quantiles,) = values(
        estimates.estimate_delay_quantiles(flights_df.repartition(16)),
        "p50",
        "p90",
        "p99",
    )
    assert quantiles == pytest.approx(
        (0.5 * row_count, 0.9 * row_count, 0.99 * row_count), abs=0.005 * row_count
    )
