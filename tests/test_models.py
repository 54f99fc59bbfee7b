"""Tests that compare models with closed-form solutions and check their accuracy on held-out dates."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blocktime.analytics.reports import filter_completed_flights
from blocktime.models import arrivals, attribution, clusters, departures
from blocktime.models.linear import LinearModel
from blocktime.plans import predictions
from tests.builders import make_flight, flights, collect_records, values
from tests.comparison import assert_same_rows

FIRST_SCORED_DATE = predictions.FIRST_SCORED_DATE


def test_linear_model_save_load_round_trip(spark, tmp_path):
    for model in (
        LinearModel(0.1 + 0.2, {"dep_delay": -1e-17, "taxi_out": 3.0}),
        LinearModel(0.0, {}),
    ):
        model.save(spark, str(tmp_path))
        assert LinearModel.load(spark, str(tmp_path)) == model


def test_carrier_regressions_match_least_squares(spark, medium):
    completed_pdf = filter_completed_flights(
        medium.read("flights"),
        "unique_carrier",
        *arrivals.TAKEOFF_FEATURES,
        "arr_delay",
    ).toPandas()
    rows_by_carrier = {
        carrier: rows
        for carrier, rows in completed_pdf.groupby("unique_carrier")
        if len(rows) >= 30
    }
    actual = collect_records(predictions.arrival_delay_regression(spark, medium.folder))
    assert sorted(row["unique_carrier"] for row in actual) == sorted(rows_by_carrier)
    for carrier, flight_count, *coefficients, rmse in map(dict.values, actual):
        rows = rows_by_carrier[carrier]
        design_matrix = np.column_stack(
            [np.ones(len(rows)), rows[list(arrivals.TAKEOFF_FEATURES)]]
        )
        expected, (sse,), *_ = np.linalg.lstsq(design_matrix, rows["arr_delay"])
        assert [flight_count, *coefficients, rmse] == pytest.approx(
            [len(rows), *expected, (sse / len(rows)) ** 0.5]
        )


def test_collinear_fit_is_not_reported_but_still_predicts(spark):
    collinear_rows = (
        make_flight(
            dep_delay=n, taxi_out=3 * n + 1, arr_delay=2 * n, distance=n * n / 7
        )
        for n in range(40)
    )
    flights_df = flights(spark, *collinear_rows)
    assert arrivals.fit_carrier_regressions(flights_df).isEmpty()
    assert values(
        flights_df, arrivals.fit_arrival_delay(flights_df).value()
    ) == pytest.approx(values(flights_df, "arr_delay"), abs=1e-9)


def test_classifier_outperforms_departure_delay_baseline(spark, medium):
    scored_pdf = predictions.ontime_classifier(spark, medium.folder).toPandas()
    completed_df = filter_completed_flights(
        medium.read("flights"), *arrivals.TAKEOFF_FEATURES, "arr_delay"
    )
    assert (
        len(scored_pdf)
        == completed_df.where(F.col("fl_date") >= FIRST_SCORED_DATE).count()
        and scored_pdf["probability"].between(0, 1).all()
    )
    baseline_error = ((scored_pdf["dep_delay"] < 15) != scored_pdf["on_time"]).mean()
    assert (
        (scored_pdf["probability"] - scored_pdf["on_time"]) ** 2
    ).mean() <= 0.8 * baseline_error


@pytest.mark.parametrize(
    ("arr_delays", "low", "high"),
    [([], 0.5, 0.5), ([0] * 9, 0.9, 1), ([99] * 9, 0, 0.1)],
)
def test_classifier_handles_empty_or_single_class_training_data(
    spark, arr_delays, low, high
):
    train_df = flights(spark, *(make_flight(arr_delay=delay) for delay in arr_delays))
    model = arrivals.fit_on_time(arrivals.label_takeoffs(train_df))
    (probability,) = values(
        arrivals.with_on_time_probability(flights(spark, make_flight()), model),
        "probability",
    )
    assert low <= probability <= high


def test_classifier_handles_extreme_distances_and_separable_classes(spark):
    rows = [
        make_flight(dep_delay=delay, arr_delay=delay, distance=miles)
        for delay in (0, 60)
        for miles in (1e300, -1e300)
    ]
    takeoffs_df = arrivals.label_takeoffs(flights(spark, *rows))
    scored_df = arrivals.with_on_time_probability(
        takeoffs_df, arrivals.fit_on_time(takeoffs_df)
    )
    assert values(scored_df, "probability") == pytest.approx([1, 1, 0, 0], abs=0.01)


def test_delay_risk_is_calibrated_and_ranks_late_flights_higher(spark, medium_dir):
    scored_pdf = predictions.departure_delay_risk(spark, medium_dir).toPandas()
    is_late = scored_pdf["late"]
    assert (
        scored_pdf["risk"].between(0, 1).all()
        and abs(scored_pdf["risk"].mean() - is_late.mean()) <= 0.06
    )
    auc = (scored_pdf["risk"].rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert auc >= 0.59


def test_unseen_categories_fall_back_to_base_rate(spark):
    train_df = flights(
        spark, *[make_flight(dep_delay=60)] * 100, *[make_flight(dep_delay=0)] * 300
    )
    model = departures.DelayRiskModel.fit(departures.label_departures(train_df))
    unseen_df = flights(
        spark, make_flight(origin="NEW", unique_carrier="N0", crs_dep_time="9999")
    )
    assert values(model.score(unseen_df), "risk") == [pytest.approx(0.25, abs=0.01)]


def test_forecast_outperforms_persistence_and_mean_baselines(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    completed_df = filter_completed_flights(
        spark.read.parquet(f"{data_dir}/flights.parquet"),
        "fl_date",
        "origin",
        "dep_delay",
    )
    daily_pdf = (
        completed_df.groupBy("origin", "fl_date")
        .agg(F.count("*").alias("n"), F.avg("dep_delay").alias("mean"))
        .toPandas()
    )
    daily_pdf["yesterday"] = (
        daily_pdf.sort_values("fl_date").groupby("origin")["mean"].shift(fill_value=0)
    )
    train_pdf = daily_pdf[daily_pdf["fl_date"] < FIRST_SCORED_DATE]
    result_pdf = (
        predictions.airport_delay_forecast(spark, data_dir).toPandas().merge(daily_pdf)
    )
    assert len(result_pdf) == len(daily_pdf) - len(train_pdf)
    assert (result_pdf["flights"] == result_pdf["n"]).all() and np.allclose(
        result_pdf["actual"], result_pdf["mean"]
    )

    def compute_weighted_sse(forecast):
        return (result_pdf["flights"] * (forecast - result_pdf["actual"]) ** 2).sum(
            skipna=False
        )

    assert compute_weighted_sse(result_pdf["forecast"]) <= 0.8 * compute_weighted_sse(
        result_pdf["yesterday"]
    )
    assert compute_weighted_sse(result_pdf["forecast"]) < compute_weighted_sse(
        np.average(train_pdf["mean"], weights=train_pdf["n"])
    )


def test_forecast_does_not_leak_same_day_or_future_data(medium):
    cutoff_date = date(2015, 5, 10)
    flights_df = medium.read("flights")
    perturbed_delay = F.when(
        F.col("fl_date") >= cutoff_date, F.col("dep_delay") + 500
    ).otherwise(F.col("dep_delay"))
    baseline_df, perturbed_df = (
        departures.forecast_daily_delays(df)
        .where(F.col("fl_date") <= cutoff_date)
        .drop("actual")
        for df in (flights_df, flights_df.withColumn("dep_delay", perturbed_delay))
    )
    assert_same_rows(baseline_df, perturbed_df)


def test_delay_effect_estimation_raises_if_not_converged(medium, monkeypatch):
    monkeypatch.setattr(attribution, "_MOST_STEPS", 2)
    with pytest.raises(RuntimeError, match="not within"):
        attribution.estimate_delay_effects(medium.read("flights"))
    assert attribution.estimate_delay_effects(medium.read("flights").limit(0)).isEmpty()


def test_delay_effects_match_ridge_solution(spark, medium):
    completed_pdf = filter_completed_flights(
        medium.read("flights"), *attribution.FACTOR_COLUMNS.values(), "arr_delay"
    ).toPandas()
    factors_pdf = completed_pdf[list(attribution.FACTOR_COLUMNS.values())]
    design_matrix = pd.get_dummies(
        factors_pdf,
        prefix=list(attribution.FACTOR_COLUMNS),
        prefix_sep="=",
        dtype=float,
    )
    normal_matrix = design_matrix.T @ design_matrix + np.diag(
        0.01 * design_matrix.sum()
    )
    expected_effects = np.linalg.solve(
        normal_matrix,
        design_matrix.T
        @ (completed_pdf["arr_delay"] - completed_pdf["arr_delay"].mean()),
    )

    result_pdf = predictions.delay_attribution(spark, medium.folder).toPandas()
    assert len(result_pdf) == len(expected_effects)
    result_pdf = result_pdf.set_index(
        result_pdf["factor"] + "=" + result_pdf["code"]
    ).loc[design_matrix.columns]
    np.testing.assert_array_equal(result_pdf["flights"], design_matrix.sum())
    np.testing.assert_allclose(
        result_pdf["avg_arr_delay"],
        design_matrix.T @ completed_pdf["arr_delay"] / design_matrix.sum(),
    )
    np.testing.assert_allclose(result_pdf["effect"], expected_effects, atol=0.01)


def test_clusters_converge_and_explain_sufficient_variance(spark, medium):
    result_pdf = (
        predictions.airport_delay_clusters(spark, medium.folder)
        .toPandas()
        .set_index("origin")
        .sort_index()
    )
    completed_pdf = filter_completed_flights(
        medium.read("flights"), "origin", "dep_delay", "crs_dep_time"
    ).toPandas()
    completed_pdf = completed_pdf[
        completed_pdf["crs_dep_time"].str.fullmatch("[0-9]{4}")
    ]
    time_bucket = np.digitize(completed_pdf["crs_dep_time"].astype(int), [1100, 1660])
    late_by_bucket = (completed_pdf["dep_delay"] >= 15).groupby(
        [completed_pdf["origin"], time_bucket]
    )
    expected = late_by_bucket.mean().unstack()[
        (late_by_bucket.size().unstack() >= 5).all(axis=1)
    ]
    points = result_pdf[clusters.LATE_RATE_COLUMNS].to_numpy()
    assert list(result_pdf.index) == list(expected.index) and np.allclose(
        points, expected
    )

    centroids = np.array(
        [
            points[result_pdf["cluster_id"] == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), result_pdf["cluster_id"]]
    assert np.allclose(assigned_distances, distances.min(axis=1))
    assert (assigned_distances**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_distinct_delay_profiles_get_separate_clusters_when_fewer_than_k(spark):
    delays = {"A": 0, "B": 0, "C": 60}
    rows = [
        make_flight(origin=code, dep_delay=delay, crs_dep_time=scheduled_time)
        for code, delay in delays.items()
        for scheduled_time in ("0800", "1200", "2000") * 5
    ]
    result_df = clusters.cluster_airports(flights(spark, *rows))
    assert dict(values(result_df, "origin", "cluster_id")) == {"A": 0, "B": 0, "C": 1}
