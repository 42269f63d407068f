"""Tests for the ML models. Predictions are evaluated on held-out rides."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelake.learning import linear_model
from ridelake.learning import queries as learning
from ridelake.learning.ride_duration import predict_durations
from ridelake.learning.rider_type import score_casual_rides
from ridelake.learning.station_demand import forecast_departures
from ridelake.learning.station_profiles import cluster_profiles, hourly_profiles
from ridelake.reports.queries import staging_trips
from ridelake.reports.staging import stage_trips
from ridelake.sql_files import load_sql
from tests.support.builders import create_input_df, make_trip
from tests.support.compare import (
    assert_same_rows,
    read_input_rows,
    collect_rows,
    run_sql,
)

CUTOFF = date(2025, 2, 1)


def is_before_cutoff(row: dict) -> bool:
    return row["started_at"] is not None and row["started_at"].date() < CUTOFF


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def test_ride_duration_predictions(spark, any_data_dir, sample_dir):
    valid_rows = [
        {**row, "actual_min": row["duration_min"]}
        for row in run_sql(
            load_sql("reports", "staging_trips"), any_data_dir
        ).to_pylist()
        if row["distance_km"] is not None and 1 <= (row["duration_min"] or 0) <= 180
    ]
    scored = collect_rows(learning.predict_ride_duration(spark, any_data_dir))
    passthrough_columns = ("ride_id", "started_at", "rideable_type", "actual_min")
    holdout_rows = [row for row in valid_rows if not is_before_cutoff(row)]
    assert_same_rows(
        select_columns(scored, *passthrough_columns),
        select_columns(holdout_rows, *passthrough_columns),
    )
    assert all(0 < row["predicted_min"] < math.inf for row in scored)

    if any_data_dir == sample_dir:
        train_median = np.median(
            [row["actual_min"] for row in valid_rows if is_before_cutoff(row)]
        )
        total_abs_error = sum(
            abs(row["predicted_min"] - row["actual_min"]) for row in scored
        )
        assert total_abs_error < 0.5 * sum(
            abs(train_median - row["actual_min"]) for row in scored
        )


def test_duration_prediction_has_no_target_leakage(spark):
    holdout_trips = [
        make_trip("quick", "2025-02-10 08:00", 2),
        make_trip("slow", "2025-02-10 08:00", 170),
    ]
    predictions = predict_durations(
        stage_trips(
            create_input_df(spark, "trips", [make_trip("only one"), *holdout_trips])
        )
    )
    assert [row.predicted_min for row in predictions.collect()] == pytest.approx(
        [12, 12]
    )


def test_rider_type_predictions(spark, any_data_dir, sample_dir):
    def is_labelled(row: dict) -> bool:
        return row["member_casual"] in ("member", "casual")

    dated_rows = [
        row for row in read_input_rows(any_data_dir, "trips") if row["started_at"]
    ]
    rows_to_score = [
        row for row in dated_rows if not (is_labelled(row) and is_before_cutoff(row))
    ]
    scored = collect_rows(learning.predict_rider_type(spark, any_data_dir))
    passthrough_columns = ("ride_id", "started_at", "member_casual")
    assert_same_rows(
        select_columns(scored, *passthrough_columns),
        select_columns(rows_to_score, *passthrough_columns),
    )
    assert all(0 <= row["casual_probability"] <= 1 for row in scored)

    if any_data_dir == sample_dir:
        labelled = pd.DataFrame(filter(is_labelled, scored))
        is_casual = labelled["member_casual"] == "casual"
        mean_rank = labelled["casual_probability"].rank()[is_casual].mean()
        roc_auc = (mean_rank - (is_casual.sum() + 1) / 2) / (~is_casual).sum()
        assert roc_auc > 0.8


def test_scores_are_null_with_insufficient_training_data(spark):
    holdout_trip = make_trip("later", "2025-02-10 08:00")
    durations = predict_durations(
        stage_trips(create_input_df(spark, "trips", [holdout_trip]))
    )
    assert [row.predicted_min for row in durations.collect()] == [None]
    rider_scores = score_casual_rides(
        stage_trips(
            create_input_df(spark, "trips", [make_trip("a member"), holdout_trip])
        )
    )
    assert [row.casual_probability for row in rider_scores.collect()] == [None]


def test_station_forecast(spark, any_data_dir, sample_dir):
    counts = Counter(
        (row["start_station_id"], row["started_at"].date())
        for row in read_input_rows(any_data_dir, "trips")
        if row["start_station_id"] is not None and row["started_at"]
    )
    train_stations = {station for station, day in counts if day < CUTOFF}
    days = [CUTOFF + timedelta(days=n) for n in range(28)]
    forecast = learning.forecast_station_demand(spark, any_data_dir).collect()
    assert sorted(row[:3] for row in forecast) == sorted(
        (station, day, counts[station, day])
        for station in train_stations
        for day in days
    )
    assert all(0 <= row.predicted_trips < math.inf for row in forecast)

    if any_data_dir == sample_dir:
        baseline_dates = {
            day: CUTOFF + timedelta(days=n % 7 - 7) for n, day in enumerate(days)
        }
        baseline_sse = sum(
            (counts[id_, baseline_dates[day]] - actual) ** 2
            for id_, day, actual, _ in forecast
        )
        assert (
            sum((predicted - actual) ** 2 for _, _, actual, predicted in forecast)
            < 0.8 * baseline_sse
        )


def test_forecast_for_busy_stations_is_robust_to_outliers_and_closures(spark):
    """High trip counts make sampling noise negligible, which exposes any model bias."""

    def simulate_departures(station: str, day: date) -> int:
        weekday_trips, weekend_trips = {"office": (900, 300), "park": (300, 700)}.get(
            station, (200, 200)
        )
        is_renumbered = day >= date(2025, 1, 10)
        if station == ("old number" if is_renumbered else "new number"):
            return 0
        typical_trips = weekend_trips if day.weekday() >= 5 else weekday_trips
        return typical_trips // 10 if day == date(2025, 1, 25) else typical_trips

    stations = ["office", "park", "old number", "new number"]
    days = [CUTOFF + timedelta(days=n) for n in range(-60, 28)]
    counts = [
        (station, day, simulate_departures(station, day))
        for station in stations
        for day in days
    ]
    counts.append(("wrong clock", date(1970, 1, 1), 5))
    staged = spark.createDataFrame(
        counts, "start_station_id string, started_at_date date, n int"
    )
    forecast = forecast_departures(
        staged.withColumn("n", F.explode(F.array_repeat("n", "n")))
    )

    rows = forecast.collect()
    assert len(rows) == 5 * 28
    for row in rows:
        assert row.predicted_trips == pytest.approx(row.actual_trips, rel=0.02, abs=0.1)


def test_forecast_trains_on_full_history(spark):
    def predict_total_trips(*ages_in_days: int) -> float:
        departures = [("a", CUTOFF - timedelta(days=age)) for age in ages_in_days]
        staged = spark.createDataFrame(
            departures, "start_station_id string, started_at_date date"
        )
        return forecast_departures(staged).agg(F.sum("predicted_trips")).first()[0]

    assert predict_total_trips(63) > 0
    assert predict_total_trips(7, 7, 7, 63, 63, 63, 63) > predict_total_trips(
        7, 7, 7, 63, 63, 63
    )


def test_convergence_failure_is_logged(spark, sample_dir, monkeypatch, caplog):
    monkeypatch.setattr(linear_model, "_MAX_ITERATIONS", 1)
    learning.predict_rider_type(spark, sample_dir)
    assert "not converged" in caplog.text


def test_forecast_has_no_future_data_leakage(spark, sample_dir):
    staged = staging_trips(spark, sample_dir)
    history = staged.where(F.col("started_at_date") < CUTOFF)
    forecasts = [
        forecast_departures(df).drop("actual_trips") for df in (staged, history)
    ]
    assert_same_rows(*forecasts)


def test_station_clusters(spark, any_data_dir, sample_dir):
    hourly_counts = {}
    for row in read_input_rows(any_data_dir, "trips"):
        if row["start_station_id"] is not None and row["started_at"]:
            hourly_counts.setdefault(row["start_station_id"], np.zeros(24))[
                row["started_at"].hour
            ] += 1
    shares = {
        id_: counts / counts.sum()
        for id_, counts in hourly_counts.items()
        if counts.sum() >= 20
    }

    rows = learning.cluster_station_profiles(spark, any_data_dir).collect()
    assert sorted(row.start_station_id for row in rows) == sorted(shares)
    centroids = {}
    for cluster in {row.cluster_id for row in rows}:
        members = [row.start_station_id for row in rows if row.cluster_id == cluster]
        assert cluster == min(members)
        centroids[cluster] = np.mean([shares[id_] for id_ in members], axis=0)
    assert len(centroids) <= 3
    for station, n_trips, hour_shares, cluster, squared_distance in rows:
        distances = {
            id_: ((shares[station] - centroid) ** 2).sum()
            for id_, centroid in centroids.items()
        }
        assert (n_trips, hour_shares) == (
            hourly_counts[station].sum(),
            pytest.approx(shares[station]),
        )
        assert squared_distance == pytest.approx(distances[cluster])
        assert squared_distance == pytest.approx(min(distances.values()))

    if any_data_dir == sample_dir:
        single_cluster_sse = np.var(list(shares.values()), axis=0).sum() * len(shares)
        assert sum(row.squared_distance for row in rows) <= 0.75 * single_cluster_sse


def test_identical_profiles_form_one_cluster(spark):
    trips = create_input_df(
        spark,
        "trips",
        [make_trip("x", start_station_id=station) for station in "ba" * 20],
    )
    clusters = cluster_profiles(hourly_profiles(trips)).select(
        "cluster_id", "squared_distance"
    )
    assert clusters.collect() == [("a", 0.0), ("a", 0.0)]
