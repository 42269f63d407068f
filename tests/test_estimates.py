"""Tests that approximate aggregates and samples stay within their stated error bounds."""

import math
from collections import Counter

import pytest

from ridelake.reports import queries as reports
from ridelake.reports.dashboard import stratified_sample
from ridelake.schema import TRIP_COLUMNS_WITH_SOURCE
from ridelake.sql_files import load_sql
from tests.support.builders import create_input_df, make_trip
from tests.support.compare import read_input_rows, collect_rows, run_sql


def test_approx_distinct_counts_are_within_tolerance(spark, any_data_dir):
    sql = load_sql("reports", "exact_distinct_counts")

    def index_by_period(rows: list[dict]) -> dict:
        return {(row["period_kind"], row["period_start"]): row for row in rows}

    exact = index_by_period(run_sql(sql, any_data_dir).to_pylist())
    estimated = index_by_period(
        collect_rows(reports.approx_distinct_rides(spark, any_data_dir))
    )
    assert estimated.keys() == exact.keys()
    for period, expected in exact.items():
        assert estimated[period]["trips"] == expected["trips"]
        for metric in ("rides", "routes"):
            tolerance = max(0.05 * expected[metric], 3) if expected[metric] else 0
            assert abs(estimated[period][metric] - expected[metric]) <= tolerance


def test_duration_quantiles_are_within_rank_tolerance(spark, any_data_dir):
    sql = load_sql("reports", "sorted_station_durations")
    durations = dict(zip(*run_sql(sql, any_data_dir).to_pydict().values()))
    estimated = collect_rows(reports.approx_duration_quantiles(spark, any_data_dir))
    assert sorted(row["start_station_id"] for row in estimated) == sorted(durations)
    for row in estimated:
        minutes = durations[row["start_station_id"]]
        assert row["trips"] == len(minutes)
        for column, quantile in {
            "p50_min": 0.5,
            "p90_min": 0.9,
            "p99_min": 0.99,
        }.items():
            min_rank = max(math.floor((quantile - 0.005) * len(minutes)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(minutes)), len(minutes))
            assert minutes[min_rank - 1] <= row[column] <= minutes[max_rank - 1]


def test_sample_represents_every_stratum(spark, any_data_dir):
    def get_stratum(row: dict) -> tuple:
        return row["started_at"] and row["started_at"].date(), row["member_casual"]

    def count_occurrences(rows: list[dict]) -> Counter:
        return Counter(
            repr([row[name] for name in TRIP_COLUMNS_WITH_SOURCE]) for row in rows
        )

    trips = read_input_rows(any_data_dir, "trips")
    sample = collect_rows(reports.dashboard_sample(spark, any_data_dir))
    stratum_sizes = Counter(map(get_stratum, trips))
    assert Counter(map(get_stratum, sample)) == {
        key: min(size, 50) for key, size in stratum_sizes.items()
    }
    assert all(row["stratum_rows"] == stratum_sizes[get_stratum(row)] for row in sample)
    assert count_occurrences(sample) <= count_occurrences(trips)
    assert sum(row["weight"] for row in sample) == pytest.approx(len(trips))

    electric_count = sum(row["rideable_type"] == "electric_bike" for row in trips)
    weighted_estimate = sum(
        row["weight"] for row in sample if row["rideable_type"] == "electric_bike"
    )
    assert abs(weighted_estimate - electric_count) <= 0.05 * len(trips)


def test_duplicate_rows_are_sampled_independently(spark):
    trips = create_input_df(
        spark, "trips", [make_trip("a")] * 500 + [make_trip("b")] * 500
    )
    sample_counts = Counter(
        row.ride_id for row in stratified_sample(trips, per_stratum=200).collect()
    )
    assert sample_counts.total() == 200
    assert 70 < sample_counts["a"] < 130
