"""Unit tests for column expressions, using small hand-checkable inputs."""

from collections.abc import Callable
from datetime import date, datetime

import pytest
from pyspark.sql import Column, SparkSession

from ridelake.functions import csv_text
from ridelake.functions.coercion import parse_coordinate, parse_text, parse_time
from ridelake.functions.times import DurationLimits, Period
from ridelake.reports.staging import stage_trips
from tests.support.builders import create_input_df, make_trip


def assert_function_results(
    spark: SparkSession, column_fn: Callable[[Column], Column], expected: dict
) -> None:
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", column_fn(input_df.text)).collect()) == expected


def test_parse_text_preserves_values_except_null_markers(spark):
    unchanged_cases = {text: text for text in ["0042", "4410.10", " ", "none", " NA"]}
    assert_function_results(
        spark,
        parse_text,
        unchanged_cases | dict.fromkeys(["", "NA", "#N/A N/A", "null", None]),
    )


def test_parse_time_accepts_only_complete_valid_timestamps(spark):
    cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2025-02-29 08:00:00": None,
        "2025-01-10 24:00:00": None,
        "2025-01-10 08:00:00.1234567": None,
        "2025-01-10 08:00:00Z": None,
        "2025-01-10": None,
    }
    assert_function_results(spark, parse_time, cases)


def test_parse_coordinate_accepts_only_finite_decimals(spark):
    valid_cases = {" -1.5e2 ": -150.0, "+.5": 0.5, "999": 999.0}
    invalid_cases = dict.fromkeys(["1e999", "Infinity", "1d", "0x10", "38,4"])
    assert_function_results(spark, parse_coordinate, valid_cases | invalid_cases)


def test_normalizes_header_names(spark):
    cases = {
        " Ride ID\t": "ride_id",
        "Start-Station  Name": "start_station__name",
        "É\tA": "é\ta",
    }
    assert_function_results(spark, csv_text.normalize_name, cases)


def test_splits_csv_fields(spark):
    cases = {
        "a,, b": ["a", "", " b"],
        '"a","",b,': ["a", "", "b", ""],
        '"a,b","say ""hi""",""""': ["a,b", 'say "hi"', '"'],
        '"two\nlines",back\\': ["two\nlines", "back\\"],
        '5" nail, "x"': ['5" nail', ' "x"'],
    }
    assert_function_results(spark, csv_text.split_fields, cases)


def test_trip_across_dst_transition_keeps_wall_clock_duration(spark):
    one_degree_north = {
        "start_lat": 10.0,
        "end_lat": 11.0,
        "start_lng": 20.0,
        "end_lng": 20.0,
    }
    trips = create_input_df(
        spark, "trips", [make_trip("a", "2025-03-09 01:30", 120, **one_degree_north)]
    )
    staged = stage_trips(trips).first()
    assert (staged.duration_min, staged.duration_class) == (120, "long")
    assert (staged.distance_km, staged.speed_kmh) == pytest.approx((111.1951, 55.59754))


def test_period_and_duration_limits_reject_reversed_bounds():
    with pytest.raises(ValueError, match="before"):
        Period(date(2025, 1, 2), date(2025, 1, 1))
    with pytest.raises(ValueError, match="limits"):
        DurationLimits(30, 10)
