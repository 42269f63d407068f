"""Tests for the physical plan properties that job performance depends on at scale."""

import io
import re
import zipfile
from contextlib import redirect_stdout
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from ridelake.plans.trip_table import rebuild_from_objects, replace_trip_table
from ridelake.queries import QUERIES
from ridelake.sources import archives
from ridelake.sources.csv_parts import cut_stream
from ridelake.sources.tables import read_input
from tests.support.builders import make_csv_file, make_zip_file


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the operator names in the physical plan, from the scan to the root."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        ("total_trips", {"ride_id", "started_at"}),
        ("top_start_stations", {"start_station_id", "start_station_name"}),
        ("duration_classes", {"started_at", "ended_at"}),
        ("daily_trips", {"started_at"}),
        (
            "station_net_flow",
            {"started_at", "ended_at", "start_station_id", "end_station_id"},
        ),
    ],
)
def test_report_prunes_unused_columns(spark, odd_dir, query, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(QUERIES[query](spark, odd_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    "query",
    [
        "read_csv_by_header",
        "ragged_record_report",
        "type_trip_records",
        "staging_trips",
    ],
)
def test_conversions_avoid_shuffles_and_python_udfs(spark, odd_dir, query):
    operators = set(get_plan_operators(QUERIES[query](spark, odd_dir)))
    assert operators <= {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}


@pytest.mark.parametrize("query", ["daily_trips", "top_routes", "station_name_history"])
def test_partial_aggregation_precedes_shuffle(spark, odd_dir, query):
    operators = get_plan_operators(QUERIES[query](spark, odd_dir))
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_top_n_queries_apply_limit_per_partition(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_plan_operators(
        QUERIES["top_start_stations"](spark, odd_dir)
    )
    assert (
        get_plan_operators(QUERIES["top_routes"](spark, odd_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_files_are_split_into_records_once_and_only_when_needed(spark, odd_dir):
    split_expr = "regexp_extract_all(text"
    assert (
        get_query_plan(QUERIES["read_csv_by_header"](spark, odd_dir)).count(split_expr)
        == 1
    )
    assert split_expr not in get_query_plan(
        QUERIES["header_drift_report"](spark, odd_dir)
    )


def test_report_on_trip_table_prunes_date_partitions(spark, odd_dir, warehouse):
    replace_trip_table(read_input(spark, odd_dir, "trips"), warehouse)
    plan = get_query_plan(QUERIES["total_trips"](spark, warehouse.root))
    assert re.search(r"PartitionFilters: .*started_at_date.* >= 2024-12-30", plan)


def test_medians_of_non_skewed_routes_shuffle_rides_once(spark, odd_dir):
    operators = get_plan_operators(QUERIES["same_route_efficiency"](spark, odd_dir))
    assert operators[: operators.index("ObjectHashAggregate")].count("Exchange") == 1
    assert operators.count("Scan") == 1 and "Window" not in operators


def test_landed_objects_are_read_once(spark, odd_dir, warehouse):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    objects = read_input(spark, odd_dir, "landing_objects")
    rebuild_from_objects(objects.mapInArrow(count_rows_read, objects.schema), warehouse)
    assert n_read.value == objects.count()


def test_archive_members_are_decompressed_once_for_landing():
    archive = io.BytesIO(
        make_zip_file(("a.csv", make_csv_file("a")), ("notes.txt", b"text"))
    )
    with mock.patch.object(
        zipfile, "ZipExtFile", wraps=zipfile.ZipExtFile
    ) as zip_reader_spy:
        entries = list(archives._iter_streamed_entries(archive, r".*\.csv", cut_stream))
    assert (len(entries), zip_reader_spy.call_count) == (2, 2)
