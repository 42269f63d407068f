"""Tests that retrying a task that failed midway causes no missing, duplicate or partially written rows."""

from ridelake.plans.landing import land_archives, land_deliveries
from ridelake.plans.trip_table import replace_trip_table
from ridelake.quality.rules import count_failures_per_file, quarantine_invalid_trips
from ridelake.sources.tables import read_input
from ridelake.sql_files import load_sql
from tests.support import plain_files
from tests.support.compare import assert_matches_sql, assert_same_rows, read_input_rows
from tests.support.faults import inject_task_failures


def test_file_landing_recovers_from_task_failures(spark, odd_dir, warehouse):
    zone = land_deliveries(
        inject_task_failures(read_input(spark, odd_dir, "trip_files")), warehouse
    )
    assert_same_rows(
        zone.read(), plain_files.landed_rows(read_input_rows(odd_dir, "trip_files"))
    )


def test_archive_landing_recovers_from_task_failures(spark, odd_dir, warehouse):
    zone = land_archives(
        inject_task_failures(read_input(spark, odd_dir, "trip_archives")), warehouse
    )
    members = plain_files.archive_members_to_deliveries(
        read_input_rows(odd_dir, "trip_archives")
    )
    assert_same_rows(zone.read(), plain_files.landed_rows(members))


def test_clustered_table_build_recovers_from_task_failures(spark, odd_dir, warehouse):
    trips = inject_task_failures(read_input(spark, odd_dir, "trips"))
    table = replace_trip_table(trips, warehouse, clustered=True)
    assert_matches_sql(table.read(), load_sql("plans", "dated_trips"), odd_dir)


def test_salted_join_recovers_from_task_failures(
    spark, odd_dir, warehouse, large_lookups
):
    validated = quarantine_invalid_trips(
        inject_task_failures(read_input(spark, odd_dir, "trips")), warehouse
    )
    failures = count_failures_per_file(validated.read())
    assert_matches_sql(failures, load_sql("quality", "rule_failures"), odd_dir)
