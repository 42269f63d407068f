"""Tests that queries with a SQL equivalent return the same rows as that SQL does in DuckDB."""

import pytest

from ridelake.maintenance import queries as maintenance
from ridelake.plans import queries as plans
from ridelake.quality import queries as quality
from ridelake.reports import queries as reports
from ridelake.sql_files import load_sql
from ridelake.stations import queries as stations
from ridelake.streaming import queries as streaming
from tests.support.compare import assert_matches_sql

SQL_FILES = {
    plans.type_trip_records: ("plans", "typed_records"),
    plans.landing_to_partitioned_table: ("plans", "dated_trips"),
    plans.refresh_after_reload: ("plans", "refreshed_trips"),
    plans.analysis_period_trips: ("plans", "analysis_period_trips"),
    plans.clustered_trip_table: ("plans", "station_days"),
    plans.live_external_table: ("plans", "files_after_each_load"),
    plans.expire_replaced_data: ("plans", "stored_rows_around_expiry"),
    quality.coercion_loss_report: ("quality", "coercion_losses"),
    quality.column_profile: ("quality", "column_profile"),
    quality.validate_trips: ("quality", "rule_failures"),
    quality.repeated_ride_report: ("quality", "repeated_rides"),
    quality.reload_change_report: ("quality", "reload_changes"),
    quality.late_ride_report: ("quality", "late_rides"),
    quality.stale_file_report: ("quality", "stale_files"),
    reports.staging_trips: ("reports", "staging_trips"),
    reports.total_trips: ("reports", "total_trips"),
    reports.top_start_stations: ("reports", "top_start_stations"),
    reports.ride_efficiency: ("reports", "ride_efficiency"),
    reports.duration_classes: ("reports", "duration_classes"),
    reports.daily_trips: ("reports", "daily_trips"),
    reports.member_vs_casual: ("reports", "member_vs_casual"),
    reports.dashboard_cube: ("reports", "dashboard_cube"),
    reports.start_density_grid: ("reports", "start_density_grid"),
    reports.weekday_hour_profile: ("reports", "weekday_hour_profile"),
    reports.weekly_rider_trend: ("reports", "weekly_rider_trend"),
    reports.peak_concurrent_rides: ("reports", "peak_concurrent_rides"),
    reports.daily_volume_anomalies: ("reports", "daily_volume_anomalies"),
    reports.top_routes: ("reports", "top_routes"),
    reports.approx_heavy_routes: ("reports", "heavy_routes"),
    reports.same_route_efficiency: ("reports", "same_route_efficiency"),
    reports.route_duration_outliers: ("reports", "route_duration_outliers"),
    reports.duration_percentiles: ("reports", "duration_percentiles"),
    maintenance.dedupe_rides: ("maintenance", "unique_rides"),
    maintenance.upsert_rides: ("maintenance", "merged_rides"),
    maintenance.rewrite_touched_partitions: ("maintenance", "touched_partitions"),
    maintenance.maintain_daily_report: ("maintenance", "daily_report"),
    stations.station_directory: ("stations", "station_directory"),
    stations.fill_missing_stations: ("stations", "nearest_stations"),
    stations.repair_station_ids: ("stations", "station_id_repairs"),
    stations.station_name_history: ("stations", "station_name_history"),
    stations.station_identity_groups: ("stations", "station_identity_groups"),
    stations.daily_top_stations: ("stations", "daily_top_stations"),
    stations.station_net_flow: ("stations", "station_net_flow"),
    stations.station_daily_calendar: ("stations", "station_daily_calendar"),
    streaming.stream_records_to_table: ("streaming", "appended_trips"),
    streaming.stream_dedupe_trips: ("streaming", "distinct_trips"),
    streaming.stream_upsert_rides: ("streaming", "newest_rides"),
    streaming.stream_daily_trips: ("streaming", "daily_figures"),
    streaming.stream_top_stations: ("streaming", "top_stations"),
    streaming.stream_station_demand: ("streaming", "station_demand"),
}


@pytest.mark.parametrize(
    "query",
    [
        quality.validate_trips,
        quality.reload_change_report,
        reports.route_duration_outliers,
        maintenance.upsert_rides,
        stations.fill_missing_stations,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_sql_without_broadcast_joins(
    spark, odd_dir, large_lookups, query
):
    assert_matches_sql(query(spark, odd_dir), load_sql(*SQL_FILES[query]), odd_dir)
