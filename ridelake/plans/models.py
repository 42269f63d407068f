"""Third job: build the staging model and the six downstream reports that feed the dashboard."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import (
    ANALYSIS_PERIOD,
    DURATION_LIMITS,
    DurationLimits,
    Period,
)
from ridelake.reports import questions
from ridelake.reports.dashboard import publish_cube, aggregate_by_dimensions
from ridelake.reports.staging import stage_trips
from ridelake.schema import START_DATE
from ridelake.session import run_concurrently
from ridelake.storage.scratch import checkpoint
from ridelake.storage.warehouse import Warehouse

STAGING_MODEL = "staging_trips"


@dataclass(frozen=True)
class Report:
    """A report built from the staging model, and the columns it contributes to the summary."""

    build: Callable[..., DataFrame]
    measure: str
    label: str | None = None
    detail: str | None = None


REPORTS = {
    "total_trips": Report(questions.total_trips, "distinct_rides"),
    "top_start_stations": Report(
        questions.top_start_stations,
        "station_rank",
        "start_station_id",
        "start_station_name",
    ),
    "ride_efficiency": Report(questions.ride_efficiency, "kmh", "rideable_type"),
    "duration_classes": Report(questions.duration_classes, "pct", "duration_class"),
    "daily_trips": Report(questions.daily_trips, "moving_avg_7", START_DATE),
    "member_vs_casual": Report(questions.member_vs_casual, "pct", "member_casual"),
}
# These reports group by a dashboard filter dimension, so they can be rolled up from the cube.
_ADDITIVE_REPORTS = ["duration_classes", "daily_trips", "member_vs_casual"]


def build_models(
    trips: DataFrame,
    warehouse: Warehouse,
    period: Period = ANALYSIS_PERIOD,
    limits: DurationLimits = DURATION_LIMITS,
    with_cube: bool = False,
) -> DataFrame:
    """Write and publish the staging model, then its six reports. Return the staging model.

    If the staging model fails, nothing is modified. The reports are built concurrently and swapped
    in atomically once all have succeeded, so they always reflect the same trips.
    ``with_cube`` then publishes the dashboard cube too, without rescanning the trips.
    """
    staged = warehouse.publish_table(STAGING_MODEL, stage_trips(trips, limits)).read()
    cube_cells = checkpoint(aggregate_by_dimensions(staged))
    builders = {name: partial(report.build, staged) for name, report in REPORTS.items()}
    builders |= {
        name: partial(REPORTS[name].build, cube_cells, summed=True)
        for name in _ADDITIVE_REPORTS
    }
    builders["total_trips"] = partial(questions.total_trips, staged, period)
    reports = run_concurrently(warehouse.spark, *builders.values())
    warehouse.replace_together(dict(zip(map(warehouse.table, builders), reports)))
    if with_cube:
        publish_cube(cube_cells, warehouse, summed=True)
    return staged


def summarize_reports(warehouse: Warehouse) -> DataFrame:
    """Union all published reports into a common schema: report, label, detail, trips, measure."""
    summaries = [
        warehouse.table(name)
        .read()
        .select(
            F.lit(name).alias("report"),
            _to_string_or_null(report.label).alias("label"),
            _to_string_or_null(report.detail).alias("detail"),
            "trips",
            F.col(report.measure).cast("double").alias("measure"),
        )
        for name, report in REPORTS.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def _to_string_or_null(column: str | None) -> Column:
    return (F.col(column) if column else F.lit(None)).cast("string")
