"""The three jobs in a row: from downloaded archives to the dashboard's reports."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.measures import trip_count
from ridelake.functions.times import ANALYSIS_PERIOD, Period
from ridelake.maintenance.partitions import update_from_landing
from ridelake.plans.landing import land_archives
from ridelake.plans.models import build_models, summarize_reports
from ridelake.plans.trip_table import rebuild_from_landing, trip_table
from ridelake.sources.folders import read_downloads
from ridelake.storage.landing import LandingZone
from ridelake.storage.warehouse import DEFAULT_DATABASE, Warehouse

logger = logging.getLogger(__name__)


def run_all_jobs(
    spark: SparkSession,
    source: str,
    target: str,
    database: str = DEFAULT_DATABASE,
    period: Period = ANALYSIS_PERIOD,
    incremental: bool = False,
    retries: int = 1,
) -> DataFrame:
    """Land the archives at ``source`` and rebuild the trip table and reports under ``target``.

    A stage starts only when the one before it has succeeded, and is tried ``retries`` more times
    if it fails. Every stage can be repeated without harm, so after a stop the whole run is simply
    started again. Returns :func:`run_summary`.

    An ``incremental`` run rewrites only the touched dates of the trip table.
    """
    warehouse = Warehouse(spark, target, database)
    trips = trip_table(warehouse)
    build_table = update_from_landing if incremental else rebuild_from_landing
    stages = {
        "landing zone": lambda: land_archives(read_downloads(spark, source), warehouse),
        "trip table": lambda: build_table(warehouse),
        "reports": lambda: build_models(trips.read(), warehouse, period),
    }
    for name, stage in stages.items():
        _run_stage(name, stage, retries)
    return build_run_summary(warehouse)


def build_run_summary(warehouse: Warehouse) -> DataFrame:
    """The summary of all reports, and the rows in landing zone and trip table, which must agree."""
    stores = {
        "landing_zone": LandingZone(warehouse),
        "trip_table": trip_table(warehouse),
    }
    summary = summarize_reports(warehouse)
    for name, store in stores.items():
        size = store.read().agg(F.lit(name).alias("report"), trip_count())
        summary = summary.unionByName(size, allowMissingColumns=True)
    return summary


def _run_stage(name: str, stage: Callable[[], object], retries: int) -> None:
    for retries_left in range(retries, -1, -1):
        try:
            stage()
        except Exception:
            if not retries_left:
                raise
            logger.warning("stage '%s' failed and is tried again", name, exc_info=True)
        else:
            logger.info("stage '%s' succeeded", name)
            return
