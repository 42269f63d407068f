"""Catalog of the models that dashboards read, each published under a stable name."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import ANALYSIS_PERIOD, Period
from ridelake.maintenance.rides import deduplicate_rides
from ridelake.plans.models import REPORTS, STAGING_MODEL, build_models
from ridelake.plans.trip_table import TRIP_TABLE, trip_table
from ridelake.session import run_concurrently
from ridelake.stations.directory import publish_directory
from ridelake.storage.warehouse import Warehouse

MODELS = [TRIP_TABLE, STAGING_MODEL, *REPORTS, "dashboard_cube", "stations", "rides"]


def build_catalog(warehouse: Warehouse, period: Period = ANALYSIS_PERIOD) -> None:
    """Build and publish the downstream :data:`MODELS` from a single snapshot of the trip table.

    A model is built only after its upstream models have succeeded. Readers see its previous
    version until the build completes.
    """
    trips = trip_table(warehouse).read()
    run_concurrently(
        warehouse.spark,
        partial(build_models, trips, warehouse, period, with_cube=True),
        partial(publish_directory, trips, warehouse),
        lambda: warehouse.publish_table("rides", deduplicate_rides(trips)),
    )


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return row and null counts for every column of each published model in :data:`MODELS`."""

    def profile_model(name: str) -> DataFrame:
        df = warehouse.view(name)
        null_counts = F.array(*(F.count_if(F.isnull(column)) for column in df.columns))
        counts = df.agg(F.count("*").alias("n_rows"), null_counts.alias("nulls"))
        nulls_by_column = F.explode(F.map_from_arrays(F.lit(df.columns), "nulls"))
        return counts.select(
            F.lit(name).alias("model_name"),
            "n_rows",
            nulls_by_column.alias("column_name", "n_null"),
        )

    profiles = reduce(DataFrame.union, map(profile_model, MODELS))
    return profiles.select("model_name", "column_name", "n_rows", "n_null")
