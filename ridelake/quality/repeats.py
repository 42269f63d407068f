"""Duplicate ride detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import join_lookup
from ridelake.schema import TRIP_COLUMNS_WITH_SOURCE, TRIP_COLUMNS


def find_duplicate_ride_ids(trips: DataFrame) -> DataFrame:
    """Return the non-null ride ids that appear in more than one row."""
    id_counts = trips.dropna(subset="ride_id").groupBy("ride_id").count()
    return id_counts.filter(F.col("count") > 1).select("ride_id")


def repeated_rides(trips: DataFrame) -> DataFrame:
    """Return row, version and file counts for each duplicate ride, with its conflicting columns.

    Duplicates are identified from ``ride_id`` alone, so full rows are compared only for the few
    affected rides.
    """
    duplicates = join_lookup(
        trips, find_duplicate_ride_ids(trips), ["ride_id"], "left_semi"
    )
    versions_and_files = duplicates.groupingSets(
        [TRIP_COLUMNS, ["ride_id", "source_file"]], *TRIP_COLUMNS_WITH_SOURCE
    ).agg(
        F.count("*").alias("rows"), (F.grouping("source_file") == 1).alias("is_version")
    )
    is_version = F.col("is_version")
    differing_columns = [
        F.when(_has_conflicting_values(name), name)
        for name in TRIP_COLUMNS
        if name != "ride_id"
    ]
    return versions_and_files.groupBy("ride_id").agg(
        F.sum(F.when(is_version, F.col("rows"))).alias("n_rows"),
        F.count_if(is_version).alias("n_versions"),
        F.count_if(~is_version).alias("n_files"),
        F.min("source_file").alias("first_file"),
        F.concat_ws(",", *differing_columns).alias("differing_columns"),
    )


def _has_conflicting_values(column: str) -> Column:
    """Return an aggregate testing if a ride's versions differ in ``column``. Null counts as a value."""
    is_partly_null = F.count(column).between(1, F.count_if("is_version") - 1)
    return is_partly_null | (F.min(column) != F.max(column))
