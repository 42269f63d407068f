"""Column-level checks: type coercion losses, value profiles and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.coercion import is_missing_marker, cast_trip_column
from ridelake.schema import (
    COORDINATE_COLUMNS,
    START_DATE,
    TEXT_COLUMNS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
)
from ridelake.sources.parquet_objects import describe_objects


def coercion_losses(records: DataFrame) -> DataFrame:
    """Count raw string values by cast outcome for each file and trip column.

    Each value is absent, empty, a missing-value marker, unparsable or successfully cast. All
    columns are aggregated in one pass, and only the resulting counts are unpivoted.
    """

    def count_cast_outcomes(name: str) -> Column:
        raw_value = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(raw_value.isNull()).alias("n_absent"),
            F.count_if(raw_value == "").alias("n_empty"),
            F.count_if(is_missing_marker(raw_value)).alias("n_marker"),
            F.count(cast_trip_column(name)).alias("n_kept"),
        )

    n_classified = (
        F.col("n_absent") + F.col("n_empty") + F.col("n_marker") + F.col("n_kept")
    )
    return (
        records.groupBy("source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(count_cast_outcomes, TRIP_COLUMNS)).alias("columns"),
        )
        .select("source_file", "n_rows", F.inline("columns"))
        .select(
            "source_file",
            "column_name",
            "n_rows",
            "n_absent",
            "n_empty",
            "n_marker",
            (F.col("n_rows") - n_classified).alias("n_unparsable"),
            "n_kept",
        )
    )


def column_profile(trips: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and ranges per trip column, treating NaN as null.

    Columns of the same type are unpivoted and counted by value, so partial aggregation does most
    of the work before the shuffle. Each column is read once.
    """
    trips = trips.withColumns(
        {name: F.nanvl(name, F.lit(None)) for name in COORDINATE_COLUMNS}
    )
    # Seed a zero-count row per column so that an empty table is still profiled.
    value_counts = trips.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(TRIP_COLUMNS)).alias("column_name"), F.lit(0).alias("count")
    )
    columns_by_type = {
        "text": TEXT_COLUMNS,
        "time": TIME_COLUMNS,
        "number": COORDINATE_COLUMNS,
    }
    for type_name, names in columns_by_type.items():
        counts = (
            trips.unpivot([], names, "column_name", type_name)
            .groupBy("column_name", type_name)
            .count()
        )
        value_counts = value_counts.unionByName(counts, allowMissingColumns=True)
    is_null = F.col("text").isNull() & F.col("time").isNull() & F.col("number").isNull()
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(is_null, F.col("count"))).alias("n_null"),
        F.count_if(~is_null).alias("n_distinct"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.max(F.length("text")).alias("max_length"),
    )


def profile_landing_schemas(objects: DataFrame) -> DataFrame:
    """Count readable landing objects and their rows by column name and type category.

    Expected columns that an object lacks are reported with ``type_kind`` set to ``missing``.
    """
    missing_names = F.array_except(
        F.lit([*TRIP_COLUMNS, START_DATE]), "columns.column_name"
    )
    type_kind = F.lit("missing").alias("type_kind")
    missing_columns = F.transform(
        missing_names, lambda name: F.struct(name.alias("column_name"), type_kind)
    )
    return (
        describe_objects(objects)
        .filter(F.col("error").isNull())
        .select(
            "object_name", "n_rows", F.inline(F.array_union("columns", missing_columns))
        )
        .groupBy("column_name", "type_kind")
        .agg(
            F.count("*").alias("n_objects"),
            F.sum("n_rows").alias("n_rows"),
            F.min("object_name").alias("first_object"),
        )
    )
