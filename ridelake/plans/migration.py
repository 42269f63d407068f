"""One-off migration of a landing zone whose times were stored in nanoseconds.

pandas writes nanosecond timestamps by default, and Spark refuses to read them as times.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ridelake.functions.times import time_from_micros, with_start_date
from ridelake.schema import START_DATE, TIME_COLUMNS
from ridelake.session import session_settings
from ridelake.storage.table import StoredTable


def migrate_nanosecond_files(
    spark: SparkSession, source: str, target: str
) -> DataFrame:
    """Rewrite the Parquet files at ``source`` as a stored table at ``target``, and read it back.

    Timestamps are floored to microseconds, including those before 1970, and ``started_at_date`` is
    recomputed. The source files are never modified, so an interrupted migration can be rerun.
    """
    source_df = spark.read.schema(_schema_with_integer_times(spark, source)).parquet(
        source
    )
    timestamps = {name: _floor_to_micros(F.col(name)) for name in TIME_COLUMNS}
    target_table = StoredTable(spark, target)
    target_table.replace(
        with_start_date(source_df.drop(START_DATE).withColumns(timestamps))
    )
    return target_table.read()


def _schema_with_integer_times(spark: SparkSession, source: str) -> StructType:
    """Return the merged schema. All footers are checked, as other time units would be misread."""
    with session_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        schema = spark.read.option("mergeSchema", True).parquet(source).schema
    for name in TIME_COLUMNS:
        if schema[name].dataType != LongType():
            raise ValueError(f"{name} in {source} is not stored in nanoseconds")
    return schema


def _floor_to_micros(nanos: Column) -> Column:
    return time_from_micros(
        F.call_function("div", nanos - F.pmod(nanos, 1000), F.lit(1000))
    )
