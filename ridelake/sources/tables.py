"""Input tables: ``<data_dir>/<name>.parquet``, each a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.schema import INPUT_SCHEMAS
from ridelake.storage.table import StoredTable


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or the stored table of that name if ``data_dir`` is a warehouse."""
    table = StoredTable(spark, f"{data_dir}/{name}")
    if table.exists():
        return table.read()
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream. New files in its folder arrive in later micro-batches."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # The file stream source rejects a single-file path, but accepts a glob that matches one.
    pattern = input_path(data_dir, "{" + name + "}")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
