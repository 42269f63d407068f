"""Read files as rows, from either a directory or a Parquet table with one file per row.

A location ending in ``.parquet`` is treated as a table. A directory is only listed: its rows have
a ``uri`` instead of ``content``, and tasks stream the files (see :mod:`.file_rows`). Spark's
built-in file source is not used because it skips empty files and names starting with ``_`` or
``.``, and fails on files over 2 GB.

Files in a directory are identified by name, size and modification time (UTC), so jobs can detect
already processed files and treat files modified in place as new.
"""

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.times import time_from_micros
from ridelake.schema import INPUT_SCHEMAS
from ridelake.storage import files

_LISTING_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "length": pa.int64(),
        "micros": pa.int64(),
        "uri": pa.string(),
    }
)
_FILE_METADATA_COLUMNS = ["id", "name", "modified_at"]


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read the files in a work directory as ``trip_files`` rows."""
    return _read_files(spark, location, "trip_files", "", _FILE_METADATA_COLUMNS)


def read_downloads(spark: SparkSession, location: str) -> DataFrame:
    """Read downloaded ZIP files as ``trip_archives`` rows."""
    return _read_files(spark, location, "trip_archives", ".zip", _FILE_METADATA_COLUMNS)


def read_stored_objects(spark: SparkSession, location: str) -> DataFrame:
    """Read the Parquet files in a bucket as ``landing_objects`` rows."""
    return _read_files(
        spark, location, "landing_objects", ".parquet", ["name", "modified_at"]
    )


def _read_files(
    spark: SparkSession,
    location: str,
    table: str,
    suffix: str,
    metadata_cols: list[str],
) -> DataFrame:
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(INPUT_SCHEMAS[table]).parquet(location)
    listing = spark.createDataFrame(
        _list_files(files.to_arrow_uri(spark, location), suffix)
    )
    metadata = listing.withColumns(
        {
            "id": F.xxhash64("name", "length", "micros"),
            "modified_at": time_from_micros(F.col("micros")),
        }
    )
    return metadata.select(*metadata_cols, "uri").toDF(
        *INPUT_SCHEMAS[table].names[:-1], "uri"
    )


def _list_files(folder_uri: str, suffix: str) -> pa.Table:
    file_system, root = FileSystem.from_uri(folder_uri)
    entries = file_system.get_file_info(FileSelector(root, recursive=True))
    files_by_name = {
        file.path[len(root) :].lstrip("/"): file for file in entries if file.is_file
    }
    rows = [
        (name, file.size, file.mtime_ns // 1000, f"{folder_uri}/{quote(name)}")
        for name, file in files_by_name.items()
        if name.endswith(suffix)
    ]
    return pa.Table.from_pylist(
        [dict(zip(_LISTING_SCHEMA.names, row)) for row in rows], _LISTING_SCHEMA
    )
