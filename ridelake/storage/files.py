"""File system operations that Spark's readers and writers do not provide."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(
    spark: SparkSession, location: str, text: str, draft_name: str
) -> None:
    """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
    file_system, path = resolve_hadoop_path(spark, location)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.getParent().toString()}/{draft_name}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with scheme, so it resolves the same on every machine."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def from_uri(uri: str) -> str:
    """Decode a percent-encoded file URI from Spark, such as one returned by ``inputFiles``."""
    return unquote(uri)


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a URI that tasks can pass to ``pyarrow.fs.FileSystem.from_uri``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return re.sub(
        r"^s3[an]:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for a location, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
