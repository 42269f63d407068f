"""Direct file I/O on shared storage from within Spark tasks.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits those
rows as the folder's index, so files from failed or duplicate attempts are never read.
"""

import posixpath
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ridelake.storage import files

INDEX_DIR = "_index"
BUFFER_BYTES = 1024 * 1024


def resolve_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the PyArrow URI of an output folder. Raise ``FileExistsError`` if it is not empty."""
    if files.list_entry_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.to_arrow_uri(spark, folder)


def input_file_uri() -> Column:
    """Return the URI of each row's source file, in a form that tasks can open with PyArrow."""
    return F.regexp_replace("_metadata.file_path", "^s3[an]:", "s3:")


def unique_file_name(stem: str, suffix: str) -> str:
    return f"{stem}-{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    )


def open_stream(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    )


def read_range(uri: str, offset: int, length: int) -> bytes:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        content = file.read_at(length, offset)
    if len(content) != length:
        raise EOFError(f"{uri} ends before byte {offset + length}")
    return content
