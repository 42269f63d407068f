"""Helpers for rows that represent files, stored inline in ``content`` or referenced by ``uri``."""

import io
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

FileSplitter = Callable[[BinaryIO], Iterable[bytes]]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StorageReadError(Exception):
    """Raised on a storage I/O failure. Fails the task instead of marking the file as corrupt."""


class _StorageFileReader(io.RawIOBase):
    """File wrapper that distinguishes storage read errors from errors caused by corrupt content."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, size: int | None = -1) -> bytes:
        try:
            return self._file.read(None if size == -1 else size)
        except OSError as error:
            raise StorageReadError(str(error)) from error


def is_file_listing(files: DataFrame) -> bool:
    """Return whether ``files`` is a directory listing that references files by ``uri``."""
    return "uri" in files.columns


def distribute_files(files: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the one :func:`open_files` needs, and repartition file listings."""
    if not is_file_listing(files):
        return files.select(*columns, "content")
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select(*columns, "uri").repartition(n_partitions)


def open_files(batch: pa.RecordBatch) -> Iterator[BinaryIO]:
    """Yield a seekable file per row, valid until the iterator advances. Runs on executors."""
    if "uri" not in batch.schema.names:
        yield from (io.BytesIO(content.as_py()) for content in batch["content"])
        return
    for uri in batch["uri"].to_pylist():
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_input_file(path) as file:
            yield _StorageFileReader(file)


def in_parts(files: DataFrame, cut: FileSplitter) -> DataFrame:
    """Return one row per file part, with ``part_no``, ``content`` and the file's metadata."""
    metadata_schema = files.drop("content", "uri").schema
    part_schema = StructType.fromDDL("part_no int, content binary")
    distributed_files = distribute_files(files, *metadata_schema.names)
    split_batches = partial(_split_batches, columns=metadata_schema.names, cut=cut)
    return distributed_files.mapInArrow(
        split_batches, StructType([*metadata_schema, *part_schema])
    )


def plain_chunks(file: BinaryIO, n_bytes: int) -> Iterator[bytes]:
    """Yield a file's raw bytes in one or more chunks of at most ``n_bytes``."""
    yield file.read(n_bytes)
    yield from iter(partial(file.read, n_bytes), b"")


def _split_batches(
    batches: Iterator[pa.RecordBatch], columns: list[str], cut: FileSplitter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, file in enumerate(open_files(batch)):
            metadata = batch.select(columns).slice(row_index, 1)
            for part_no, part in enumerate(cut(file)):
                part_metadata = metadata.append_column(
                    "part_no", pa.array([part_no], pa.int32())
                )
                yield part_metadata.append_column(
                    "content", pa.array([part], pa.binary())
                )
