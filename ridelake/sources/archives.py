"""Read downloaded ZIP archives. Spark has no ZIP reader, so tasks open them with ``zipfile``."""

import hashlib
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ridelake.sources.file_rows import FileSplitter, distribute_files, open_files

DOWNLOAD_COLUMNS = ["fetch_id", "archive_name", "fetched_at"]

_ArchiveReader = Callable[[BinaryIO], Iterator[dict]]

_ENTRY_SCHEMA = pa.schema(
    {
        "error": pa.string(),
        "member_no": pa.int32(),
        "member_path": pa.string(),
        "is_last_of_path": pa.bool_(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "content": pa.binary(),
    }
)
_BATCH_BYTES = 32 * 1024 * 1024

# Errors zipfile raises for corrupt, truncated, encrypted or unsupported archives. Other errors,
# such as running out of memory, are not caused by the download and must fail the task.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_members(downloads: DataFrame) -> DataFrame:
    """Return one status row per download, followed by one row per file in the archive.

    If the ZIP is unreadable or fails a checksum, the status row (see :func:`is_member`) has an
    ``error`` and no member rows follow. Member rows have ``member_no``, ``member_path``,
    ``is_last_of_path`` (within this download), ``size_bytes`` and ``sha256``.
    """
    return _unpack(downloads, _iter_verified_entries).drop("content")


def stream_members(
    downloads: DataFrame, path_pattern: str, cut: FileSplitter
) -> DataFrame:
    """Decompress each download once, splitting the last member per matching path with ``cut``.

    Each part is a row with ``member_path`` and ``content``. Checksums are verified while streaming,
    so the status row comes last. If it has an ``error``, callers must discard the download's parts.
    """
    return _unpack(
        downloads, partial(_iter_streamed_entries, path_pattern=path_pattern, cut=cut)
    )


def is_member() -> Column:
    """Return whether an unpacked row is an archive member rather than a download status row."""
    return F.col("member_no").isNotNull()


def get_download_outcomes(entries: DataFrame) -> DataFrame:
    """Return the status row of each unpacked download, with a null ``error`` on success."""
    return entries.where(~is_member()).select(*DOWNLOAD_COLUMNS, "error")


def _unpack(downloads: DataFrame, read: _ArchiveReader) -> DataFrame:
    schema = StructType(
        [*downloads.select(*DOWNLOAD_COLUMNS).schema, *from_arrow_schema(_ENTRY_SCHEMA)]
    )
    unpack = partial(_unpack_batches, read=read)
    return distribute_files(downloads, *DOWNLOAD_COLUMNS).mapInArrow(unpack, schema)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], read: _ArchiveReader
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, entries, buffered_bytes = [], [], 0
        for row_index, file in enumerate(open_files(batch)):
            for entry in read(file):
                row_indices.append(row_index)
                entries.append(entry)
                buffered_bytes += len(entry.get("content") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield _to_batch(batch, row_indices, entries)
                    row_indices, entries, buffered_bytes = [], [], 0
        if entries:
            yield _to_batch(batch, row_indices, entries)


def _to_batch(
    downloads: pa.RecordBatch, row_indices: list[int], entries: list[dict]
) -> pa.RecordBatch:
    metadata = downloads.select(DOWNLOAD_COLUMNS).take(row_indices)
    entry_batch = pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
    return pa.record_batch(
        metadata.columns + entry_batch.columns, DOWNLOAD_COLUMNS + _ENTRY_SCHEMA.names
    )


def _iter_verified_entries(file: BinaryIO) -> Iterator[dict]:
    """Verify all members in a streaming pass, then yield the status row and member metadata."""
    try:
        archive = zipfile.ZipFile(file)
        members = archive.infolist()
        digests = [
            hashlib.file_digest(archive.open(member), "sha256") for member in members
        ]
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"error": repr(error)}
        return
    yield {}
    for member_no, (member, digest) in enumerate(zip(members, digests)):
        if not member.is_dir():
            yield {
                "member_no": member_no,
                "member_path": member.filename,
                "is_last_of_path": archive.getinfo(member.filename) is member,
                "size_bytes": member.file_size,
                "sha256": digest.hexdigest(),
            }


def _iter_streamed_entries(
    file: BinaryIO, path_pattern: str, cut: FileSplitter
) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(file)
        for member_no, member in enumerate(archive.infolist()):
            path, stream = member.filename, archive.open(member)
            if (
                re.fullmatch(path_pattern, path, re.DOTALL)
                and archive.getinfo(path) is member
            ):
                for part in cut(stream):
                    yield {"member_no": member_no, "member_path": path, "content": part}
            # Drain the stream: zipfile only verifies a member's checksum at EOF.
            while stream.read(_BATCH_BYTES):
                pass
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"error": repr(error)}
    else:
        yield {}
