"""Extract downloaded archives into a work folder for users and tools that need plain files."""

import hashlib
import posixpath
import sys
import uuid
import zipfile
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import join_on
from ridelake.operators.ranking import get_max_row_per_key
from ridelake.sources import archives
from ridelake.sources.file_rows import distribute_files, open_files
from ridelake.storage import files
from ridelake.storage.scratch import checkpoint
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

_PATH_TRAVERSAL_PATTERN = r"\A/|(?:\A|/)\.\.(?:/|\z)"
_RENAMED_MEMBERS_FOLDER = "renamed-members"
_MAX_NAME_BYTES, _MAX_PATH_BYTES = 255, 768
_CHUNK_BYTES = 4 * 1024 * 1024

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def expand_archives(downloads: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Extract all downloads into a new work folder, keeping the latest member for each path.

    Members are deduplicated by path first, so each file is written once by a single task. Writes
    are streamed to support files of any size. Members whose paths would escape the folder are
    skipped, and corrupt downloads are recorded in the ``unreadable_downloads`` table. The job fails
    if a member changes between listing and extraction.

    Returns the ``work_files`` table, which lists the files and is replaced only after all of them
    are written. Its ``folder`` metadata holds the work folder, and the ``stored_as`` column holds
    each file's relative path.
    """
    folder = warehouse.path(f"work/{uuid.uuid4().hex}")
    entries = checkpoint(archives.list_members(downloads))
    unreadable = archives.get_download_outcomes(entries).dropna(subset="error")
    warehouse.table("unreadable_downloads").replace(unreadable)

    is_safe_path = ~F.col("member_path").rlike(_PATH_TRAVERSAL_PATTERN)
    listing = checkpoint(
        _get_latest_members(entries.filter(archives.is_member() & is_safe_path))
    )
    _extract(downloads, listing, folder)

    table = warehouse.table("work_files")
    table.replace(listing, folder=folder)
    return table


def _get_latest_members(members: DataFrame) -> DataFrame:
    """Return the latest member for each path, with its relative output path."""
    precedence = [
        "fetched_at",
        "fetch_id",
        "member_no",
        "archive_name",
        "size_bytes",
        "sha256",
    ]
    version_count = F.count("*").alias("versions")
    return _with_stored_names(
        get_max_row_per_key(members, ["member_path"], precedence, version_count)
    )


def _extract(downloads: DataFrame, listing: DataFrame, folder: str) -> None:
    """Stream the listed members into ``folder``, skipping downloads with no listed members.

    The member list collected per download is bounded by its ZIP directory, which the task must
    hold in memory anyway.
    """
    member = F.struct("member_no", "stored_as", "sha256")
    member_lists = listing.groupBy(*archives.DOWNLOAD_COLUMNS).agg(
        F.collect_list(member).alias("wanted")
    )
    file_rows = distribute_files(
        join_on(downloads, member_lists, archives.DOWNLOAD_COLUMNS), "wanted"
    )
    write_partition = partial(
        _write_files, folder_uri=files.to_arrow_uri(downloads.sparkSession, folder)
    )
    file_rows.mapInArrow(write_partition, "n_files int").count()


def _with_stored_names(members: DataFrame) -> DataFrame:
    """Add ``stored_as``: the member's path, or a hashed name if the path cannot be stored as is.

    Hashing applies to names that are too long, to paths such as ``a//b`` and ``./a`` that could
    collide after normalization, and to file/directory conflicts such as ``a`` and ``a/b``.
    """
    path = F.col("member_path")
    parts = F.split(path, "/")
    parents = F.transform(
        parts, lambda _, depth: F.array_join(F.slice(parts, 1, depth), "/")
    )
    folders = members.select(F.explode(parents), F.lit(True)).toDF(
        "member_path", "is_folder"
    )
    has_invalid_part = F.exists(
        parts,
        lambda part: part.isin("", ".", _RENAMED_MEMBERS_FOLDER)
        | (F.octet_length(part) > _MAX_NAME_BYTES),
    )
    needs_rename = (
        has_invalid_part | (F.octet_length(path) > _MAX_PATH_BYTES) | F.col("is_folder")
    )
    stored_as = F.when(
        needs_rename, F.concat(F.lit(f"{_RENAMED_MEMBERS_FOLDER}/"), F.sha2(path, 256))
    ).otherwise(path)
    flagged_members = join_on(members, folders.distinct(), ["member_path"], "left")
    return flagged_members.select(*members.columns, stored_as.alias("stored_as"))


def _write_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path, then move it, so failed tasks leave no partial output."""
    file_system, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}.drafts/{uuid.uuid4().hex}"
    file_system.create_dir(posixpath.dirname(temp_path))
    for batch in batches:
        for file, members in zip(open_files(batch), batch["wanted"]):
            archive = zipfile.ZipFile(file)
            for member in members.as_py():
                source = archive.open(archive.infolist()[member["member_no"]])
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    sha256 = _copy_and_hash(source, stream)
                if sha256 != member["sha256"]:
                    raise RuntimeError(
                        f"{member['stored_as']} changed while it was unpacked"
                    )
                target = f"{folder}/{member['stored_as']}"
                file_system.create_dir(posixpath.dirname(target))
                file_system.move(temp_path, target)
        yield pa.record_batch([batch["wanted"].value_lengths()], ["n_files"])


def _copy_and_hash(source: BinaryIO, target: pa.NativeFile) -> str:
    """Copy ``source`` to ``target`` in chunks and return the SHA-256 digest of the content."""
    digest = hashlib.sha256()
    while chunk := source.read(_CHUNK_BYTES):
        digest.update(chunk)
        target.write(chunk)
    return digest.hexdigest()
