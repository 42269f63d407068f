"""Tests for archive extraction and change detection between downloads."""

import hashlib
import zipfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from ridelake.plans import queries as plans
from ridelake.plans import work_folder
from ridelake.plans.work_folder import expand_archives
from ridelake.quality import queries as quality
from ridelake.sources.folders import read_downloads
from ridelake.sources.tables import read_input
from tests.support import plain_files
from tests.support.compare import (
    assert_same_rows,
    read_input_rows,
    collect_rows,
    get_file_mtimes,
)
from tests.support.faults import inject_task_failures


def write_download(folder: Path, content: bytes) -> str:
    folder.mkdir(exist_ok=True)
    with zipfile.ZipFile(folder / "month.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("month.csv", content)
    return str(folder)


def test_work_folder_listing(spark, any_data_dir):
    expected, versions = {}, Counter()
    for row, members in plain_files.extract_readable_downloads(
        read_input_rows(any_data_dir, "trip_archives")
    ):
        for path, content in members:
            if not path.startswith("/") and ".." not in path.split("/"):
                versions[path] += 1
                expected[path] = {
                    "member_path": path,
                    "fetch_id": row["fetch_id"],
                    "archive_name": row["archive_name"],
                    "size_bytes": len(content),
                    "sha256": hashlib.sha256(content).hexdigest(),
                    "versions": versions[path],
                }
    assert_same_rows(plans.expand_archives(spark, any_data_dir), expected.values())


@pytest.mark.parametrize("loses_tasks", [False, True])
def test_work_folder_contents_match_listing(spark, odd_dir, warehouse, loses_tasks):
    downloads = read_input(spark, odd_dir, "trip_archives")
    table = expand_archives(
        inject_task_failures(downloads) if loses_tasks else downloads, warehouse
    )
    folder = Path(table.notes["folder"].removeprefix("file:"))
    disk_checksums = {
        str(path.relative_to(folder)): hashlib.sha256(path.read_bytes()).hexdigest()
        for path in get_file_mtimes(str(folder))
    }
    listing = collect_rows(table.read())
    assert disk_checksums == {row["stored_as"]: row["sha256"] for row in listing}
    assert len(disk_checksums) == len(listing)
    renamed_paths = {
        row["member_path"] for row in listing if row["stored_as"] != row["member_path"]
    }
    assert renamed_paths == {"sub", "sub//deep.csv", "./c", "n" * 300}

    unreadable_df = warehouse.table("unreadable_downloads").read()
    assert {row.fetch_id for row in unreadable_df.collect()} == {5, 6, 8, 13}


def test_multi_chunk_member_is_fully_extracted(spark, warehouse, tmp_path):
    content = bytes(range(251)) * 100_000
    downloads = read_downloads(spark, write_download(tmp_path / "downloads", content))
    folder = Path(
        expand_archives(downloads, warehouse).notes["folder"].removeprefix("file:")
    )
    assert (folder / "month.csv").read_bytes() == content


def test_download_modified_during_extraction_keeps_previous_folder(
    spark, warehouse, tmp_path, monkeypatch
):
    downloads = read_downloads(spark, write_download(tmp_path / "downloads", b"first"))
    previous_folder = expand_archives(downloads, warehouse).notes["folder"]
    original_extract = work_folder._extract

    def extract_after_change(*args) -> None:
        write_download(tmp_path / "downloads", b"second")
        original_extract(*args)

    monkeypatch.setattr(work_folder, "_extract", extract_after_change)
    with pytest.raises(
        PythonException, match="month.csv changed while it was unpacked"
    ):
        expand_archives(downloads, warehouse)
    assert warehouse.table("work_files").notes["folder"] == previous_folder


def test_detects_changes_between_downloads(spark, any_data_dir):
    expected, latest_by_archive = [], {}
    for row, members in plain_files.extract_readable_downloads(
        read_input_rows(any_data_dir, "trip_archives")
    ):
        previous_id, old_members = latest_by_archive.get(
            row["archive_name"], (None, {})
        )
        new_members = dict(members)
        for path in old_members.keys() | new_members.keys():
            if path in old_members and path in new_members:
                change_kind = (
                    "unchanged" if old_members[path] == new_members[path] else "changed"
                )
            else:
                change_kind = "added" if path in new_members else "removed"
            expected.append(
                {
                    "fetch_id": row["fetch_id"],
                    "member_path": path,
                    "archive_name": row["archive_name"],
                    "previous_fetch_id": previous_id,
                    "change_kind": change_kind,
                    "size_bytes": (
                        len(new_members[path]) if path in new_members else None
                    ),
                    "previous_size_bytes": (
                        len(old_members[path]) if path in old_members else None
                    ),
                }
            )
        latest_by_archive[row["archive_name"]] = row["fetch_id"], new_members
    assert_same_rows(quality.archive_refetch_changes(spark, any_data_dir), expected)
