"""End-to-end CLI tests that run commands sequentially on local folders, as a scheduler would."""

import os
import re
from collections.abc import Callable
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest

from ridelake.cli import main
from ridelake.queries import QUERIES
from tests.support.builders import (
    parse_timestamp,
    make_csv_file,
    make_parquet_file,
    make_reloaded_trip,
    make_trip,
    write_inputs,
    make_zip_file,
)

DAY = date(2025, 1, 10)


@pytest.fixture
def ridelake(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Provide a function that runs a CLI command and returns its output rows."""
    output_paths = (str(tmp_path / f"result-{index}") for index in count())

    def run_command(*args: object) -> list[tuple]:
        output_path = next(output_paths)
        main([*map(str, args), "--output", output_path])
        return sorted(map(tuple, spark.read.parquet(output_path).collect()), key=repr)

    return run_command


@pytest.fixture
def incoming(tmp_path) -> Path:
    """Create an input folder with an archive, a trip CSV, a text file and a synthetic corrupt CSV."""
    contents = {
        "month.zip": make_zip_file(("f.csv", make_csv_file("a", "b", "b"))),
        "good.csv": make_csv_file("c"),
        "broken.csv": b"\xff",
        "note.txt": b"no trips",
    }
    folder = tmp_path / "incoming"
    mtime = datetime(2025, 1, 2, 12, tzinfo=UTC).timestamp()
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
        os.utime(folder / name, (mtime, mtime))
    return folder


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "warehouse"


def test_full_pipeline_builds_queryable_warehouse(ridelake, incoming, root, capsys):
    summary = ridelake("run", incoming, root)
    assert ("total_trips", None, None, 3, 2.0) in summary
    assert ridelake("run", incoming, root, "--incremental") == summary

    main(["query", "top_start_stations", str(root)])
    assert re.search(r"First Dock *\|3", capsys.readouterr().out)


def test_individual_jobs_run_in_sequence(ridelake, incoming, root, tmp_path):
    assert ridelake("land-archives", incoming, root) == [(3, DAY, DAY)]
    assert ridelake("build-table", root, "--clustered") == [(3, DAY, DAY)]
    assert ridelake("land-files", incoming, root) == [(4, DAY, DAY)]
    assert ridelake("reconcile", root) == [("good.csv", 1, 0, "missing")]
    assert ("repeated_ride_id", 2) in ridelake("validate", root)

    february_args = ["--first-day", "2025-02-01", "--last-day", "2025-02-28"]
    assert ("total_trips", None, None, 0, 0.0) in ridelake(
        "build-reports", root, *february_args
    )

    reloads_dir = write_inputs(
        tmp_path, trip_reloads=[make_reloaded_trip("a", 1, source_file="f.csv")]
    )
    assert ridelake("apply-reloads", reloads_dir, root) == [
        (DAY, 3, 3, 2, 2, "rewritten")
    ]
    assert ridelake("update-table", root) == [(2, DAY, DAY)]
    assert ridelake("compact", root) == [(0, None, None)]
    assert ridelake("build-table", root) == [(2, DAY, DAY)]

    assert ridelake("build-mart", root) == [(2, DAY, DAY)]
    assert ("stations", 2) in ridelake("build-catalog", root)
    query = (
        "SELECT count(*) AS n FROM other.mart_rides JOIN other.rides USING (ride_id)"
    )
    assert ridelake("sql", root, query, "--database", "other") == [(2,)]
    assert ridelake("expire", root) == []
    assert {state for _, state in ridelake("expire", root, "--min-age-days", 0)} == {
        "unused"
    }


def test_audit_and_catch_up(ridelake, incoming, root):
    assert ridelake("audit", incoming, root) == [
        ("ignored", None, 2),
        ("published", None, 1),
        ("rejected", "encoding", 1),
    ]
    assert ridelake("catch-up", incoming, root, "--through", "2025-01-03") == [
        (date(2025, 1, 1), 0, 0, 0, 0),
        (date(2025, 1, 2), 1, 1, 1, 1),
        (date(2025, 1, 3), 0, 0, 1, 1),
    ]


def test_watch_ingests_new_files_idempotently(ridelake, incoming, root):
    assert ridelake("watch", incoming, root) == [(1, DAY, DAY)]
    (incoming / "_second file.csv").write_bytes(make_csv_file("d", "e"))
    for command in ("watch", "watch", "land-files"):
        assert ridelake(command, incoming, root) == [(3, DAY, DAY)]
    assert ridelake("compact-landing", root) == [(3, DAY, DAY)]


def test_unpack(ridelake, incoming, root):
    [(folder, n_files)] = ridelake("unpack", incoming, root)
    assert n_files == 1
    assert Path(folder.removeprefix("file:"), "f.csv").read_bytes() == make_csv_file(
        "a", "b", "b"
    )


def test_import_and_migrate_legacy_landing_zone(ridelake, root, tmp_path):
    raw_dir = tmp_path / "bucket" / "raw"
    raw_dir.mkdir(parents=True)
    times = pa.array([parse_timestamp("2025-01-10 08:00")], pa.timestamp("ns"))
    (raw_dir / "f.parquet").write_bytes(
        make_parquet_file(ride_id=[7], started_at=times, ended_at=times)
    )
    assert ridelake("import-objects", raw_dir.parent, root) == [(1, DAY, DAY)]
    assert ridelake("migrate", raw_dir, root) == [(1, DAY, DAY)]


def test_follow_stream_is_idempotent(ridelake, odd_dir, root):
    first_result = ridelake("follow", "top-stations", odd_dir, root)
    assert len(first_result) == 10
    assert ridelake("follow", "top-stations", odd_dir, root) == first_result


def test_close_hours_finalizes_hourly_windows(ridelake, root, tmp_path):
    data_dir = write_inputs(
        tmp_path, trips=[make_trip("a", "2090-01-01"), make_trip("b", "2090-01-05")]
    )
    assert len(ridelake("close-hours", data_dir, root, "--last-year", 2090)) == 1
    assert len(ridelake("close-hours", data_dir, root, "--final")) == 2


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)
    assert all(description.endswith(".") for _, description in lines)


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_report", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
