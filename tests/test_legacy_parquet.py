"""Tests for Parquet files that a legacy converter wrote with inferred types or nanosecond timestamps."""

from collections import defaultdict
from datetime import date, datetime

import pyarrow as pa
import pytest

from ridelake.plans import queries as plans
from ridelake.plans.migration import migrate_nanosecond_files
from ridelake.plans.trip_table import rebuild_from_objects
from ridelake.quality import queries as quality
from ridelake.schema import START_DATE, TRIP_COLUMNS
from ridelake.sources.tables import read_input
from tests.support import plain_files
from tests.support.builders import make_parquet_file
from tests.support.compare import assert_same_rows, read_input_rows, get_file_mtimes
from tests.support.faults import Stopped, stop_before_publishing

KIND_BY_TYPE_KEYWORD = {
    "list": "other",
    "string": "string",
    "int": "integer",
    "double": "float",
    "timestamp": "timestamp",
    "date": "date",
}


def test_objects_with_schema_drift_are_read_as_one_table(spark, any_data_dir):
    tables = plain_files.read_valid_objects(
        read_input_rows(any_data_dir, "landing_objects")
    )
    expected = [
        row
        for item in tables.items()
        for row in plain_files.convert_object_to_rows(*item)
    ]
    assert_same_rows(plans.drifted_landing_to_table(spark, any_data_dir), expected)


def test_unreadable_objects_are_recorded(spark, odd_dir, warehouse):
    rebuild_from_objects(read_input(spark, odd_dir, "landing_objects"), warehouse)
    names = {
        row.object_name
        for row in warehouse.table("unreadable_objects").read().collect()
    }
    assert names == {"raw/cut.parquet", "raw/scrambled.parquet", "raw/empty.parquet"}


def test_schema_report(spark, any_data_dir):
    tables = plain_files.read_valid_objects(
        read_input_rows(any_data_dir, "landing_objects")
    )
    objects_by_column_kind = defaultdict(list)
    for name, table in tables.items():
        kinds = dict.fromkeys([*TRIP_COLUMNS, START_DATE], "missing")
        for column in table.schema:
            matches = [
                kind
                for keyword, kind in KIND_BY_TYPE_KEYWORD.items()
                if keyword in str(column.type)
            ]
            kinds[column.name] = matches[0] if matches else "other"
        for column_and_kind in kinds.items():
            objects_by_column_kind[column_and_kind].append(name)
    expected = [
        {
            "column_name": column,
            "type_kind": kind,
            "n_objects": len(names),
            "n_rows": sum(tables[name].num_rows for name in names),
            "first_object": min(names),
        }
        for (column, kind), names in objects_by_column_kind.items()
    ]
    assert_same_rows(quality.landing_schema_report(spark, any_data_dir), expected)


def test_migration_floors_to_microseconds_and_preserves_source_files(spark, tmp_path):
    nanos = pa.array([-1, 1999, 1_741_487_400_000_000_999, None], pa.timestamp("ns"))
    source_dir = tmp_path / "old"
    source_dir.mkdir()
    (source_dir / "a.parquet").write_bytes(
        make_parquet_file(started_at=nanos, ended_at=nanos)
    )
    mtimes_before = get_file_mtimes(str(source_dir))

    with stop_before_publishing("new"), pytest.raises(Stopped):
        migrate_nanosecond_files(spark, str(source_dir), str(tmp_path / "new"))
    migrated = migrate_nanosecond_files(spark, str(source_dir), str(tmp_path / "new"))

    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1, 0, 0, 0, 1),
        datetime(2025, 3, 9, 2, 30),
        None,
    ]
    dates = [date(1969, 12, 31), date(1970, 1, 1), date(2025, 3, 9), None]
    expected = [
        {"started_at": t, "ended_at": t, START_DATE: d}
        for t, d in zip(timestamps, dates)
    ]
    assert_same_rows(migrated, expected)
    assert get_file_mtimes(str(source_dir)) == mtimes_before


def test_migration_rejects_non_nanosecond_timestamps(spark, tmp_path):
    micros = pa.array([1], pa.timestamp("us"))
    (tmp_path / "a.parquet").write_bytes(
        make_parquet_file(started_at=micros, ended_at=micros)
    )
    with pytest.raises(ValueError, match="not stored in nanoseconds"):
        migrate_nanosecond_files(spark, str(tmp_path), str(tmp_path / "new"))
