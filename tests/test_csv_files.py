"""Tests for CSV parsing and delivery audits, checked against a character-level reference parser."""

from collections import defaultdict

import pytest

from ridelake.plans import queries as plans
from ridelake.quality import deliveries as audits
from ridelake.quality import queries as quality
from ridelake.schema import TRIP_COLUMNS
from ridelake.sources import csv_files
from ridelake.sources.csv_parts import split_csv_into_parts
from tests.support import plain_files
from tests.support.builders import make_csv_file, make_delivery, create_input_df
from tests.support.compare import assert_same_rows, read_input_rows, collect_rows


@pytest.fixture(params=["sample", "odd", "jumbled", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def files(data_dir) -> list[tuple[dict, plain_files.CsvFile]]:
    return plain_files.trip_files(read_input_rows(data_dir, "trip_files"))


def test_records_are_parsed_with_per_file_headers(spark, data_dir, files):
    expected = [
        {"delivery_id": row["delivery_id"], **record}
        for row, file in files
        if file.reason is None
        for record in file.text_rows()
    ]
    assert_same_rows(plans.read_csv_by_header(spark, data_dir), expected)


def test_extracts_unknown_column_values(spark, data_dir, files):
    expected = []
    for row, file in files:
        for record_no, record in enumerate([] if file.reason else file.records, 1):
            fields = dict(zip(map(plain_files.normalize, file.header), record))
            record_key = {name: row[name] for name in csv_files.DELIVERY_KEY}
            record_key.update(
                record_no=record_no, ride_id=fields.get("ride_id") or None
            )
            expected += [
                {**record_key, "column_name": name, "value": value}
                for name, value in fields.items()
                if value and name not in TRIP_COLUMNS
            ]
    assert_same_rows(plans.read_unknown_columns(spark, data_dir), expected)


def test_quarantine_reports_first_matching_reason(spark, data_dir, files):
    expected = [
        {
            "delivery_id": row["delivery_id"],
            "file_path": row["file_path"],
            "reason": file.reason,
        }
        for row, file in files
        if file.reason
    ]
    assert_same_rows(quality.file_quarantine(spark, data_dir), expected)


def test_ragged_records(spark, data_dir, files):
    expected = [
        {
            "delivery_id": row["delivery_id"],
            "record_no": record_no,
            "file_path": row["file_path"],
            "expected_fields": len(file.header),
            "found_fields": len(record),
            "first_field": record[0] or None,
        }
        for row, file in files
        for record_no, record in enumerate(file.records, 1)
        if len(record) != len(file.header)
    ]
    assert_same_rows(quality.ragged_record_report(spark, data_dir), expected)


def test_header_drift(spark, data_dir, files):
    delivery_times = defaultdict(list)
    for row, file in files:
        for raw_name in set(file.header or []):
            delivery_times[raw_name].append(row["delivered_at"])
    expected = [
        {
            "raw_name": raw_name,
            "column_name": plain_files.normalize(raw_name),
            "is_known": plain_files.normalize(raw_name) in TRIP_COLUMNS,
            "deliveries": len(times),
            "first_seen": min(times),
            "last_seen": max(times),
        }
        for raw_name, times in delivery_times.items()
    ]
    assert_same_rows(quality.header_drift_report(spark, data_dir), expected)


def test_load_audit(spark, data_dir, files):
    defaults = {
        "status": "ignored",
        "reason": None,
        "n_rows": None,
        "n_null_started_at": None,
    }
    expected = {
        row["delivery_id"]: {name: row[name] for name in ("delivery_id", "file_path")}
        | defaults
        for row in read_input_rows(data_dir, "trip_files")
    }
    for row, file in files:
        entry = expected[row["delivery_id"]]
        if file.reason:
            entry.update(status="rejected", reason=file.reason)
        else:
            null_start_count = sum(
                trip["started_at"] is None for trip in file.typed_rows()
            )
            entry.update(
                status="superseded",
                n_rows=len(file.records),
                n_null_started_at=null_start_count,
            )
    for row, _ in plain_files.landed_files(files).values():
        expected[row["delivery_id"]]["status"] = "published"
    assert_same_rows(quality.load_audit(spark, data_dir), expected.values())


def test_rejection_reasons_for_edge_cases(spark):
    # Synthetic files, each deliberately malformed or an edge case.
    cases = {
        b"a\n\xe9\n": "encoding",
        b"\xef\xbb\xbf\r\n": "empty_file",
        b'a\n"x\n': "open_quote",
        b"a b,A-B\n": "duplicate_column",
        b"a,b\n1,2,\n": "long_row",
        b"a,b\n1\n": None,
        b"a,b": None,
        b'a\n5" nail\n': None,
        "a\n\ufffd\n".encode(): None,
    }
    rows = [
        make_delivery(delivery_id, "f.csv", content)
        for delivery_id, content in enumerate(cases)
    ]
    validated_df = csv_files.validate_files(
        create_input_df(spark, "trip_files", rows)
    ).orderBy("delivery_id")
    assert [row.reason for row in validated_df.collect()] == list(cases.values())


@pytest.mark.parametrize("in_parts", [False, True])
def test_long_fields_are_not_truncated(spark, in_parts):
    long_field = 'a ""quoted"" line,\n' * 100_000
    content = (
        f'ride_id,start_station_name\n1,"{long_field}"\n2,{"x" * 2_000_000}\n'.encode()
    )
    file_df = create_input_df(spark, "trip_files", [make_delivery(1, "f.csv", content)])
    records = csv_files.read_records(
        split_csv_into_parts(file_df, part_bytes=1000) if in_parts else file_df
    )
    station_names = {
        row["ride_id"]: row["start_station_name"] for row in collect_rows(records)
    }
    assert station_names == {"1": long_field.replace('""', '"'), "2": "x" * 2_000_000}


def test_quarantine_stores_raw_bytes_idempotently(spark, warehouse):
    rows = [
        make_delivery(1, "bad.csv", b"\xff\x00"),
        make_delivery(2, "good.csv", make_csv_file("a")),
    ]
    for _ in range(2):
        table = audits.quarantine_files(
            create_input_df(spark, "trip_files", rows), warehouse
        )
    assert collect_rows(table.read()) == [
        {**rows[0], "reason": "encoding", "part_no": 0}
    ]


def test_audit_tracks_later_deliveries_without_duplicates(spark, warehouse):
    first = make_delivery(1, "f.csv", make_csv_file("a"), "2025-01-01")
    second = make_delivery(2, "f.csv", make_csv_file("a", "b"), "2025-01-02")
    for rows in ([first], [first, second], [second]):
        table = audits.audit_deliveries(
            create_input_df(spark, "trip_files", rows), warehouse
        )
    audit_rows = sorted(
        table.read().select("delivery_id", "status", "n_rows").collect()
    )
    assert audit_rows == [(1, "superseded", 1), (2, "published", 2)]
