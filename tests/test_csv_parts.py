"""Tests that splitting a CSV file into parts preserves its validation result and records."""

import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.plans import landing
from ridelake.sources.csv_parts import cut_stream
from ridelake.sources.tables import read_input
from tests.support import plain_files
from tests.support.builders import (
    make_csv_file,
    make_delivery,
    make_download,
    create_input_df,
    make_zip_file,
)
from tests.support.compare import assert_same_rows, read_input_rows

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
CSV_FRAGMENTS = [
    b",",
    b'"',
    b'""',
    b"\n",
    b"\n",
    b"\r\n",
    b"\r",
    b"a",
    "é".encode(),
    BYTE_ORDER_MARK,
]


def split_into_parts(content: bytes, part_bytes: int) -> list[bytes]:
    return list(cut_stream(io.BytesIO(content), part_bytes))


def scan(content: bytes) -> tuple[list[list[str]], bool]:
    return plain_files.parse_csv_records(content.removeprefix(BYTE_ORDER_MARK).decode())


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40).map(b"".join),
    st.integers(1, 9),
)
def test_parts_repeat_header_and_preserve_all_records(content, part_bytes):
    records, has_open_quote = scan(content)
    parts = [scan(part) for part in split_into_parts(content, part_bytes)]
    assert all(part_records[:1] == records[:1] for part_records, _ in parts)
    assert [
        record for part_records, _ in parts for record in part_records[1:]
    ] == records[1:]
    assert [ends_in_quote for _, ends_in_quote in parts] == [False] * (
        len(parts) - 1
    ) + [has_open_quote]


def test_part_sizes_are_close_to_target():
    parts = split_into_parts(make_csv_file(*map(str, range(1000))), part_bytes=5000)
    assert len(parts) > 20
    assert all(4500 < len(part) < 5500 for part in parts[:-1])


@pytest.mark.parametrize(
    ("inputs", "part_bytes"), [("odd", 40), ("jumbled", 4), ("sample", 2000)]
)
def test_files_are_landed_in_parts(spark, request, warehouse, inputs, part_bytes):
    data_dir = request.getfixturevalue(f"{inputs}_dir")
    rows = read_input_rows(data_dir, "trip_files")
    zone = landing.land_deliveries(
        read_input(spark, data_dir, "trip_files"), warehouse, part_bytes
    )
    assert_same_rows(zone.read(), plain_files.landed_rows(rows))

    log_df = (
        landing.delivery_log(warehouse).read().select("delivery_id", "reason", "n_rows")
    )
    assert sorted(log_df.collect()) == sorted(
        (row["delivery_id"], file.reason, None if file.reason else len(file.records))
        for row, file in plain_files.trip_files(rows)
    )


def test_archive_members_are_landed_in_parts(spark, odd_dir, warehouse):
    zone = landing.land_archives(
        read_input(spark, odd_dir, "trip_archives"), warehouse, 40
    )
    members = plain_files.archive_members_to_deliveries(
        read_input_rows(odd_dir, "trip_archives")
    )
    assert_same_rows(zone.read(), plain_files.landed_rows(members))


def test_archive_members_are_validated_and_parsed_like_plain_files(
    spark, jumbled_dir, warehouse
):
    rows = read_input_rows(jumbled_dir, "trip_files")
    downloads = [
        make_download(
            row["delivery_id"],
            "a.zip",
            make_zip_file((row["file_path"], row["content"])),
        )
        | {"fetched_at": row["delivered_at"]}
        for row in rows
    ]
    zone = landing.land_archives(
        create_input_df(spark, "trip_archives", downloads), warehouse, part_bytes=4
    )
    assert_same_rows(zone.read(), plain_files.landed_rows(rows))
    log_df = landing.delivery_log(warehouse).read().select("delivery_id", "reason")
    expected_reasons = [
        (row["delivery_id"], file.reason) for row, file in plain_files.trip_files(rows)
    ]
    assert sorted(log_df.collect()) == sorted(expected_reasons)


def test_large_malformed_member_preserves_existing_rows(spark, warehouse):
    # Synthetic redelivery: 6 MB of valid records, an unclosed quote, then another 10 MB.
    record = b"x" * 999 + b"\n"
    malformed_csv = b"ride_id\n" + record * 6_000 + b'"' + record * 10_000
    downloads = [
        make_download(
            1,
            "a.zip",
            make_zip_file(("jan.csv", make_csv_file("a", "b", "c"))),
            "2025-01-01",
        ),
        make_download(
            2, "a.zip", make_zip_file(("jan.csv", malformed_csv)), "2025-01-02"
        ),
    ]
    zone = landing.land_archives(
        create_input_df(spark, "trip_archives", downloads), warehouse
    )
    assert sorted(row.ride_id for row in zone.read().collect()) == ["a", "b", "c"]
    log_df = landing.delivery_log(warehouse).read().select("delivery_id", "reason")
    assert sorted(log_df.collect()) == [(1, None), (2, "open_quote")]


@pytest.mark.parametrize(
    "tail", [b"", "é".encode() * 99, b"\xff", "é".encode()[:1], b'""' * 99]
)
def test_part_size_stays_bounded_after_unclosed_quote(tail):
    content = b'a,b\n1,2\n3,"' + b"x\n" * 5000 + tail
    parts = split_into_parts(content, part_bytes=51)
    assert max(map(len, parts)) < 200
    assert (
        plain_files.read_csv(parts[-1]).reason == plain_files.read_csv(content).reason
    )


def test_error_in_any_part_rejects_entire_file(spark, warehouse):
    # Synthetic files with deliberate errors far from the start.
    valid_records = b"1,x\n" * 50
    contents = {
        "long.csv": b"ride_id,other\n" + valid_records + b"1,x,y\n" + valid_records,
        "long then binary.csv": b"ride_id,other\n1,x,y\n" + valid_records + b"\xff\n",
        "long then open.csv": b"ride_id,other\n1,x,y\n" + valid_records + b'1,"x\n',
    }
    rows = [
        make_delivery(i, name, content)
        for i, (name, content) in enumerate(contents.items())
    ]
    zone = landing.land_deliveries(
        create_input_df(spark, "trip_files", rows), warehouse, part_bytes=30
    )
    assert zone.read().isEmpty()
    log_df = landing.delivery_log(warehouse).read().orderBy("delivery_id")
    assert [row.reason for row in log_df.collect()] == [
        "long_row",
        "encoding",
        "open_quote",
    ]
