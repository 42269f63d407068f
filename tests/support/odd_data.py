"""Small input tables covering edge cases.

All rows are synthetic, and the corrupt files and invalid values are intentional.
"""

import random
import zipfile
from datetime import date, datetime, timedelta

import pyarrow as pa

from ridelake.functions.coercion import MISSING_MARKERS
from ridelake.schema import TRIP_COLUMNS
from tests.support.builders import (
    parse_timestamp,
    make_csv_file,
    make_delivery,
    make_download,
    make_parquet_file,
    make_reloaded_trip,
    make_stored_object,
    make_trip,
    make_zip_file,
)

NAN, INFINITY = float("nan"), float("inf")
MICROSECOND_IN_MINUTES = 1 / 60e6


def tables() -> dict[str, list[dict]]:
    return {
        "trips": _build_time_edge_cases()
        + _build_coordinate_edge_cases()
        + _build_station_edge_cases()
        + _build_duplicate_trips()
        + _build_typical_trips(),
        "trip_reloads": _build_reloads(),
        "trip_records": _build_raw_records(),
        "trip_files": _build_deliveries(),
        "trip_archives": _build_downloads(),
        "landing_objects": _build_stored_objects(),
    }


def generate_fuzzed_deliveries() -> list[dict]:
    """Generate CSV files from random fragments to cover unanticipated parsing edge cases."""
    rng = random.Random(11)
    fragments = [",", ",", '"', '"', '""', "\n", "\r\n", "\r", "a", "b", " ", "\\", "é"]
    headers = [
        "",
        "ride_id,rideable_type,member_casual\n",
        '"Ride ID",member_casual\r\n',
    ]
    texts = [
        rng.choice(headers) + "".join(rng.choices(fragments, k=rng.randrange(14)))
        for _ in range(4000)
    ]
    return [
        make_delivery(i, f"{i % 900}.csv", text.encode())
        for i, text in enumerate(texts)
    ]


def _build_time_edge_cases() -> list[dict]:
    limits = [0, 6, 10, 24, 30, 24 * 60]
    boundary_durations = [
        limit + step * MICROSECOND_IN_MINUTES for limit in limits for step in (-1, 0, 1)
    ]
    start_times = [
        "2024-12-29 23:59:59.999999",
        "2024-12-30 00:00",
        "2025-01-31 23:59:59.999999",
        "2025-02-01 00:00",
        "2025-03-09 01:55",
        "2025-03-09 02:55",
        "2024-11-03 01:55",
        "1969-12-31 23:59:59.999999",
        "1500-06-01 10:00",
        "2036-02-07 06:28",
        "2300-01-01 00:00",
    ]
    return [
        *[
            make_trip(f"limit-{i}", minutes=minutes)
            for i, minutes in enumerate(boundary_durations)
        ],
        *[make_trip(f"start-{i}", start) for i, start in enumerate(start_times)],
        make_trip(
            "decades", "1970-01-01 00:10", ended_at=parse_timestamp("2036-01-01")
        ),
        make_trip("touching", "2025-01-10 08:12"),
        make_trip("no-start", started_at=None),
        make_trip("no-end", ended_at=None),
        {**dict.fromkeys(TRIP_COLUMNS), "source_file": "nulls.csv"},
    ]


def _build_coordinate_edge_cases() -> list[dict]:
    def make_trip_from(
        station: str | None, lat: float | None, lng: float | None
    ) -> dict:
        origin = {"start_station_id": station, "start_lat": lat, "start_lng": lng}
        return make_trip(f"at {station} {lat} {lng}", start_station_name=None, **origin)

    invalid_coords = [
        (0.0, 0.0),
        (-0.0, 0.0),
        (NAN, 1.0),
        (INFINITY, 1.0),
        (90.5, 1.0),
        (None, 1.0),
    ]
    return [
        *[
            make_trip_from(station, *coords)
            for coords in invalid_coords
            for station in (None, "adrift")
        ],
        make_trip_from("date line", 5.0, 179.9995),
        make_trip_from(None, 5.0, -179.9995),
        make_trip_from("pole", 89.9995, 0.0),
        make_trip_from(None, 89.9995, 180.0),
        make_trip_from("west twin", -30.0, -60.001),
        make_trip_from("east twin", -30.0, -59.999),
        make_trip_from("second east twin", -30.0, -59.999),
        make_trip_from(None, -30.0, -60.0),
        make_trip_from(None, -30.0, -60.0),
        make_trip_from("equator", 0.0, 50.0),
        make_trip_from(None, 0.002248, 50.0),
        make_trip_from(None, 0.002249, 50.0),
        make_trip(
            "antipode", start_lat=45.0, start_lng=10.0, end_lat=-45.0, end_lng=-170.0
        ),
    ]


def _build_station_edge_cases() -> list[dict]:
    ids = [
        "0042",
        "42",
        "42.0",
        "42.",
        " 42",
        "+42",
        "42\n",
        "420",
        "4410.1",
        "4410.10",
        "4410.01",
    ]
    ids += ["0", "00.00", "", "٤٢", "1" * 50, "1" * 49 + "2"]
    names = ["Ａ", "😀", "é", "e\u0301", "", "x" * 5000]
    name_history = [
        ("01", "Old"),
        ("02", "Old"),
        ("05", "New"),
        ("05", "Old"),
        ("09", "Old"),
    ]
    chain = [7, 3, 11, 1, 9, 5, 12, 2, 8, 4, 10, 6]
    return [
        *[
            make_trip(f"id {i}", start_station_id=i, start_station_name=None)
            for i in ids
        ],
        *[
            make_trip(f"name {n[:2]}", start_station_id="tie", start_station_name=n)
            for n in names
        ],
        *[
            make_trip(
                f"{day} {name}",
                f"2025-01-{day}",
                start_station_id="R",
                start_station_name=name,
            )
            for day, name in name_history
        ],
        *[
            make_trip(
                f"link {a}",
                start_station_id=f"c{a}",
                end_station_id=f"c{b}",
                start_station_name=f"link {a}",
                end_station_name=f"link {a}",
            )
            for a, b in zip(chain, chain[1:])
        ],
        make_trip("undated station", start_station_id="undated", started_at=None),
    ]


def _build_duplicate_trips() -> list[dict]:
    return [
        *[make_trip("many copies")] * 40,
        *[make_trip(None, source_file="b.csv")] * 2,
        *[make_trip("")] * 2,
        make_trip("two files"),
        make_trip("two files", source_file="b.csv"),
        make_trip("later end", minutes=13, member_casual=None),
        make_trip("later end", member_casual="zzz"),
        make_trip("later end", ended_at=None),
        make_trip("nan", start_lat=NAN, end_lat=NAN),
        make_trip("nan", start_lat=NAN, end_lat=INFINITY),
        make_trip("nan", start_lat=NAN, end_lat=None),
        make_trip("withdrawn", "2024-10-01 12:00", source_file="b.csv"),
        make_trip("corrected", "2024-10-02 12:00", source_file="b.csv"),
        make_trip("same", source_file="b.csv", start_lng=NAN, end_lng=None),
        make_trip("odd name", source_file="Ünï/=%20 *{x}.csv"),
    ]


def _build_typical_trips() -> list[dict]:
    rng = random.Random(7)
    stations = ["1", "2", "3", "4", "5", None]
    first_day = parse_timestamp("2024-12-22")
    day_offsets = [day for day in range(45) if day % 11] + [20] * 8
    return [
        make_trip(
            f"everyday {i}",
            str(
                first_day
                + timedelta(days=rng.choice(day_offsets), minutes=20 * rng.randrange(9))
            ),
            minutes=rng.choice([3, 5, 10, 20, 20, 40, 41]),
            rideable_type=rng.choice(
                ["electric_bike", "classic_bike", "Classic_Bike ", None]
            ),
            member_casual=rng.choice(["member", "casual", "Member", None]),
            start_station_id=rng.choice(stations),
            end_station_id=rng.choice(stations),
            start_lat=10 + rng.random() / 500,
            source_file=rng.choice(["a.csv", "A.csv", "c.csv"]),
        )
        for i in range(400)
    ]


def _build_reloads() -> list[dict]:
    unchanged_fields = {"source_file": "b.csv", "start_lng": NAN, "end_lng": None}
    return [
        make_reloaded_trip("same", 9, **unchanged_fields),
        make_reloaded_trip(
            "corrected", 9, start="2024-10-03 12:00", source_file="b.csv"
        ),
        make_reloaded_trip("late", 9, start="2025-01-04", source_file="b.csv"),
        make_reloaded_trip(None, 9, source_file="b.csv"),
        *[make_reloaded_trip("same", 2, **unchanged_fields)] * 2,
        make_reloaded_trip(
            "corrected", 2, start="2024-10-02 12:00", source_file="b.csv"
        ),
        make_reloaded_trip(
            "corrected", 2, start="2024-10-02 12:00", minutes=99, source_file="b.csv"
        ),
        make_reloaded_trip("late", 2, started_at=None, source_file="b.csv"),
        make_reloaded_trip("late", 2, start="2025-01-05", source_file="b.csv"),
        make_reloaded_trip("came and went", 2, started_at=None, source_file="b.csv"),
        make_reloaded_trip("two files", 5, member_casual=None, source_file="new.csv"),
        make_reloaded_trip(
            "from the future", 5, start="2025-04-01", source_file="new.csv"
        ),
        make_reloaded_trip("odd name", 5, minutes=1, source_file="Ünï/=%20 *{x}.csv"),
        make_reloaded_trip("nameless file", 5, source_file=""),
    ]


def _build_raw_records() -> list[dict]:
    timestamps = [
        "2025-01-10 08:00:00",
        "2025-01-10T08:00:00.5",
        "2025-03-09 02:30:00.123456",
        "2024-02-29 23:59:59",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
        "2025-01-10 08:00:00.1234567",
        "2025-01-10 08:00:00.",
        "2025-02-29 08:00:00",
        "2025-01-10 24:00:00",
        "2025-01-10 23:59:60",
        "0000-01-01 00:00:00",
        "2025-01-10 08:00:00Z",
        "2025-01-10 08:00:00\n",
        " 2025-01-10 08:00:00",
        "2025-1-10 08:00:00",
        "2025-01-10",
    ]
    numbers = [
        "0042",
        "4410.10",
        " -1.5e2 ",
        "+.5",
        "5.",
        "1e999",
        "1d",
        "0x10",
        "1_0",
        "38,4",
    ]
    misc_values = [
        None,
        "",
        " ",
        ".",
        "none",
        "Null",
        " NA",
        "Infinity",
        "inf",
        "\t1",
        "1\n",
        "٤٢",
    ]
    return [
        {**dict.fromkeys(TRIP_COLUMNS, value), "source_file": f"part {i % 3}.csv"}
        for i, value in enumerate(
            [*timestamps, *numbers, *misc_values, *MISSING_MARKERS, *timestamps[:3]]
        )
    ]


def _build_deliveries() -> list[dict]:
    contents = [
        b"",
        b"\xef\xbb\xbf",
        b"\n\r\n\n",
        b"ride_id\n\xe9\n",
        b"ride_id\n\xed\xa0\x80\n",
        "ride_id\n\ufffd\n".encode(),
        b'ride_id,"started_at\n1,2\n',
        b'ride_id,ride_id\n1,2,3\n"open""',
        b"Ride ID,ride-id\n1,2,3\n",
        b"ride_id,,\n1\n",
        b"ride_id,member_casual\n1,member,\n2\n",
        b"ride_id,member_casual\n1,member\n2,casual,,,,5",
        b"ride_id,started_at",
        b'\xef\xbb\xbf"Member-Casual", RIDE ID\t,Extra  Col\r\ncasual,NA,x\r\n\r\n"",""\r\n \r\n',
        b'\nride_id,start_station_name\n1,"a, ""b""\r\n\nc"\n2,d"e\\\n3, "f\n"4"x,g\rh\n""\n',
        "Started At,\u00a0ride_id\nsoon,\u2028\x00\n2025-01-10 08:00:00,\ufeff\n".encode(),
    ]
    ignored_paths = ["x.CSV", "x.csv.tmp", "sub/x.csv", "x.csv\n", "xcsv"]
    unusual_paths = [".csv", "_hidden.csv", "Ünï =%20 *{x}.csv", "n" * 300 + ".csv"]
    return [
        *[
            make_delivery(i, f"case {i}.csv", content)
            for i, content in enumerate(contents)
        ],
        *[
            make_delivery(30 + i, path, make_csv_file(f"path {i}"))
            for i, path in enumerate(ignored_paths + unusual_paths)
        ],
        make_delivery(53, "again.csv", make_csv_file("a", "b"), "2024-12-20"),
        make_delivery(
            52, "again.csv", make_csv_file("c", "c", "d"), "2025-01-04 23:59:59.999999"
        ),
        make_delivery(
            51, "again.csv", make_csv_file("e"), "2025-01-04 23:59:59.999999"
        ),
        make_delivery(50, "again.csv", b"\xff", "2025-01-05"),
        make_delivery(60, "emptied.csv", make_csv_file("f"), "2025-01-01"),
        make_delivery(61, "emptied.csv", make_csv_file(), "2025-01-07"),
        make_delivery(62, "last.txt", b"", "2025-01-09"),
    ]


def _build_downloads() -> list[dict]:
    initial_zip = make_zip_file(
        ("kept.csv", make_csv_file("a")),
        ("changed.csv", make_csv_file("b")),
        ("gone.csv", make_csv_file("c")),
        ("spoiled.csv", make_csv_file("d")),
        ("emptied.csv", make_csv_file("e")),
        ("sub/", b""),
        ("sub/deep.csv", make_csv_file("f")),
    )
    updated_zip = make_zip_file(
        ("spoiled.csv", make_csv_file("g")),
        ("spoiled.csv", b"\xff"),
        ("changed.csv", make_csv_file("x")),
        ("emptied.csv", make_csv_file()),
        ("kept.csv", make_csv_file("a")),
        ("empty.txt", b""),
        method=zipfile.ZIP_STORED,
    )
    paths = [
        "/abs.csv",
        "../up.csv",
        "a/../b",
        "..dots",
        "sub",
        "sub//deep.csv",
        "./c",
        "n" * 300,
    ]
    duplicate_names_zip = make_zip_file(
        ("kept.csv", b"FIRST"),
        ("kept.csv", make_csv_file("z")),
        method=zipfile.ZIP_STORED,
    )
    return [
        make_download(9, "jan.zip", initial_zip, "2025-01-01"),
        make_download(8, "jan.zip", b"<html>Not found</html>", "2025-01-02"),
        make_download(7, "jan.zip", updated_zip, "2025-01-03"),
        make_download(6, "jan.zip", initial_zip[:-30], "2025-01-04"),
        make_download(
            5, "jan.zip", duplicate_names_zip.replace(b"FIRST", b"WRONG"), "2025-01-05"
        ),
        make_download(4, "jan.zip", make_zip_file(), "2025-01-06"),
        make_download(
            10, "jan.zip", make_zip_file(("back.csv", make_csv_file("h"))), "2025-01-06"
        ),
        make_download(
            11,
            "feb.zip",
            make_zip_file(("changed.csv", make_csv_file("i", "i"))),
            "2025-01-03",
        ),
        make_download(
            12, "odd.zip", make_zip_file(*[(path, path.encode()) for path in paths])
        ),
        make_download(13, "odd.zip", b""),
    ]


def _build_stored_objects() -> list[dict]:
    valid_parquet = make_parquet_file(
        ride_id=["a", "NA", None],
        started_at=[datetime(2025, 3, 9, 2, 30), None, datetime(1969, 12, 31, 23)],
        started_at_date=[date(2000, 1, 1)] * 3,
        start_lat=[1.5, NAN, INFINITY],
    )
    inferred_schema_parquet = make_parquet_file(
        ride_id=[9007199254740993, None, -1],
        end_station_name=pa.nulls(3, pa.float64()),
        start_lat=[" 1.5 ", "1e999", "north"],
        end_lat=[1, None, 3],
        end_lng=pa.nulls(3),
        ended_at=pa.array([-1, 1999, None], pa.timestamp("ns")),
        member_casual=pa.array(["member", None, "member"]).dictionary_encode(),
        rideable_type=pa.array(["", "x", None], pa.large_string()),
        started_at_date=pa.nulls(3, pa.timestamp("us")),
        Ride_ID=[True, False, None],
        object_name=["not", "its", "name"],
    )
    return [
        make_stored_object("raw/plain.parquet", valid_parquet),
        make_stored_object("raw/deep/guessed.parquet", inferred_schema_parquet),
        make_stored_object(
            "raw/no rows.parquet", make_parquet_file(ride_id=pa.array([], pa.string()))
        ),
        make_stored_object("raw/foreign.parquet", make_parquet_file(tags=[[1], []])),
        make_stored_object("raw/cut.parquet", valid_parquet[:-20]),
        make_stored_object(
            "raw/scrambled.parquet",
            valid_parquet[:4] + b"\xff" * 40 + valid_parquet[44:],
        ),
        make_stored_object("raw/empty.parquet", b""),
        make_stored_object("raw/plain.PARQUET", valid_parquet),
        make_stored_object("attic/raw/plain.parquet", valid_parquet),
    ]
