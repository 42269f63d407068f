"""Sequential, pure-Python reference implementations of the file ingestion jobs."""

import io
import math
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from ridelake.functions.coercion import MISSING_MARKERS
from ridelake.schema import COORDINATE_COLUMNS, TEXT_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS


@dataclass
class CsvFile:
    reason: str | None
    header: list[str] | None = None
    records: list[list[str]] = field(default_factory=list)

    def text_rows(self) -> list[dict]:
        rows = [
            dict(zip(map(normalize, self.header), record)) for record in self.records
        ]
        return [{name: row.get(name) or None for name in TRIP_COLUMNS} for row in rows]

    def typed_rows(self) -> list[dict]:
        rows = [
            {name: cast_value(name, text) for name, text in row.items()}
            for row in self.text_rows()
        ]
        return [with_start_date(row) for row in rows]


def is_trip_file(path: str) -> bool:
    return path.endswith(".csv") and "/" not in path


def normalize(name: str) -> str:
    return re.sub("[ -]", "_", name.strip().lower())


def parse_csv_records(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV character by character; return the complete records and whether a quote is unclosed."""
    records = []
    fields = []
    value = ""
    state = "line start"
    for token in re.findall(r"\r\n|.", text, re.DOTALL) + ["\n"]:
        if state == "quoted":
            state, value = (
                ("after quote", value) if token == '"' else (state, value + token)
            )
        elif token == '"' and state != "plain":
            state, value = "quoted", value + ('"' if state == "after quote" else "")
        elif token == ",":
            fields = [*fields, value]
            value = ""
            state = "field start"
        elif token not in ("\n", "\r\n"):
            state, value = "plain", value + token
        elif state != "line start":
            records.append([*fields, value])
            fields, value, state = [], "", "line start"
    return records, state == "quoted"


def read_csv(content: bytes) -> CsvFile:
    try:
        records, has_open_quote = parse_csv_records(
            content.decode("utf-8").removeprefix("\ufeff")
        )
    except UnicodeDecodeError:
        return CsvFile("encoding")
    if has_open_quote:
        return CsvFile("open_quote", records[0] if records else None)
    if not records:
        return CsvFile("empty_file")
    header, *body = records
    if len(set(map(normalize, header))) < len(header):
        return CsvFile("duplicate_column", header, body)
    has_long_row = any(len(record) > len(header) for record in body)
    return CsvFile("long_row" if has_long_row else None, header, body)


def cast_value(name: str, text: str | None) -> object:
    if not text or text in MISSING_MARKERS:
        return None
    try:
        if name in TIME_COLUMNS:
            digit_mask = re.sub("[0-9]", "9", text).replace("T", " ")
            is_timestamp = re.fullmatch(r"9999-99-99 99:99:99(\.9{1,6})?", digit_mask)
            return (
                datetime.fromisoformat(text)
                if is_timestamp and text[11:13] < "24"
                else None
            )
        if name in COORDINATE_COLUMNS:
            is_numeric = set(text) <= set("0123456789+-.eE ")
            return float(text) if is_numeric and math.isfinite(float(text)) else None
    except ValueError:
        return None
    return text


def with_start_date(row: dict) -> dict:
    return {**row, "started_at_date": row["started_at"] and row["started_at"].date()}


def trip_files(deliveries: list[dict]) -> list[tuple[dict, CsvFile]]:
    """Return a (delivery, parsed CSV) pair for each trip file, in delivery order."""
    sorted_rows = sorted(
        deliveries, key=lambda row: (row["delivered_at"], row["delivery_id"])
    )
    return [
        (row, read_csv(row["content"]))
        for row in sorted_rows
        if is_trip_file(row["file_path"])
    ]


def landed_files(files: list[tuple[dict, CsvFile]]) -> dict[str, tuple[dict, CsvFile]]:
    return {row["file_path"]: (row, file) for row, file in files if file.reason is None}


def landed_rows(deliveries: list[dict], *metadata_columns: str) -> list[dict]:
    return [
        {**trip, "source_file": path, **{name: row[name] for name in metadata_columns}}
        for path, (row, file) in landed_files(trip_files(deliveries)).items()
        for trip in file.typed_rows()
    ]


def extract_readable_downloads(
    downloads: list[dict],
) -> list[tuple[dict, list[tuple[str, bytes]]]]:
    """Return readable downloads in fetch order, each with its archive members as (path, bytes)."""
    readable = []
    for row in sorted(downloads, key=lambda row: (row["fetched_at"], row["fetch_id"])):
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            members = [
                (member.filename, archive.read(member)) for member in archive.infolist()
            ]
        except zipfile.BadZipFile:
            continue
        readable.append(
            (row, [member for member in members if not member[0].endswith("/")])
        )
    return readable


def archive_members_to_deliveries(downloads: list[dict]) -> list[dict]:
    return [
        {
            "delivery_id": row["fetch_id"],
            "file_path": path,
            "delivered_at": row["fetched_at"],
            "content": content,
        }
        for row, members in extract_readable_downloads(downloads)
        for path, content in dict(members).items()
    ]


def read_valid_objects(objects: list[dict]) -> dict[str, pa.Table]:
    tables = {}
    for row in objects:
        if re.fullmatch(r"raw/.*\.parquet", row["object_name"]):
            try:
                tables[row["object_name"]] = pq.read_table(io.BytesIO(row["content"]))
            except (pa.ArrowInvalid, OSError):
                continue
    return tables


def convert_object_to_rows(name: str, table: pa.Table) -> list[dict]:
    columns = {
        column: (
            [_cast_object_value(column, scalar) for scalar in table[column]]
            if column in table.column_names
            else [None] * table.num_rows
        )
        for column in TRIP_COLUMNS
    }
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return [with_start_date({"object_name": name, **row}) for row in rows]


def _cast_object_value(column: str, scalar: pa.Scalar) -> object:
    if not scalar.is_valid:
        return None
    if scalar.type == pa.timestamp("ns"):
        return datetime(1970, 1, 1) + timedelta(microseconds=scalar.value // 1000)
    value = scalar.as_py()
    if column in TEXT_COLUMNS:
        return str(value)
    if isinstance(value, str):
        return cast_value(column, value)
    return float(value) if column in COORDINATE_COLUMNS else value
