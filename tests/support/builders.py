"""Builders for synthetic test rows, files and tables."""

import csv
import io
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ridelake.schema import INPUT_SCHEMAS, TRIP_COLUMNS


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(
    ride_id: str | None,
    start: str = "2025-01-10 08:00",
    minutes: float = 12,
    **overrides,
) -> dict:
    """Build a default trip from station 1 to station 2, applying any column ``overrides``."""
    return {
        "ride_id": ride_id,
        "rideable_type": "electric_bike",
        "started_at": parse_timestamp(start),
        "ended_at": parse_timestamp(start) + timedelta(minutes=minutes),
        "start_station_name": "First Dock",
        "start_station_id": "1",
        "end_station_name": "Second Dock",
        "end_station_id": "2",
        "start_lat": 10.0,
        "start_lng": 20.0,
        "end_lat": 10.01,
        "end_lng": 20.01,
        "member_casual": "member",
        "source_file": "a.csv",
        **overrides,
    }


def make_reloaded_trip(ride_id: str | None, load_day: int, **overrides) -> dict:
    """Build a trip from the source file version loaded on the given day of March 2025."""
    return {**make_trip(ride_id, **overrides), "loaded_at": datetime(2025, 3, load_day)}


def make_csv_file(*ride_ids: str) -> bytes:
    """Build a well-formed CSV file with one default trip per ride ID."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, TRIP_COLUMNS, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(make_trip(ride_id) for ride_id in ride_ids)
    return buffer.getvalue().encode()


def make_delivery(
    delivery_id: int, path: str, content: bytes, delivered_at: str = "2025-01-02 06:00"
) -> dict:
    return {
        "delivery_id": delivery_id,
        "file_path": path,
        "delivered_at": parse_timestamp(delivered_at),
        "content": content,
    }


def make_zip_file(
    *members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_download(
    fetch_id: int, name: str, content: bytes, fetched_at: str = "2025-01-02 06:00"
) -> dict:
    return {
        "fetch_id": fetch_id,
        "archive_name": name,
        "fetched_at": parse_timestamp(fetched_at),
        "content": content,
    }


def make_parquet_file(**columns: pa.Array | list) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def make_stored_object(name: str, content: bytes) -> dict:
    return {
        "object_name": name,
        "uploaded_at": parse_timestamp("2025-01-02"),
        "content": content,
    }


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table]))


def create_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), INPUT_SCHEMAS[table])


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write each input table as a single Parquet file; omitted tables are written empty."""
    for table in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def add_input_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Append a part file to an input table's directory, as an upstream job would."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
