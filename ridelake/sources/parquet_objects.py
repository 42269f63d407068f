"""Read Parquet files whose schemas were inferred independently for each file.

Spark's reader requires one physical type per column across all files and fails on truncated
files. Each task therefore reads its objects with Arrow and conforms them to a common schema.
Timestamps and numbers stored as strings are passed through and cast in Spark by the standard rules.
"""

import sys
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridelake.functions.coercion import cast_trip_column
from ridelake.schema import COORDINATE_COLUMNS, TEXT_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS
from ridelake.sources.file_rows import distribute_files, open_files

_COLUMN_INFO_TYPE = pa.struct({"column_name": pa.string(), "type_kind": pa.string()})
_DESCRIPTION_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "error": pa.string(),
        "n_rows": pa.int64(),
        "columns": pa.list_(_COLUMN_INFO_TYPE),
    }
)
# Every trip column as a string, plus typed time and coordinate columns for files that have them.
_ROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["object_name", "error", *TRIP_COLUMNS], pa.string()),
        **{f"typed_{name}": pa.timestamp("us") for name in TIME_COLUMNS},
        **{f"typed_{name}": pa.float64() for name in COORDINATE_COLUMNS},
    }
)
_BATCH_ROWS = 10_000
_CORRUPT_PARQUET_ERRORS = (OSError, ValueError, NotImplementedError)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def describe_objects(objects: DataFrame) -> DataFrame:
    """Return one row per landed object: its ``n_rows`` and ``columns``, or its read ``error``."""
    return _select_landed_objects(objects).mapInArrow(
        _describe_batches, from_arrow_schema(_DESCRIPTION_SCHEMA)
    )


def read_objects(objects: DataFrame) -> DataFrame:
    """Read all landed objects into ``object_name``, ``error`` and the typed trip columns.

    Each object is decoded once, in batches. If decoding fails, a row with the ``error`` is emitted,
    and the caller must discard any rows already read from that object.
    """
    schema = from_arrow_schema(_ROW_SCHEMA, prefer_timestamp_ntz=True)
    rows = _select_landed_objects(objects).mapInArrow(_read_batches, schema)
    typed_columns = {
        name: F.coalesce(f"typed_{name}", cast_trip_column(name))
        for name in TIME_COLUMNS + COORDINATE_COLUMNS
    }
    return rows.withColumns(typed_columns).select("object_name", "error", *TRIP_COLUMNS)


def _select_landed_objects(objects: DataFrame) -> DataFrame:
    name = F.col("object_name")
    is_landed = name.startswith("raw/") & name.endswith(".parquet")
    return distribute_files(objects.where(is_landed), "object_name")


def _iter_named_files(batch: pa.RecordBatch) -> Iterator[tuple[str, BinaryIO]]:
    return zip(batch["object_name"].to_pylist(), open_files(batch))


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        descriptions = [
            {"object_name": name, **_describe_file(file)}
            for name, file in _iter_named_files(batch)
        ]
        yield pa.RecordBatch.from_pylist(descriptions, _DESCRIPTION_SCHEMA)


def _describe_file(file: BinaryIO) -> dict:
    try:
        parquet_file = pq.ParquetFile(file)
        n_rows = sum(
            map(len, parquet_file.iter_batches(_BATCH_ROWS, use_threads=False))
        )
    except _CORRUPT_PARQUET_ERRORS as error:
        return {"error": repr(error)}
    columns = [
        (field.name, _classify_type(field.type)) for field in parquet_file.schema_arrow
    ]
    return {"n_rows": n_rows, "columns": columns}


def _classify_type(data_type: pa.DataType) -> str:
    if pa.types.is_dictionary(data_type):
        return _classify_type(data_type.value_type)
    kinds = {
        "string": data_type in (pa.string(), pa.large_string(), pa.string_view()),
        "integer": pa.types.is_integer(data_type),
        "float": pa.types.is_floating(data_type),
        "timestamp": pa.types.is_timestamp(data_type),
        "date": pa.types.is_date(data_type),
    }
    return next((kind for kind, matches in kinds.items() if matches), "other")


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each object, buffering the rows of small objects into larger batches for Spark."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        for name, file in _iter_named_files(batch):
            for rows in _read_object(name, file):
                buffer.append(rows)
                n_buffered_rows += len(rows)
                if n_buffered_rows >= _BATCH_ROWS:
                    yield pa.concat_batches(buffer)
                    buffer, n_buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_object(name: str, file: BinaryIO) -> Iterator[pa.RecordBatch]:
    try:
        for batch in pq.ParquetFile(file).iter_batches(_BATCH_ROWS, use_threads=False):
            yield _conform_to_schema(name, batch)
    except _CORRUPT_PARQUET_ERRORS as error:
        yield pa.RecordBatch.from_pylist(
            [{"object_name": name, "error": repr(error)}], _ROW_SCHEMA
        )


def _conform_to_schema(object_name: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Conform a batch to the common schema. Values of an incompatible type become null."""
    arrays = {"object_name": pa.repeat(object_name, batch.num_rows)}
    for name, values in zip(batch.column_names, batch.columns):
        if name not in TRIP_COLUMNS:
            continue
        kind = _classify_type(values.type)
        is_numeric = kind in ("integer", "float") or pa.types.is_decimal(values.type)
        if name in TEXT_COLUMNS and kind == "float":
            arrays[name] = pc.if_else(pc.is_nan(values), None, values).cast(pa.string())
        elif kind == "string" or (
            name in TEXT_COLUMNS and (is_numeric or kind != "other")
        ):
            arrays[name] = values.cast(pa.string())
        elif name in COORDINATE_COLUMNS and is_numeric:
            arrays[f"typed_{name}"] = values.cast(pa.float64(), safe=False)
        elif name in TIME_COLUMNS and kind in ("timestamp", "date"):
            arrays[f"typed_{name}"] = _to_naive_micros(values)
    columns = [
        arrays.get(field.name, pa.nulls(batch.num_rows, field.type))
        for field in _ROW_SCHEMA
    ]
    return pa.record_batch(columns, schema=_ROW_SCHEMA)


def _to_naive_micros(times: pa.Array) -> pa.Array:
    if pa.types.is_timestamp(times.type):
        times = pc.local_timestamp(times)
        if times.type.unit == "ns":
            times = pc.floor_temporal(times, unit="microsecond")
    return times.cast(pa.timestamp("us"))
