"""Helpers for running this package's Python functions on Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ridelake
from ridelake.llm.common.ragged import find_runs
from ridelake.storage import files
from ridelake.storage.scratch import new_scratch_folder

Columns = Mapping[str, object]

BATCH_BYTES = 2 * 1024 * 1024

_contexts_with_library = WeakSet()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches that hold about ``batch_bytes`` in their ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, batch_bytes)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    to_batch = batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns a mapping of column name to values.

    The caller must keep the size of each group bounded.
    """
    to_batch = batch_builder(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(to_batch(func(group))), schema
    )


def batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return a task-side function that converts columns to a batch with the Spark ``schema``."""
    _ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each exceeds ``batch_bytes`` by at most its first row."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts, _ = find_runs(np.cumsum(byte_lengths, dtype=np.int64) // batch_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip file, so it need not be installed there."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package_dir = Path(ridelake.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_uri = files.qualify_path(spark, f"{new_scratch_folder(spark, 'library')}.zip")
    file_system, path = files.resolve_hadoop_path(spark, zip_uri)
    stream = file_system.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(zip_uri)
    _contexts_with_library.add(context)
