"""Intermediate results, materialized on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridelake.storage import files

Spool = Callable[[DataFrame], DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="ridelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch folder path."""
    return f"{get_checkpoint_folder(spark)}/ridelake/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Intended for aggregates that are reused."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder on shared storage and delete it on exit."""
    temp_folder = new_scratch_folder(spark, "spool")
    try:
        yield temp_folder
    finally:
        file_system, path = files.resolve_hadoop_path(spark, temp_folder)
        file_system.delete(path, True)


@contextmanager
def spooling(spark: SparkSession) -> Iterator[Spool]:
    """Yield a function that materializes a DataFrame like :func:`checkpoint`, but as Parquet.

    The small overhead pays off for large results (even splits and column pruning) and in loops,
    where the optimizer gets actual sizes instead of compounding its estimates on each iteration.
    The returned DataFrames are valid only until the ``with`` block exits, when their temporary
    folder is deleted.
    """
    with scratch_folder(spark) as temp_folder:

        def materialize(df: DataFrame) -> DataFrame:
            folder = f"{temp_folder}/{uuid.uuid4().hex}"
            # Compression would slow down the single task that extracts or splits a large file.
            compression = "none" if _has_binary_column(df) else None
            df.write.options(**get_parquet_options(df)).parquet(
                folder, compression=compression
            )
            return spark.read.schema(df.schema).parquet(folder)

        yield materialize


def get_parquet_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that keep row groups small for binary data, for parallel reads.

    By default, Parquet fills a row group to 128 MB and checks its size only every 100 rows.
    """
    if not _has_binary_column(df):
        return {}
    return {
        "parquet.block.size": str(4 * 1024 * 1024),
        "parquet.enable.dictionary": "false",
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "1",
    }


def _has_binary_column(df: DataFrame) -> bool:
    return any(dtype == "binary" for _, dtype in df.dtypes)
