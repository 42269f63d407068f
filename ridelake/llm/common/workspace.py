"""Scratch tables for a single operator run, kept on shared storage to survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import session_settings
from ridelake.storage.scratch import scratch_folder

# Small row groups and frequent size checks limit reader and writer memory usage on large values.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}
# A step's shuffle files are safe to delete once its result is materialised.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    folder: str

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet and truncate its lineage.

        The returned DataFrame is valid only while the workspace is open.
        """
        table_path = f"{self.folder}/{uuid.uuid4().hex}"
        with session_settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_PARQUET_OPTIONS).parquet(table_path)
        return self.spark.read.schema(df.schema).parquet(table_path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Checkpoint any result that must outlive it."""
    with scratch_folder(spark) as folder:
        yield Workspace(spark, folder)
