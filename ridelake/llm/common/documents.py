"""Helpers for joining per-text results back to their source documents.

The join key is a hash of the text, never ``doc_id``. IDs may therefore be null or duplicated, and
each distinct text is processed only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import salted_join
from ridelake.storage import files

DOCUMENTS_PER_TASK = 50_000

_SMALL_INPUT_BYTES = 64 * 1024 * 1024


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def digest(value: Column) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, which has no known crafted collisions."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def text_key() -> Column:
    return digest(text_or_empty()).alias("text_key")


def join_text_results(
    documents: DataFrame, results: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from ``documents`` and left join ``results`` on ``text_key``."""
    keyed_documents = documents.select(*columns, text_key())
    return salted_join(
        keyed_documents, results, ["text_key"], "left", rows_per_task=DOCUMENTS_PER_TASK
    )


def row_as_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("document")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small input files across all cores. Larger inputs are split on read."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(paths) < cores:
        return df
    resolved_paths = (
        files.resolve_hadoop_path(spark, files.from_uri(path)) for path in paths
    )
    total_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    )
    return df.repartition(cores) if total_bytes <= _SMALL_INPUT_BYTES else df
