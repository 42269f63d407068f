"""Per-document token counts for flat token files, which contain only ids.

Files are split into fixed-size blocks regardless of document boundaries, so any number of tasks can
read one file in parallel. Each block is scanned independently for the end-of-document id. A prefix
scan then gives each block the number of preceding documents and the end offset of the last one.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import task_files
from ridelake.llm.common.prefix_scan import with_prefix_aggregates
from ridelake.llm.common.tasks import Columns, map_partitions
from ridelake.storage.scratch import checkpoint

BLOCK_TOKENS = 4 * 1024 * 1024

_BLOCKS_PER_TASK = 16
_SCAN_SCHEMA = "path string, block long, ends array<long>, unclosed_end long"


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and ``n_bytes`` of matching files in a folder without opening them."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.select(
        task_files.input_file_uri().alias("path"), F.col("length").alias("n_bytes")
    )


def count_tokens(
    token_files: DataFrame,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in the files given by ``path`` (a URI) and ``n_bytes``.

    Returns one row per document: ``path``, its zero-based ``number`` and ``start`` within the file,
    ``n_tokens`` excluding the end id, and ``is_closed``, which is false for trailing ids after the
    file's last end id. Consecutive end ids delimit an empty document. Empty files and rows with
    nulls are skipped, duplicate file entries count once, and a file truncated mid-id fails the job.
    ``id_type`` is a NumPy dtype.
    """
    blocks = _split_into_blocks(token_files, np.dtype(id_type).itemsize, block_tokens)
    scan = partial(
        _find_document_ends, end_id=end_id, id_type=id_type, block_tokens=block_tokens
    )
    scanned = checkpoint(
        map_partitions(blocks, scan, _SCAN_SCHEMA).filter(F.size("ends") > 0)
    )

    block_stats = scanned.select(
        "path",
        "block",
        F.size("ends").alias("n_ends"),
        F.element_at("ends", -1).alias("last_end"),
    )
    prefix_stats = with_prefix_aggregates(
        block_stats,
        "block",
        {"n_before": "n_ends"},
        {"end_before": "last_end"},
        within=["path"],
    )
    starts = F.slice(
        F.array_prepend("ends", F.zeroifnull("end_before")), 1, F.size("ends")
    )
    extents = F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    # Force a sort-merge join: Spark estimates size from the file list and would wrongly broadcast.
    return (
        scanned.join(prefix_stats.hint("merge"), ["path", "block"])
        .select(
            "path",
            "n_before",
            "unclosed_end",
            F.posexplode(extents).alias("nth", "extent"),
        )
        .select(
            "path",
            (F.zeroifnull("n_before") + F.col("nth")).alias("number"),
            "extent.*",
            (~F.col("extent.end").eqNullSafe(F.col("unclosed_end"))).alias("is_closed"),
        )
        .withColumn(
            "n_tokens", F.col("end") - F.col("start") - F.col("is_closed").cast("long")
        )
        .select("path", "number", "start", "n_tokens", "is_closed")
    )


def _split_into_blocks(
    token_files: DataFrame, bytes_per_id: int, block_tokens: int
) -> DataFrame:
    files = (
        token_files.select("path", "n_bytes").dropna().filter("n_bytes > 0").distinct()
    )
    last_block = F.expr(f"(n_bytes - 1) div {bytes_per_id * block_tokens}")
    blocks = checkpoint(
        files.withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
    )
    parallelism = token_files.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(max(parallelism, blocks.count() // _BLOCKS_PER_TASK))


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], end_id: int, id_type: str, block_tokens: int
) -> Iterator[Columns]:
    """Yield each block's document ends as exclusive token offsets within its file."""
    bytes_per_id = np.dtype(id_type).itemsize
    for row in (row for batch in batches for row in batch.to_pylist()):
        file_tokens, remainder = divmod(row["n_bytes"], bytes_per_id)
        if remainder:
            raise ValueError(
                f"{row['path']} does not consist of {bytes_per_id}-byte ids"
            )
        start = row["block"] * block_tokens
        n_tokens = min(block_tokens, file_tokens - start)
        content = task_files.read_range(
            row["path"], start * bytes_per_id, n_tokens * bytes_per_id
        )
        is_end = np.frombuffer(content, id_type) == end_id
        is_unclosed = start + n_tokens == file_tokens and not is_end[-1]
        is_end[-1] |= is_unclosed
        yield {
            "path": [row["path"]],
            "block": [row["block"]],
            "ends": [start + 1 + np.flatnonzero(is_end)],
            "unclosed_end": [file_tokens if is_unclosed else None],
        }
