"""A store of entropy-coded token files, sorted by ``doc_id``.

The folder contains the shared frequency table ``frequencies.bin``, the ``tokens-*.rans`` data files
(see :mod:`.frames`), whose names sort in document order, and the Parquet table ``_index``, which
records each frame's location and global token offset. The index is written last.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import task_files
from ridelake.llm.common.prefix_scan import with_prefix_aggregates
from ridelake.llm.common.ragged import Ragged
from ridelake.llm.common.tasks import Columns, map_partitions, split_batches
from ridelake.llm.common.workspace import workspace
from ridelake.llm.tokens.frames import pack_frame, unpack_frame
from ridelake.llm.tokens.rans import FrequencyTable
from ridelake.llm.tokens.word_tokenizer import encode_documents
from ridelake.storage import files

FRAME_TEXT_BYTES = 6 * 1024 * 1024

_FREQUENCY_TABLE_FILE = "frequencies.bin"
_FRAMES_PER_TASK = 16
_RAW_FRAMES_SCHEMA = """frame long, doc_ids array<long>, lengths array<long>, ids binary,
    seen_ids array<int>, seen_counts array<long>"""
_LOCATIONS_SCHEMA = "frame long, file string, offset long, n_bytes long, n_tokens long"


def write_token_store(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new or empty ``folder``.

    Null text is treated as empty. All rows are written: rows with the same ``doc_id`` are ordered
    by a hash of their text, and rows with a null ``doc_id`` sort last. Other columns are ignored.
    """
    spark = documents.sparkSession
    uri = task_files.resolve_empty_folder(spark, folder)
    definition = Path(tokenizer_path).read_text("utf-8")
    with workspace(spark) as work:
        tokenize = partial(_tokenise, definition=definition, end_id=end_id)
        raw_frames = work.store(
            map_partitions(_sort_documents(documents), tokenize, _RAW_FRAMES_SCHEMA)
        )

        table_content = _frequency_table(raw_frames).to_bytes()
        with task_files.create(f"{uri}/{_FREQUENCY_TABLE_FILE}") as file:
            file.write(table_content)

        write = partial(_write_frames, uri=uri, table_content=table_content)
        frames = raw_frames.select("frame", "doc_ids", "lengths", "ids")
        locations = work.store(map_partitions(frames, write, _LOCATIONS_SCHEMA))
        index = with_prefix_aggregates(
            locations, "frame", {"start": "n_tokens"}
        ).fillna(0, "start")
        index.write.parquet(f"{folder}/{task_files.INDEX_DIR}")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all frames in parallel, failing on any checksum mismatch.

    Returns one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens``, and
    ``ids`` as little-endian 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/{task_files.INDEX_DIR}")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, index.count() // _FRAMES_PER_TASK
    )
    return map_partitions(
        index.repartition(n_partitions),
        partial(_read_frames, uri=files.to_arrow_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _sort_documents(documents: DataFrame) -> DataFrame:
    """Sort by id and text hash. The last key only lets duplicate rows span range partitions."""
    sort_keys = F.asc_nulls_last("doc_id"), "tie", "origin"
    df = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("text").alias("tie"),
        F.spark_partition_id().alias("origin"),
    )
    return (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _tokenise(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[Columns]:
    first_frame_id = TaskContext.get().partitionId() << 32
    for frame_id, batch in enumerate(
        split_batches(batches, FRAME_TEXT_BYTES), first_frame_id
    ):
        tokens = encode_documents(batch["text"], definition, end_id)
        counts = np.bincount(tokens.values)
        seen_ids = np.flatnonzero(counts)
        yield {
            "frame": [frame_id],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "lengths": [tokens.lengths],
            "ids": [tokens.values.astype(np.min_scalar_type(seen_ids[-1])).tobytes()],
            "seen_ids": [seen_ids.astype(np.int32)],
            "seen_counts": [counts[seen_ids]],
        }


def _frequency_table(raw_frames: DataFrame) -> FrequencyTable:
    """Build the table from global token counts. Collects one row per distinct id to the driver."""
    frame_counts = raw_frames.select(F.inline(F.arrays_zip("seen_ids", "seen_counts")))
    totals = frame_counts.groupBy("seen_ids").agg(F.sum("seen_counts")).toArrow()
    ids, occurrences = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(ids.max(initial=-1) + 1, np.int64)
    counts[ids] = occurrences
    return FrequencyTable.of_counts(counts)


def _write_frames(
    batches: Iterator[pa.RecordBatch], uri: str, table_content: bytes
) -> Iterator[Columns]:
    """Write one file per run of consecutive frames and yield each frame's location."""
    table = FrequencyTable.from_bytes(table_content)
    next_frame_id = None
    rows = (row for batch in batches for row in zip(*batch.columns))
    with ExitStack() as stack:
        for frame_id, doc_ids, lengths, ids in rows:
            frame_id, lengths, ids = (
                frame_id.as_py(),
                lengths.values.to_numpy(),
                ids.as_buffer(),
            )
            if frame_id != next_frame_id:
                stack.close()
                name, offset = (
                    task_files.unique_file_name(f"tokens-{frame_id:016x}", ".rans"),
                    0,
                )
                file = stack.enter_context(task_files.create(f"{uri}/{name}"))
            n_tokens = int(lengths.sum())
            tokens = Ragged.of_lengths(
                np.frombuffer(ids, f"u{ids.size // n_tokens}"), lengths
            )
            n_bytes = file.write(pack_frame(doc_ids.values, tokens, table))
            yield {
                "frame": [frame_id],
                "file": [name],
                "offset": [offset],
                "n_bytes": [n_bytes],
                "n_tokens": [n_tokens],
            }
            offset, next_frame_id = offset + n_bytes, frame_id + 1


def _read_frames(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[Columns]:
    with task_files.open_stream(f"{uri}/{_FREQUENCY_TABLE_FILE}") as file:
        table = FrequencyTable.from_bytes(file.read())
    for entry in (row for batch in batches for row in batch.to_pylist()):
        frame = task_files.read_range(
            f"{uri}/{entry['file']}", entry["offset"], entry["n_bytes"]
        )
        doc_ids, tokens = unpack_frame(frame, table)
        yield {
            "doc_id": doc_ids,
            "start": entry["start"] + tokens.offsets[:-1],
            "n_tokens": tokens.lengths,
            "ids": tokens.to_binary(),
        }
