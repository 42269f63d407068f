"""Selective row reads from a materialised text table, without shuffling the text column."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common.task_files import input_file_uri
from ridelake.llm.common.tasks import (
    BATCH_BYTES,
    Columns,
    map_partitions,
    split_batches,
)


def map_selected_texts(
    stored_texts: DataFrame,
    selected_keys: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the key and ``text`` of the stored rows that match ``selected_keys``.

    A regular join would shuffle every text just to keep a few. Instead, only the row indices are
    sent to one task per file, which reads the matching rows directly.
    """
    [key] = selected_keys.columns
    row_locations = stored_texts.select(
        key, input_file_uri().alias("uri"), "_metadata.row_index"
    )
    indices_by_file = (
        row_locations.join(selected_keys, key, "semi")
        .repartition(max(1, len(stored_texts.inputFiles())), "uri")
        .groupBy("uri")
        .agg(F.sort_array(F.collect_list("row_index")))
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for uri, row_indices in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            text_batches = _read_rows(
                uri.as_py(), row_indices.values.to_numpy(), [key, "text"]
            )
            yield from map(func, split_batches(text_batches, BATCH_BYTES))

    return map_partitions(indices_by_file, process_partition, schema)


def _read_rows(
    uri: str, row_indices: np.ndarray, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(uri)
    with pq.ParquetFile(path, filesystem=file_system) as file:
        for row_group in range(file.num_row_groups):
            n_rows = file.metadata.row_group(row_group).num_rows
            group_indices, remaining = np.split(
                row_indices, [np.searchsorted(row_indices, n_rows)]
            )
            if len(group_indices):
                table = file.read_row_group(row_group, columns, use_threads=False)
                yield from table.take(group_indices).to_batches()
            row_indices = remaining - n_rows
