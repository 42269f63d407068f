"""Shared streaming job support: checkpointing, and available-now or processing-time triggers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.session import ADAPTIVE_EXECUTION, session_settings
from ridelake.storage.compaction import compact
from ridelake.storage.table import StoredTable

# A stream compacts a partition once more than this many batches have appended to it.
WRITES_PER_PARTITION = 16


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and a reader for its output.

    Spark may replay the last batch after a restart, so ``store_batch`` must be idempotent.
    ``progress_folder`` is the checkpoint location; it and the output tables must be reset together.
    ``publish`` is called after each batch to refresh the views on the output.
    """

    rows: DataFrame
    progress_folder: str
    store_batch: Callable[[DataFrame, int], None]
    read_result: Callable[[], DataFrame]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    publish: Callable[[], object] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else available-now."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.rows.writeStream.outputMode(self.output_mode).trigger(**trigger)
        # A streaming query copies the session config when it starts.
        with session_settings(self.rows.sparkSession, self.settings):
            return writer.foreachBatch(self._store).start(
                checkpointLocation=self.progress_folder
            )

    def run(self, every: str | None = None) -> DataFrame:
        """Process all input that has arrived since the last run and return the stored result."""
        self.start(every).awaitTermination()
        return self.read_result()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams. Writing a batch is stateless, so re-enable it.
        with session_settings(batch_df.sparkSession, {ADAPTIVE_EXECUTION: "true"}):
            self.store_batch(batch_df, batch_id)
        if self.publish:
            self.publish()


def get_disk_state_store_settings(
    spark: SparkSession, partitions: int | None = None
) -> dict[str, str]:
    """Return RocksDB settings that keep unbounded state on executor disks instead of the heap.

    A job's first run fixes its number of state ``partitions``, which defaults to one per core.
    """
    prefix = "spark.sql.streaming.stateStore"
    return {
        f"{prefix}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(
            partitions or spark.sparkContext.defaultParallelism
        ),
    }


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch or a later one has been committed to ``table``."""
    return table.notes.get("batch_id", -1) >= batch_id


def append_once(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently by committing its ID with it, then compact if needed."""
    if not is_batch_committed(table, batch_id):
        table.append(rows, batch_id=batch_id)
    compact(table, WRITES_PER_PARTITION)
