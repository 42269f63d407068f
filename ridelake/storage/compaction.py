"""Compaction of the small files that incremental loads leave in a table."""

from ridelake.storage.table import StoredTable


def compact(table: StoredTable, max_writes: int = 1) -> set[str]:
    """Rewrite the partitions written by more than ``max_writes`` loads and return their names.

    Each append adds a file to every date partition it touches, so late-arriving rides fragment a
    partition into many small files. Rows are unchanged, other partitions are not read, and any
    streaming progress stored with the table stays valid. An unpartitioned table is one partition.
    """
    fragmented = {
        name for name, n in table.writes_per_partition().items() if n > max_writes
    }
    if fragmented:
        table.replace_partitions(table.read(fragmented), fragmented)
    return fragmented
