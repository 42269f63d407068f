"""Per-file reconciliation of the trip table against the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.schema import TRIP_COLUMNS


def reconcile_files(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``landed_rows``, ``table_rows`` and a reconciliation status for each source file.

    ``status`` is ``current`` (same rows, including duplicates), ``stale``, ``missing`` (only in the
    landing zone) or ``orphaned`` (only in the table). Files are compared by an order-independent
    checksum, the sum of their 64-bit row hashes, so no trip rows are shuffled.
    """
    # xxhash64 skips nulls, so include null flags to detect a value shifted into a null column.
    row_hash = F.xxhash64(*TRIP_COLUMNS, *map(F.isnull, TRIP_COLUMNS)).cast(
        "decimal(28,0)"
    )

    def summarize(trips: DataFrame, prefix: str) -> DataFrame:
        return trips.groupBy("source_file").agg(
            F.count("*").alias(f"{prefix}_rows"), F.sum(row_hash).alias(f"{prefix}_sum")
        )

    status = (
        F.when(F.col("table_rows") == 0, "missing")
        .when(F.col("landed_rows") == 0, "orphaned")
        .when(F.col("landed_sum") == F.col("table_sum"), "current")
        .otherwise("stale")
    )
    count_columns = ["landed_rows", "table_rows"]
    joined = summarize(landed, "landed").join(
        summarize(stored, "table"), "source_file", "full"
    )
    return joined.fillna(0, count_columns).select(
        "source_file", *count_columns, status.alias("status")
    )
