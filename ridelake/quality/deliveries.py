"""Quarantine, load auditing and structural checks for delivered CSV files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import csv_text
from ridelake.functions.coercion import parse_time
from ridelake.operators.joins import join_lookup, join_on
from ridelake.operators.ranking import get_max_row_per_key
from ridelake.schema import TRIP_COLUMNS
from ridelake.sources.csv_files import (
    column_place,
    data_records,
    first_rejection_reason,
    inspect_files,
    is_accepted,
    is_trip_file,
    validate_files,
    split_into_records,
)
from ridelake.sources.csv_parts import PART_BYTES, split_csv_into_parts
from ridelake.sources.file_rows import in_parts, is_file_listing, plain_chunks
from ridelake.storage.landing import VERSION_ORDER
from ridelake.storage.scratch import checkpoint
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

_DELIVERY_COLUMNS = ["delivery_id", "file_path", "delivered_at"]


def quarantine_files(deliveries: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Append rejected trip files to ``quarantined_files`` with their content and rejection reason.

    Large files read from a plain folder are split across multiple rows, ordered by ``part_no``.
    """
    table = warehouse.table("quarantined_files")
    new_deliveries = table.unseen(
        deliveries.filter(is_trip_file()), ["delivery_id"], "delivered_at"
    )
    if is_file_listing(new_deliveries):
        reasons = (
            validate_files(split_csv_into_parts(new_deliveries))
            .filter(~is_accepted())
            .select("delivery_id", "reason")
        )
        read_chunks = partial(plain_chunks, n_bytes=PART_BYTES)
        rejected = in_parts(
            join_lookup(new_deliveries, reasons, ["delivery_id"]), read_chunks
        )
    else:
        non_null_reason = F.explode(F.array_compact(F.array("reason"))).alias("reason")
        rejected = inspect_files(
            new_deliveries.withColumn("bytes", F.col("content"))
        ).select(
            *_DELIVERY_COLUMNS,
            non_null_reason,
            F.lit(0).alias("part_no"),
            F.col("bytes").alias("content"),
        )
    table.append(rejected)
    return table


def audit_deliveries(deliveries: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Update the ``load_audit`` table, which holds one row per delivery seen so far.

    ``status`` is ``ignored`` (not a trip file), ``rejected``, ``published`` (the latest accepted
    delivery for its path) or ``superseded``. Only new deliveries are read. Existing ones keep their
    counts but may be superseded by a newer delivery.
    """
    table = warehouse.table("load_audit")
    delivery_stats = _count_records(
        table.unseen(deliveries, ["delivery_id"], "delivered_at")
    )
    delivery_stats = checkpoint(
        table.read_or_empty(delivery_stats.schema)
        .drop("status")
        .unionByName(delivery_stats)
    )

    accepted = delivery_stats.filter(is_trip_file() & is_accepted())
    latest = get_max_row_per_key(accepted, ["file_path"], VERSION_ORDER)
    published = latest.select("delivery_id", F.lit(True).alias("is_newest"))
    status = (
        F.when(~is_trip_file(), "ignored")
        .when(~is_accepted(), "rejected")
        .when(F.col("is_newest"), "published")
        .otherwise("superseded")
    )
    audit = join_on(delivery_stats, published, ["delivery_id"], "left")
    table.replace(
        audit.select(
            *_DELIVERY_COLUMNS,
            status.alias("status"),
            "reason",
            "n_rows",
            "n_null_started_at",
        )
    )
    return table


def detect_header_drift(deliveries: DataFrame) -> DataFrame:
    """List each raw header name with its normalized name and when it was first and last seen."""
    raw_name = F.explode(F.array_distinct("header")).alias("raw_name")
    column_name = csv_text.normalize_name(F.col("raw_name"))
    return (
        split_into_records(deliveries)
        .select("delivered_at", raw_name)
        .groupBy("raw_name")
        .agg(
            column_name.alias("column_name"),
            column_name.isin(TRIP_COLUMNS).alias("is_known"),
            F.count("*").alias("deliveries"),
            F.min("delivered_at").alias("first_seen"),
            F.max("delivered_at").alias("last_seen"),
        )
    )


def find_ragged_records(deliveries: DataFrame) -> DataFrame:
    """Return records whose field count differs from the header. ``record_no`` is 1-based per file."""
    is_parsable = is_accepted() | F.col("reason").isin("duplicate_column", "long_row")
    records = inspect_files(deliveries).select(
        "delivery_id",
        "file_path",
        F.size("header").alias("expected_fields"),
        F.when(is_parsable, data_records()).alias("records"),
    )
    record = F.col("record")
    return (
        records.select("*", F.posexplode_outer("records").alias("place", "record"))
        .select(
            "delivery_id",
            (F.col("place") + 1).cast("long").alias("record_no"),
            "file_path",
            "expected_fields",
            csv_text.field_count(record).alias("found_fields"),
            F.nullif(csv_text.split_fields(record)[0], F.lit("")).alias("first_field"),
        )
        .filter(F.col("found_fields") != F.col("expected_fields"))
    )


def _count_records(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's rejection reason, record count and missing or invalid start time count."""
    trip_files = deliveries.filter(is_trip_file())
    files = inspect_files(
        split_csv_into_parts(trip_files) if is_file_listing(deliveries) else trip_files
    ).select(
        *_DELIVERY_COLUMNS,
        "reason",
        column_place("started_at").alias("place"),
        F.when(is_accepted(), data_records()).alias("records"),
    )
    started_at = F.get(csv_text.split_fields(F.col("record")), F.col("place"))
    n_rows = F.when(F.every(is_accepted()), F.count("record"))
    record_counts = (
        files.select("*", F.explode_outer("records").alias("record"))
        .withColumn("started_at", started_at)
        .groupBy(*_DELIVERY_COLUMNS)
        .agg(
            first_rejection_reason().alias("reason"),
            n_rows.alias("n_rows"),
            (n_rows - F.count(parse_time(F.col("started_at")))).alias(
                "n_null_started_at"
            ),
        )
    )
    ignored = deliveries.filter(~is_trip_file()).select(*_DELIVERY_COLUMNS)
    return record_counts.unionByName(ignored, allowMissingColumns=True)
