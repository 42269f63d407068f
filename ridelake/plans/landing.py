"""First job: convert delivered files to typed Parquet and publish them to the landing zone.

Each step logs an input only after publishing it, and skips inputs that are already logged.
Publishing a version is idempotent, so a run can be interrupted at any point and restarted.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.coercion import cast_records
from ridelake.functions.times import with_start_date
from ridelake.operators.joins import join_lookup
from ridelake.sources import archives, csv_files
from ridelake.sources.csv_files import DELIVERY_KEY
from ridelake.sources.csv_parts import PART_BYTES, split_csv_into_parts, cut_stream
from ridelake.sources.file_rows import is_file_listing
from ridelake.storage.compaction import compact
from ridelake.storage.landing import LandingZone
from ridelake.storage.scratch import Spool, checkpoint, spooling
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

# Every run reads the logs, so compact their files after this many writes.
_WRITES_PER_LOG = 100
# When the number of active loads exceeds this limit, compact the smaller half of them.
_MOST_LOADS = 64


def delivery_log(warehouse: Warehouse) -> StoredTable:
    """Return the log of processed trip files, each with its record count or rejection reason."""
    return warehouse.table("delivery_log")


def download_log(warehouse: Warehouse) -> StoredTable:
    """Return the log of processed downloads, including any extraction errors."""
    return warehouse.table("download_log")


def land_deliveries(
    deliveries: DataFrame, warehouse: Warehouse, part_bytes: int = PART_BYTES
) -> LandingZone:
    """Publish the latest accepted CSV file per path. Invalid files are skipped entirely and logged.

    Large files are converted in parts of about ``part_bytes``. A file from a folder listing
    replaces the landed file of the same name even if its timestamp is older. If deliveries have the
    ``run_date`` of a daily load, it is logged too. Nothing is written if no trip files are new.
    """
    zone = LandingZone(warehouse)
    log = delivery_log(warehouse)
    trip_files = deliveries.filter(csv_files.is_trip_file())
    with spooling(warehouse.spark) as spool:
        if is_file_listing(deliveries):
            parts = spool(
                split_csv_into_parts(
                    _find_changed_files(trip_files, zone, log), part_bytes
                )
            )
            outcomes = checkpoint(csv_files.validate_files(parts))
        else:
            new_files = log.unseen(trip_files, DELIVERY_KEY, "delivered_at")
            parts, outcomes = _split_and_validate_files(new_files, part_bytes, spool)
        _publish(parts, outcomes, zone, from_folder=is_file_listing(deliveries))
    return zone


def land_archives(
    downloads: DataFrame, warehouse: Warehouse, part_bytes: int = PART_BYTES
) -> LandingZone:
    """Extract new downloads and land their trip files. Corrupt downloads are skipped and logged.

    Archive members are split into parts during extraction, so none has to fit in memory.
    """
    zone = LandingZone(warehouse)
    log = download_log(warehouse)
    new_downloads = log.unseen(downloads, ["fetch_id"], "fetched_at")
    split_stream = partial(cut_stream, part_bytes=part_bytes)
    with spooling(warehouse.spark) as spool:
        entries = spool(
            archives.stream_members(
                new_downloads, csv_files.TRIP_FILE_PATTERN, split_stream
            )
        )
        outcomes = archives.get_download_outcomes(entries)
        corrupt_ids = outcomes.dropna(subset="error").select("fetch_id")
        valid_members = join_lookup(
            entries.filter(archives.is_member()), corrupt_ids, ["fetch_id"], "left_anti"
        )
        parts = valid_members.select(
            F.col("fetch_id").alias("delivery_id"),
            F.col("member_path").alias("file_path"),
            F.col("fetched_at").alias("delivered_at"),
            "content",
        )
        _publish(parts, checkpoint(csv_files.validate_files(parts)), zone)
        if not outcomes.isEmpty():
            _record(log, outcomes)
    return zone


def land_typed_files(trips: DataFrame, warehouse: Warehouse) -> LandingZone:
    """Publish already typed rows, keeping each ``source_file``'s latest version by ``loaded_at``.

    Rows without that column are treated as older than any version that has it.
    """
    loaded_at = F.col("loaded_at") if "loaded_at" in trips.columns else F.lit(None)
    df = with_start_date(trips).withColumn(
        "delivered_at", loaded_at.cast("timestamp_ntz")
    )
    version_key = ["source_file", "delivered_at"]
    zone = LandingZone(warehouse)
    zone.publish(
        df.select(
            *version_key, F.lit(None).cast("long").alias("delivery_id")
        ).distinct(),
        lambda latest: join_lookup(
            df, latest.select(*version_key), version_key, "left_semi"
        ),
    )
    return zone


def _find_changed_files(
    listing: DataFrame, zone: LandingZone, log: StoredTable
) -> DataFrame:
    """Return the listed files that are new or have been rolled back to an earlier version."""
    if not log.exists():
        return listing
    landed = (
        zone.current_files().filter("from_folder").select("source_file", "delivery_id")
    )
    logged = log.read().join(landed.toDF("file_path", "landed_id"), "file_path", "left")
    is_superseded = csv_files.is_accepted() & (
        F.col("landed_id") != F.col("delivery_id")
    )
    keys_to_skip = logged.filter(~is_superseded.eqNullSafe(True)).select(*DELIVERY_KEY)
    return join_lookup(listing, keys_to_skip, DELIVERY_KEY, "left_anti")


def _publish(
    parts: DataFrame, outcomes: DataFrame, zone: LandingZone, from_folder: bool = False
) -> None:
    """Land the accepted files in ``outcomes`` (one row per delivery) and log every outcome."""
    if outcomes.isEmpty():
        return
    accepted = outcomes.filter(csv_files.is_accepted()).withColumnRenamed(
        "file_path", "source_file"
    )
    zone.publish(accepted, partial(_parse_trips, parts), from_folder)
    if len(zone.load_ids()) > _MOST_LOADS:
        zone.compact(n_spared=_MOST_LOADS // 2)

    if "run_date" not in outcomes.columns:
        outcomes = outcomes.withColumn("run_date", F.lit(None).cast("date"))
    log = delivery_log(zone.warehouse)
    _record(log, log.unseen(outcomes, DELIVERY_KEY))


def _record(log: StoredTable, outcomes: DataFrame) -> None:
    log.append(outcomes)
    compact(log, _WRITES_PER_LOG)


def _split_and_validate_files(
    files: DataFrame, part_bytes: int, spool: Spool
) -> tuple[DataFrame, DataFrame]:
    """Return the files, with large ones split into parts, and each file's validation outcome.

    The pass that validates the small files also detects the large ones, so a load with no large
    files incurs no extra cost.
    """
    is_large = F.col("is_large")
    files = files.withColumn("is_large", F.octet_length("content") > 2 * part_bytes)
    without_large_content = files.withColumn(
        "content", F.when(~is_large, F.col("content"))
    )
    outcomes = checkpoint(csv_files.validate_files(without_large_content))
    if not outcomes.filter(is_large).isEmpty():
        parts = spool(split_csv_into_parts(files.filter(is_large), part_bytes))
        outcomes = checkpoint(
            outcomes.filter(~is_large).union(csv_files.validate_files(parts))
        )
        files = files.filter(~is_large).unionByName(parts)
    return files.drop("is_large"), outcomes.drop("is_large")


def _parse_trips(parts: DataFrame, versions: DataFrame) -> DataFrame:
    """Parse the ``parts`` that belong to the given file ``versions`` into typed trips."""
    version_keys = versions.select(
        F.col("source_file").alias("file_path"), "delivery_id"
    )
    records = csv_files.read_accepted_records(
        join_lookup(parts, version_keys, DELIVERY_KEY, "left_semi")
    )
    return cast_records(records.withColumnRenamed("file_path", "source_file"))
