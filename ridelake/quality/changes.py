"""Change detection between consecutive versions of an archive or file.

Both comparisons use each row twice: once for its own version and once as the baseline for the
next. A single aggregation then compares the two sides, regardless of the number of versions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import date_of, hour_start
from ridelake.operators.joins import join_lookup
from ridelake.operators.ordered import with_previous_row
from ridelake.schema import START_DATE, TRIP_COLUMNS
from ridelake.sources import archives
from ridelake.storage.scratch import checkpoint

_VERSION_KEY = ["source_file", "loaded_at"]


def diff_archive_downloads(downloads: DataFrame) -> DataFrame:
    """Compare the members of each readable download with the archive's previous readable download.

    ``change_kind`` is ``added``, ``removed``, ``changed`` or ``unchanged``. Members are compared by
    the SHA-256 of their uncompressed content, so the content itself is never shuffled.
    """
    entries = checkpoint(archives.list_members(downloads))
    readable = archives.get_download_outcomes(entries).filter(F.col("error").isNull())
    ordered = with_previous_row(
        readable,
        ["archive_name"],
        ["fetched_at", "fetch_id"],
        hour_start(F.col("fetched_at")),
    )
    comparison_key = ["fetch_id", "archive_name", "previous_fetch_id"]
    comparison_sides = ordered.withColumn(
        "previous_fetch_id", F.col("previous.fetch_id")
    ).select(
        *comparison_key,
        F.explode(F.array("fetch_id", "previous_fetch_id")).alias("side"),
    )
    members = entries.filter("is_last_of_path").select(
        F.col("fetch_id").alias("side"), "member_path", "size_bytes", "sha256"
    )
    is_current = F.col("side") == F.col("fetch_id")
    compared = (
        join_lookup(members, comparison_sides.dropna(subset="side"), ["side"])
        .groupBy(*comparison_key, "member_path")
        .agg(
            F.max(F.when(is_current, F.col("size_bytes"))).alias("size_bytes"),
            F.max(F.when(~is_current, F.col("size_bytes"))).alias(
                "previous_size_bytes"
            ),
            (F.min("sha256") == F.max("sha256")).alias("is_same"),
        )
    )
    change_kind = (
        F.when(F.col("previous_size_bytes").isNull(), "added")
        .when(F.col("size_bytes").isNull(), "removed")
        .when(F.col("is_same"), "unchanged")
        .otherwise("changed")
    )
    return compared.select(
        "fetch_id",
        "member_path",
        "archive_name",
        "previous_fetch_id",
        change_kind.alias("change_kind"),
        "size_bytes",
        "previous_size_bytes",
    )


def reload_changes(trips: DataFrame, reloads: DataFrame) -> DataFrame:
    """Count added, withdrawn, changed and unchanged rides for each version of a reloaded file.

    A file's first reload is compared with its rows in ``trips``. A ride is unchanged if it has the
    same distinct rows in both versions; the number of duplicates is ignored.
    """
    row_counts = (
        _align_consecutive_versions(trips, reloads)
        .groupBy(*_VERSION_KEY, *TRIP_COLUMNS)
        .agg(*_sum_row_counts())
    )
    in_current = F.col("n_rows") > 0
    in_previous = F.col("previous_rows") > 0
    rides = row_counts.groupBy(*_VERSION_KEY, "ride_id").agg(
        *_sum_row_counts(), F.every(in_current & in_previous).alias("is_same")
    )
    has_ride_id = F.col("ride_id").isNotNull()
    is_same = F.col("is_same")
    return rides.groupBy(*_VERSION_KEY).agg(
        *_sum_row_counts(),
        F.count_if(has_ride_id & ~in_previous).alias("n_added"),
        F.count_if(has_ride_id & ~in_current).alias("n_withdrawn"),
        F.count_if(has_ride_id & in_current & in_previous & ~is_same).alias(
            "n_changed"
        ),
        F.count_if(has_ride_id & is_same).alias("n_unchanged"),
    )


def late_rides(trips: DataFrame, reloads: DataFrame) -> DataFrame:
    """Count rides that appear only in reloads, by start date and first load date."""
    first_seen = F.min(
        F.struct("loaded_at", F.col("started_at").isNull(), "started_at")
    )
    arrivals = (
        reloads.dropna(subset="ride_id")
        .groupBy("ride_id")
        .agg(first_seen.alias("first"))
    )
    arrivals = checkpoint(
        arrivals.select("ride_id", "first.loaded_at", "first.started_at")
    )
    # Filter trips to the reloaded ids first to avoid shuffling every loaded id.
    loaded_ids = trips.select("ride_id")
    reloaded_ids = arrivals.select("ride_id")
    existing_ids = join_lookup(loaded_ids, reloaded_ids, ["ride_id"], "left_semi")
    return (
        arrivals.join(existing_ids.distinct(), "ride_id", "left_anti")
        .groupBy(
            date_of("started_at").alias(START_DATE),
            date_of("loaded_at").alias("load_date"),
        )
        .agg(F.count("*").alias("late_rides"))
        .withColumn("days_late", F.datediff("load_date", START_DATE))
    )


def _align_consecutive_versions(trips: DataFrame, reloads: DataFrame) -> DataFrame:
    """Emit rows under their own reload version (``n_rows`` = 1) and the next (``previous_rows`` = 1)."""
    versions = reloads.select(*_VERSION_KEY).distinct()
    ordered = with_previous_row(
        versions, ["source_file"], ["loaded_at"], date_of("loaded_at")
    )
    next_versions = ordered.select(
        "source_file",
        F.col("previous.loaded_at").alias("loaded_at"),
        F.col("loaded_at").alias("next_loaded_at"),
    )
    all_loads = trips.unionByName(reloads, allowMissingColumns=True)
    previous = join_lookup(all_loads, next_versions, _VERSION_KEY).withColumns(
        {
            "loaded_at": F.col("next_loaded_at"),
            "n_rows": F.lit(0),
            "previous_rows": F.lit(1),
        }
    )
    current = reloads.withColumns({"n_rows": F.lit(1), "previous_rows": F.lit(0)})
    return current.unionByName(previous.select(*current.columns))


def _sum_row_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_rows", "previous_rows")]
