"""Row-level quality rules for typed trips."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import has_valid_positions
from ridelake.operators.joins import join_lookup
from ridelake.quality.repeats import find_duplicate_ride_ids
from ridelake.schema import CASUAL, CLASSIC_BIKE, ELECTRIC_BIKE, MEMBER
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import View, Warehouse

MAX_RIDE_DURATION = timedelta(hours=24)
CLEAN, QUARANTINED = "clean", "quarantined"


def get_failure_conditions() -> dict[str, Column]:
    """Return a mapping from rule name to failure condition."""
    duration = F.col("ended_at") - F.col("started_at")
    return {
        "missing_ride_id": F.col("ride_id").isNull(),
        "repeated_ride_id": F.col("is_repeated"),
        "missing_time": F.col("started_at").isNull() | F.col("ended_at").isNull(),
        "bad_duration": (duration <= timedelta(0)) | (duration > MAX_RIDE_DURATION),
        "missing_station": F.col("start_station_id").isNull()
        | F.col("end_station_id").isNull(),
        "bad_position": ~has_valid_positions(),
        "unknown_bike_type": _is_null_or_not_in(
            "rideable_type", ELECTRIC_BIKE, CLASSIC_BIKE
        ),
        "unknown_rider_type": _is_null_or_not_in("member_casual", MEMBER, CASUAL),
    }


def validate_trips(trips: DataFrame) -> DataFrame:
    """Add a ``failed_rules`` column listing the rules that each trip fails."""
    duplicate_ids = find_duplicate_ride_ids(trips).withColumn(
        "is_repeated", F.lit(True)
    )
    failures = [
        F.when(condition, name).otherwise("")
        for name, condition in get_failure_conditions().items()
    ]
    failed_rules = F.array_remove(F.array(*failures), "").alias("failed_rules")
    return join_lookup(trips, duplicate_ids, ["ride_id"], "left").select(
        *trips.columns, failed_rules
    )


def quarantine_invalid_trips(trips: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Validate trips and split them into the ``clean_trips`` and ``quarantined_trips`` views.

    Each view reads one partition of the returned table. Both partitions are written in one pass
    and replaced atomically, so a trip is always in exactly one of them.
    """
    table = warehouse.table("checked_trips", partition_by="verdict", rebalance=False)
    status = F.when(F.size("failed_rules") == 0, CLEAN).otherwise(QUARANTINED)
    table.replace(validate_trips(trips).withColumn("verdict", status))
    view_queries = {
        f"{partition}_trips": table.as_sql(partitions={partition})
        for partition in (CLEAN, QUARANTINED)
    }
    warehouse.publish_views(
        {name: View.on(table, query) for name, query in view_queries.items()}
    )
    return table


def count_failures_per_file(validated_trips: DataFrame) -> DataFrame:
    """Count failing trips per file and rule. The ``any`` row counts trips that fail at least one."""
    conditions = {
        name: F.array_contains("failed_rules", name)
        for name in get_failure_conditions()
    }
    conditions["any"] = F.size("failed_rules") > 0
    counts_by_file = validated_trips.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    counts_by_rule = counts_by_file.unpivot(
        ["source_file", "n_rows"], list(conditions), "rule_name", "n_failed"
    )
    return counts_by_rule.select("source_file", "rule_name", "n_rows", "n_failed")


def _is_null_or_not_in(column: str, *allowed: str) -> Column:
    return F.col(column).isNull() | ~F.col(column).isin(*allowed)
