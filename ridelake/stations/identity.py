"""Entity resolution for stations across malformed ids, renames and renumbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import most_frequent
from ridelake.functions.times import date_of
from ridelake.operators.graph.components import connected_components
from ridelake.operators.joins import Lookup, join_lookup
from ridelake.schema import ROUTE_KEY
from ridelake.stations.sightings import extract_station_events
from ridelake.storage.scratch import checkpoint
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse


def station_id_repairs(
    trips: DataFrame, name_stats: DataFrame | None = None
) -> DataFrame:
    """Map each station id to the most frequent form of its number, e.g. ``4410.1`` to ``4410.10``.

    The trips are not read if the output of ``summarize_events_by_name`` is given as ``name_stats``.
    """
    if name_stats is None:
        ids = (
            extract_station_events(trips)
            .groupBy("station_id")
            .agg(F.count("*").alias("uses"))
        )
    else:
        ids = name_stats.groupBy("station_id").agg(F.sum("sightings").alias("uses"))
    ids = checkpoint(
        ids.withColumn("family", _normalize_station_id(F.col("station_id")))
    )
    canonical_ids = ids.groupBy("family").agg(
        most_frequent("station_id", "uses").alias("repaired_id"),
        F.sum("uses").alias("family_uses"),
    )
    id_mapping = join_lookup(ids, canonical_ids, ["family"])
    return id_mapping.select("station_id", "repaired_id", "uses", "family_uses")


def repair_station_ids(trips: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Publish all trips, with both station ids repaired, as the ``repaired_trips`` table.

    Returns the ``station_id_repairs`` table, which records the mapping that was applied.
    """
    mapping_table = warehouse.table("station_id_repairs")
    mapping_table.replace(station_id_repairs(trips))
    warehouse.publish_table(
        "repaired_trips", with_repaired_ids(trips, mapping_table.read())
    )
    return mapping_table


def with_repaired_ids(
    trips: DataFrame, id_mapping: DataFrame, columns: Sequence[str] = ROUTE_KEY
) -> DataFrame:
    """Replace the ids in ``columns`` using the mapping from :func:`station_id_repairs`."""
    changed_ids = id_mapping.filter(F.col("station_id") != F.col("repaired_id"))
    id_lookup = Lookup(changed_ids.select("station_id", "repaired_id"), ["station_id"])
    for column in columns:
        joined = id_lookup.join(trips.withColumn("station_id", F.col(column)), "left")
        trips = joined.withColumn(column, F.coalesce("repaired_id", column)).select(
            *trips.columns
        )
    return trips


def station_name_history(trips: DataFrame) -> DataFrame:
    """Build each start station's name history (SCD Type 2), with an exclusive ``valid_to``.

    Each day takes its most frequent name. The windows run over daily aggregates, not trips.
    """
    daily_names = (
        trips.dropna(subset=["start_station_id", "start_station_name", "started_at"])
        .groupBy(
            F.col("start_station_id").alias("station_id"),
            date_of("started_at").alias("day"),
            "start_station_name",
        )
        .count()
        .groupBy("station_id", "day")
        .agg(most_frequent("start_station_name", "count").alias("station_name"))
    )
    station_window = Window.partitionBy("station_id")
    day_window = station_window.orderBy("day")
    name_changed = (
        ~F.lag("station_name").over(day_window).eqNullSafe(F.col("station_name"))
    )
    return (
        daily_names.withColumn("is_new", name_changed)
        .withColumn("version_no", F.count_if("is_new").over(day_window).cast("int"))
        .groupBy("station_id", "version_no", "station_name")
        .agg(F.min("day").alias("valid_from"), F.count("*").alias("active_days"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(station_window.orderBy("version_no"))
        )
        .select(
            "station_id",
            "version_no",
            "station_name",
            "valid_from",
            "valid_to",
            "active_days",
        )
    )


def station_identity_groups(trips: DataFrame) -> DataFrame:
    """Group station ids transitively linked by shared names, using the smallest as the group id.

    Each id is linked only to the smallest id with the same name, so a name shared by many ids
    produces one edge per id rather than one per pair.
    """
    id_name_pairs = checkpoint(
        extract_station_events(trips, "station_name").drop("is_departure").distinct()
    )
    min_id_per_name = id_name_pairs.dropna(subset="station_name").groupBy(
        "station_name"
    )
    min_id_per_name = min_id_per_name.agg(F.min("station_id").alias("node"))
    edges = join_lookup(
        id_name_pairs, min_id_per_name, ["station_name"], "left"
    ).select(
        F.col("station_id").alias("src"), F.coalesce("node", "station_id").alias("dst")
    )
    # Each name belongs to exactly one group, so count it once, at its smallest station id.
    name_counts = min_id_per_name.groupBy("node").agg(F.count("*").alias("names"))
    members = checkpoint(connected_components(edges).join(name_counts, "node", "left"))
    group_stats = members.groupBy("component").agg(
        F.count("*").alias("group_ids"),
        F.sum(F.zeroifnull("names")).alias("group_names"),
    )
    return join_lookup(members, group_stats, ["component"]).select(
        F.col("node").alias("station_id"),
        F.col("component").alias("group_id"),
        "group_ids",
        "group_names",
    )


def _normalize_station_id(station_id: Column) -> Column:
    """Normalize numerically equal ids to one form, using string operations to keep precision."""
    integer_part = F.regexp_extract(station_id, r"\A0*(\d+)", 1)
    fractional_part = F.rtrim(F.regexp_extract(station_id, r"\.(\d+)", 1), F.lit("0"))
    normalized_id = F.concat(integer_part, F.lit("."), fractional_part, F.lit("0"))
    return F.when(station_id.rlike(r"\A\d++(?:\.\d++)?\z"), normalized_id).otherwise(
        station_id
    )
