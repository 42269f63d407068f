"""Station positions and canonical names, derived from trip records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import is_valid_position
from ridelake.functions.measures import most_frequent
from ridelake.operators.joins import join_lookup
from ridelake.operators.nearest import find_nearest_sites
from ridelake.operators.quantiles import exact_median
from ridelake.stations.sightings import summarize_events_by_name, extract_station_events
from ridelake.storage.scratch import checkpoint
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

# About ten centimetres, so that a station's GPS noise spreads over hundreds of bins.
_BIN_DEGREES = 1e-6
# Maps the dock position columns (medians over departures only) to their names in a sites table.
DOCK_POSITION_COLUMNS = {"dock_lat": "lat", "dock_lng": "lng"}


def station_directory(
    trips: DataFrame, name_stats: DataFrame | None = None, with_docks: bool = False
) -> DataFrame:
    """Return each station's most frequent name, median position, active period and traffic.

    Passing the output of :func:`summarize_events_by_name` as ``name_stats`` saves one scan; it may
    have several rows per station and name. ``with_docks`` adds the ``DOCK_POSITION_COLUMNS``.
    """
    aggregates = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(
            F.sum(column).alias(column)
            for column in ("sightings", "departures", "arrivals")
        ),
    ]
    if name_stats is None:
        name_stats = summarize_events_by_name(trips)
    else:
        name_stats = name_stats.groupBy("station_id", "station_name").agg(*aggregates)
    stations = name_stats.groupBy("station_id").agg(
        most_frequent("station_name", "sightings").alias("station_name"),
        F.count("station_name").alias("n_names"),
        *aggregates,
    )
    stations = checkpoint(stations)
    event_counts = stations.select("station_id", F.col("sightings").alias("count"))
    positions = compute_median_positions(
        extract_station_events(trips, "lat", "lng"), event_counts, with_docks
    )
    return stations.join(positions, "station_id", "left").select(
        "station_id",
        "station_name",
        "n_names",
        "lat",
        "lng",
        "first_seen",
        "last_seen",
        "departures",
        "arrivals",
        *(DOCK_POSITION_COLUMNS if with_docks else []),
    )


def publish_directory(trips: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Publish the output of :func:`station_directory` as the ``stations`` table."""
    return warehouse.publish_table("stations", station_directory(trips))


def compute_median_positions(
    events: DataFrame, event_counts: DataFrame | None = None, with_docks: bool = False
) -> DataFrame:
    """Compute each station's median ``lat`` and ``lng``, which are robust to GPS outliers.

    Providing ``event_counts``, the ``count`` of events per ``station_id``, saves passes.
    ``with_docks`` computes the ``DOCK_POSITION_COLUMNS`` in the same passes.
    """
    valid_events = events.filter(is_valid_position("lat", "lng"))
    columns = ["lat", "lng"]
    if with_docks:
        for name, axis in DOCK_POSITION_COLUMNS.items():
            valid_events = valid_events.withColumn(
                name, F.when(F.col("is_departure"), F.col(axis))
            )
            columns.append(name)
    unpivoted = valid_events.unpivot("station_id", columns, "axis", "degrees")
    medians = exact_median(
        unpivoted, ["station_id", "axis"], "degrees", _BIN_DEGREES, event_counts
    )
    pivot_exprs = [
        F.max(F.when(F.col("axis") == c, F.col("median"))).alias(c) for c in columns
    ]
    return medians.groupBy("station_id").agg(*pivot_exprs)


def find_nearest_start_stations(
    trips: DataFrame,
    radius_m: float = 250,
    tie_tolerance_m: float = 0.001,
    docks: DataFrame | None = None,
) -> DataFrame:
    """Find the nearest station within ``radius_m`` for each undocked start position.

    Each station's ``DOCK_POSITION_COLUMNS`` come from ``docks`` if given, otherwise from the trips.
    """
    starts = trips.filter(
        is_valid_position("start_lat", "start_lng")
    ).withColumnsRenamed(
        {"start_station_id": "station_id", "start_lat": "lat", "start_lng": "lng"}
    )
    if docks is None:
        stations = compute_median_positions(starts.dropna(subset="station_id"))
    else:
        dock_positions = docks.select("station_id", *DOCK_POSITION_COLUMNS).dropna()
        stations = dock_positions.withColumnsRenamed(DOCK_POSITION_COLUMNS)
    sites = stations.withColumnRenamed("station_id", "site")
    nearest = find_nearest_sites(
        starts.filter(F.col("station_id").isNull()), sites, radius_m, tie_tolerance_m
    )
    return nearest.toDF("start_lat", "start_lng", "nearest_station_id", "distance_m")


def assign_undocked_rides(
    trips: DataFrame, radius_m: float = 250, tie_tolerance_m: float = 0.001
) -> DataFrame:
    """Assign the nearest station to each ride with a valid start position but no start station.

    Station and distance are null if there is no station within ``radius_m``.
    """
    join_keys = ["start_lat", "start_lng"]
    undocked = trips.filter(
        is_valid_position(*join_keys) & F.col("start_station_id").isNull()
    )
    rides = undocked.select("ride_id", "started_at", *join_keys)
    return join_lookup(
        rides,
        find_nearest_start_stations(trips, radius_m, tie_tolerance_m),
        join_keys,
        "left",
    )
