"""Find the nearest site within a radius, anywhere on the globe, with an equi-join on grid cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import cartesian_metres, great_circle_km
from ridelake.operators.joins import join_lookup


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, radius_m: float, tie_tolerance_m: float
) -> DataFrame:
    """Return the nearest ``site`` and its ``distance_m`` for each distinct point.

    Both inputs have ``lat`` and ``lng`` columns, and ``sites`` also has ``site``. Points with no
    site within ``radius_m`` are dropped. Sites within ``tie_tolerance_m`` of the minimum distance
    are tied, and the smallest ``site`` is selected.

    Grid cells are 3D cubes, so the poles and the date line need no special handling. Each site is
    replicated to the cells its radius overlaps (at most eight), so a point joins only on its own
    cell.
    """
    padded_radius_m = radius_m + 1
    position = cartesian_metres("lat", "lng")
    axes = list(position)

    site_cells = sites.groupBy("lat", "lng").agg(F.min("site").alias("site"))
    for axis, metres in position.items():
        min_cell, max_cell = (
            F.floor((metres + offset) / (2 * padded_radius_m))
            for offset in (-padded_radius_m, padded_radius_m)
        )
        site_cells = site_cells.withColumn(
            axis, F.explode(F.sequence(min_cell, max_cell))
        )
    site_cells = site_cells.withColumnsRenamed({"lat": "site_lat", "lng": "site_lng"})

    cell_indices = {
        axis: F.floor(metres / (2 * padded_radius_m))
        for axis, metres in position.items()
    }
    point_cells = points.select("lat", "lng").distinct().withColumns(cell_indices)
    distance = F.col("distance_m")
    return (
        join_lookup(point_cells, site_cells, axes)
        .withColumn(
            "distance_m", 1000 * great_circle_km("lat", "lng", "site_lat", "site_lng")
        )
        .filter(distance <= radius_m)
        .withColumn("least", F.min(distance).over(Window.partitionBy("lat", "lng")))
        .filter(distance <= F.col("least") + tie_tolerance_m)
        .groupBy("lat", "lng")
        .agg(
            F.min("site").alias("site"), F.min_by(distance, "site").alias("distance_m")
        )
    )
