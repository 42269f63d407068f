"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps reconnect nodes to a smaller neighbour's minimum neighbour, so each pass halves the
length of a chain and the edge count never grows. At convergence, every component is a star.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import join_lookup
from ridelake.storage.scratch import checkpoint, spooling


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's connected ``component``, labelled by the component's smallest node."""
    edges = checkpoint(edges.select("src", "dst"))
    pairs = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    with spooling(edges.sparkSession) as spool:
        links = spool(pairs.filter(F.col("high") != F.col("low")).distinct())
        while not _is_star_forest(links):
            links = spool(_small_star(checkpoint(_large_star(links))))
        links = checkpoint(links)

    nodes = edges.select(F.explode(F.array("src", "dst")).alias("high")).distinct()
    return nodes.join(links, "high", "left").select(
        F.col("high").alias("node"), F.coalesce("low", "high").alias("component")
    )


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(links).withColumnRenamed("high", "low")
    joined = join_lookup(links, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(links, _get_min_neighbours(links), ["high"])
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour is a leaf."""
    endpoints = links.unpivot([], ["high", "low"], "end", "node")
    is_intermediate = (F.count("*") > 1) & F.bool_or(F.col("end") == "high")
    return (
        endpoints.groupBy("node")
        .agg(is_intermediate.alias("is_between"))
        .filter("is_between")
        .isEmpty()
    )
