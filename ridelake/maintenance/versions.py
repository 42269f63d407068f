"""Versioning of reissued files. A version is identified by ``source_file`` and ``loaded_at``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import join_lookup

VERSION_KEY = ["source_file", "loaded_at"]


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return each file's latest ``loaded_at``, or null if it only appeared in the initial load."""
    return df.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))


def filter_by_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that belong to one of ``versions``."""
    return join_lookup(df, versions.select(*VERSION_KEY), VERSION_KEY, "left_semi")
