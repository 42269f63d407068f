"""Registry of queries by name, built from the public functions of each ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridelake.learning import queries as learning
from ridelake.maintenance import queries as maintenance
from ridelake.plans import queries as plans
from ridelake.quality import queries as quality
from ridelake.reports import queries as reports
from ridelake.stations import queries as stations
from ridelake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, reports, quality, maintenance, stations, learning, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
