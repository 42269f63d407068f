"""Helpers for creating Spark sessions and temporarily overriding their configuration."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"

SETTINGS = {
    # Partitioned writes rely on AQE to split large date partitions and coalesce small ones.
    ADAPTIVE_EXECUTION: "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, tasks are short and spend much of their time on memory zeroing and GC.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_listing_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("ridelake")
    builder = builder.config(map={**SETTINGS, **local_settings, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the configuration of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in {**spark.conf.getAll, **(settings or {})}.items():
        if defaults.get(key) != value:
            # Application-level configs cannot be set at runtime, and already apply to all sessions.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` from another session so that it runs with the configuration of ``spark``."""
    return spark.createDataFrame([], df.schema).limit(0).union(df)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery to one task per core instead of one per directory.

    A lock prevents one thread from restoring the setting while another still relies on it.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    with _listing_lock, session_settings(spark, settings):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores.

    Returns their results in order. If a step fails, its error is raised after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
