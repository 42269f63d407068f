"""Fault injection helpers that simulate a job or task crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import DataFrame

from ridelake.storage import files
from ridelake.streaming.job import StreamJob


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_before_publishing(table: str, times: int = 1) -> Iterator[None]:
    """Fail a table's next ``times`` writes after the data is written but before it is committed."""
    original_write = files.write_new_text
    failed_paths = []

    def write_or_fail(spark, path, *args):
        if f"/{table}/_versions/" in path and len(failed_paths) < times:
            failed_paths.append(path)
            raise Stopped(table)
        original_write(spark, path, *args)

    with mock.patch.object(files, "write_new_text", write_or_fail):
        yield
    assert (
        len(failed_paths) == times
    ), f"{table} was stopped {len(failed_paths)} times, not {times}"


def fail_before_commit(job: StreamJob) -> StreamJob:
    """Return a copy of the job that fails after storing a batch but before Spark commits it."""

    def store_and_fail(batch_df, batch_id):
        job.store_batch(batch_df, batch_id)
        raise Stopped(f"batch {batch_id}")

    return replace(job, store_batch=store_and_fail)


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)
