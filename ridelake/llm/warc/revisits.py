"""Deduplicating WARC payloads and resolving revisit records to their original responses.

Only headers are shuffled. Payloads are streamed from input file to output file within one task.
"""

from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import task_files
from ridelake.llm.common.tasks import Columns, map_partitions
from ridelake.llm.common.workspace import workspace
from ridelake.llm.warc import records
from ridelake.llm.warc.archives import (
    ArchiveWriter,
    commit_archives,
    read_captures,
    warc_date,
)
from ridelake.llm.warc.records import INFO, RESPONSE, REVISIT
from ridelake.operators.joins import salted_join
from ridelake.storage.scratch import checkpoint


def deduplicate_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Deduplicate archives by payload into a new or empty ``folder`` and return the new archives.

    For each payload, the response with the lowest page id (nulls last) is kept, with ties broken by
    date, URL and record id. Duplicate responses and existing revisits of that payload become
    revisit records that reference it. A revisit whose payload is not in any of the archives keeps
    its reference. Each output file gets a new warcinfo record in place of the old one, and every
    header is rewritten to reference it. Response digests are recomputed from the content.
    """
    spark = archives.sparkSession
    uri = task_files.resolve_empty_folder(spark, folder)
    with workspace(spark) as work:
        captures = work.store(read_captures(archives))
        location = F.struct("path", "offset")
        duplicates = (
            salted_join(
                captures, _first_response_per_digest(captures), ["payload_digest"]
            )
            .filter(location != F.struct("original.path", "original.offset"))
            .select("path", "offset", "payload_digest", "original")
        )
        # Add a null-offset sentinel row per file so that files without duplicates are copied too.
        paths = archives.select("path").dropna().distinct()
        edits = duplicates.unionByName(paths, allowMissingColumns=True)
        n_files = max(1, paths.count())
        edits_by_file = edits.repartition(n_files, "path").sortWithinPartitions(
            "path", "offset"
        )
        rewrite = partial(_rewrite_files, uri=uri, date=warc_date())
        return commit_archives(
            map_partitions(edits_by_file, rewrite, "file string"), folder
        )


def resolve_revisits(archives: DataFrame) -> DataFrame:
    """Return the rows of :func:`.read_captures`, with each revisit joined to its original response.

    Each revisit gets ``payload_bytes`` and an ``original`` struct with the response's ``page_id``,
    ``url``, ``date`` and location (``path``, ``offset`` and ``length``). Both columns are null if
    no archive contains the payload. For responses, ``original`` is null.
    """
    captures = checkpoint(read_captures(archives))
    revisits = captures.filter(F.col("record_type") == REVISIT)
    # Force a sort-merge join: Spark estimates size from the file list and would wrongly broadcast.
    originals = _first_response_per_digest(captures).hint("merge")
    resolved = salted_join(revisits, originals, ["payload_digest"], "left")
    return captures.filter(F.col("record_type") == RESPONSE).unionByName(
        resolved.withColumn("payload_bytes", F.col("original.payload_bytes")),
        allowMissingColumns=True,
    )


def _first_response_per_digest(captures: DataFrame) -> DataFrame:
    """Return the first response per digest. Each task shuffles only one candidate per digest."""
    columns = (
        "page_id",
        "date",
        "url",
        "record_id",
        "path",
        "offset",
        "length",
        "payload_bytes",
    )
    first_response = F.min(F.struct(F.isnull("page_id").alias("lacks_id"), *columns))
    return (
        captures.filter(F.col("record_type") == RESPONSE)
        .groupBy("payload_digest")
        .agg(first_response.dropFields("lacks_id").alias("original"))
    )


def _rewrite_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str
) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, edits in groupby(rows, itemgetter("path")):
        duplicates = (edit for edit in edits if edit["offset"] is not None)
        duplicate = next(duplicates, None)
        with task_files.open_stream(path) as source, closing(
            ArchiveWriter(uri, date)
        ) as writer:
            for offset, _, record in records.read_records(source):
                if duplicate and duplicate["offset"] == offset:
                    digest, original = (
                        duplicate["payload_digest"],
                        duplicate["original"],
                    )
                    writer.write(records.as_revisit(record, digest, original))
                    duplicate = next(duplicates, None)
                elif (warc_type := record.get("WARC-Type")) != INFO:
                    writer.write(
                        records.with_digests(record)
                        if warc_type == RESPONSE
                        else record
                    )
        yield {"file": [writer.name]}
