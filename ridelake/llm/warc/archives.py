"""Writing pages to WARC files and reading their captures, with one task per file.

A set of archives is represented as a DataFrame with each file's URI in the ``path`` column.
"""

from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import task_files
from ridelake.llm.common.documents import repartition_small_input
from ridelake.llm.common.ragged import python_values
from ridelake.llm.common.tasks import (
    BATCH_BYTES,
    Columns,
    map_partitions,
    split_batches,
)
from ridelake.llm.warc import records
from ridelake.llm.warc.records import RESPONSE, REVISIT, Record
from ridelake.storage import files

# File size recommended by the WARC standard. Files roll over after the record that reaches it.
ARCHIVE_BYTES = 1_000_000_000
GZIP_LEVEL = 1

_HEADERS_SCHEMA = """path string, offset long, length long, record_type string, record_id string,
    page_id long, url string, date string, refers_to_record string, payload_digest string,
    payload_bytes long"""
_BYTES_PER_HEADER = 512


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write one response record per row to a new or empty ``folder`` and return the archives.

    The payload is ``html`` encoded as UTF-8, or empty if null. A missing ``url`` defaults to
    ``about:blank`` and a null ``page_id`` is omitted from the header. Duplicate rows are kept and
    other columns are ignored. Records are timestamped with ``captured_at``, which defaults to now.
    """
    uri = task_files.resolve_empty_folder(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    df = repartition_small_input(pages.select("page_id", "url", payload))
    write = partial(_write_pages, uri=uri, date=warc_date(captured_at))
    return commit_archives(map_partitions(df, write, "file string"), folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives that this package has committed to ``folder``."""
    index = spark.read.parquet(f"{folder}/{task_files.INDEX_DIR}")
    return index.select(
        F.concat(F.lit(f"{files.to_arrow_uri(spark, folder)}/"), "file").alias("path")
    )


def read_captures(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the header and file location of each response and revisit record.

    For responses, ``payload_digest`` is computed from the payload. For revisits, it is read from
    the header, and ``payload_bytes`` and the optional ``payload`` are null. A corrupt file fails
    the job.
    """
    paths = archives.select("path").dropna().distinct()
    schema = _HEADERS_SCHEMA + (", payload binary" if with_payload else "")
    read = partial(_read_files, with_payload=with_payload)
    return map_partitions(paths.repartition(max(1, paths.count())), read, schema)


def commit_archives(file_names: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks, index each ``file`` from a successful task, and return the archives."""
    file_names.write.parquet(f"{folder}/{task_files.INDEX_DIR}")
    return list_archives(file_names.sparkSession, folder)


class ArchiveWriter:
    """Task-side WARC writer. Each file starts with a warcinfo record that all others reference."""

    def __init__(self, uri: str, date: str) -> None:
        self.name = task_files.unique_file_name("pages", ".warc.gz")
        self._file = task_files.create(f"{uri}/{self.name}")
        warcinfo = records.info_record(self.name, date)
        self._reference = {"WARC-Warcinfo-ID": warcinfo.get("WARC-Record-ID")}
        self.n_bytes = self._file.write(warcinfo.compressed(GZIP_LEVEL))

    def write(self, record: Record) -> None:
        self.n_bytes += self._file.write(
            record.changed(self._reference).compressed(GZIP_LEVEL)
        )

    def close(self) -> None:
        self._file.close()


def warc_date(timestamp: datetime | None = None) -> str:
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _write_pages(
    batches: Iterator[pa.RecordBatch], uri: str, date: str
) -> Iterator[Columns]:
    pages = chain.from_iterable(
        zip(
            batch["page_id"].to_pylist(),
            *map(python_values, (batch["url"], batch["payload"])),
        )
        for batch in split_batches(batches, BATCH_BYTES, "payload")
    )
    for first_page in pages:
        with closing(ArchiveWriter(uri, date)) as writer:
            for page in chain([first_page], pages):
                writer.write(records.response_record(*page, date))
                if writer.n_bytes >= ARCHIVE_BYTES:
                    break
        yield {"file": [writer.name]}


def _read_files(
    batches: Iterator[pa.RecordBatch], with_payload: bool
) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for capture in _iter_captures(path):
            if not with_payload:
                del capture["payload"]
            buffer.append(capture)
            buffered_bytes += _BYTES_PER_HEADER + len(capture.get("payload") or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield _rows_to_columns(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _rows_to_columns(buffer)


def _iter_captures(path: str) -> Iterator[dict]:
    with task_files.open_stream(path) as file:
        try:
            for offset, length, record in records.read_records(file):
                if record.get("WARC-Type") in (RESPONSE, REVISIT):
                    yield {
                        "path": path,
                        "offset": offset,
                        "length": length,
                    } | _parse_capture(record)
        except records.CorruptArchiveError as error:
            raise records.CorruptArchiveError(f"{path}: {error}") from error


def _parse_capture(record: Record) -> dict:
    fields = {name.lower(): value for name, value in record.fields}
    page_id = fields.get(records.PAGE_ID.lower())
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == RESPONSE:
        _, payload = record.split_block()
        payload_digest = records.digest(payload)
        payload_bytes = len(payload)
    else:
        payload = payload_bytes = None
        payload_digest = (
            declared_digest.upper() if algorithm.lower() == "sha1" else None
        )
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "page_id": None if page_id is None else int(page_id),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": payload_digest,
        "payload_bytes": payload_bytes,
        "payload": payload,
    }


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
