"""Test that deduplicated WARC archives store each payload once and preserve every page."""

import gzip
import io
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest

from ridelake.llm import queries
from ridelake.llm.warc import records
from ridelake.llm.warc.archives import read_captures, write_archives
from ridelake.llm.warc.revisits import deduplicate_archives, resolve_revisits
from tests.llm import plain
from tests.llm.corpus import assert_matches_expected, make_dataframe
from tests.support.compare import read_input_rows
from tests.support.faults import inject_task_failures


def make_pages_df(spark, payloads: dict[int, str]):
    rows = [
        dict(page_id=n, url=f"http://example.org/{n}", html=h)
        for n, h in payloads.items()
    ]
    return make_dataframe(spark, rows, "pages").select("page_id", "url", "html")


def parse_warc_records(archive_dir: Path) -> list[tuple[dict, bytes]]:
    parsed_records = []
    for path in archive_dir.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert raw_header.startswith(b"WARC/1.1\r\n")
            headers = dict(
                BytesHeaderParser().parsebytes(raw_header.partition(b"\r\n")[2])
            )
            length = int(headers["Content-Length"])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            assert (
                headers["WARC-Block-Digest"]
                == f"sha1:{records.digest(remaining[:length])}"
            )
            parsed_records.append((headers, remaining[:length]))
            remaining = remaining[length + 4 :]
    return parsed_records


def test_warc_revisits(spark, any_corpus):
    expected = plain.warc_revisits(read_input_rows(any_corpus, "pages"))
    assert_matches_expected(queries.warc_revisits(spark, any_corpus), expected)


def test_revisit_records_reference_single_stored_payload(spark, tmp_path, either_join):
    crawl_df = write_archives(
        make_pages_df(spark, dict.fromkeys(range(3, 40), "same")), str(tmp_path / "a b")
    )
    deduplicate_archives(crawl_df, str(tmp_path / "new"))
    parsed_records = parse_warc_records(tmp_path / "new")
    assert len({headers["WARC-Record-ID"] for headers, _ in parsed_records}) == len(
        parsed_records
    )

    [original] = (
        headers for headers, block in parsed_records if block.endswith(b"same")
    )
    revisits = [
        headers for headers, _ in parsed_records if headers["WARC-Type"] == "revisit"
    ]
    assert len(revisits) == 36
    for headers in revisits:
        assert headers["WARC-Refers-To"] == original["WARC-Record-ID"]
        assert headers["WARC-Refers-To-Target-URI"] == "http://example.org/3"
        assert headers["WARC-Profile"].endswith("identical-payload-digest")


def test_existing_revisits_are_remapped_to_new_original(spark, tmp_path):
    def get_output_dir(name: str) -> str:
        return str(tmp_path / name)

    first_crawl_df = write_archives(
        inject_task_failures(make_pages_df(spark, {5: "x", 6: "x", 7: "y"})),
        get_output_dir("first"),
    )
    deduped_df = deduplicate_archives(first_crawl_df, get_output_dir("once"))
    combined_df = deduped_df.union(
        write_archives(make_pages_df(spark, {1: "x", 8: "y"}), get_output_dir("second"))
    )
    merged_df = deduplicate_archives(combined_df, get_output_dir("twice"))

    resolved_df = resolve_revisits(merged_df)
    originals = dict(resolved_df.select("page_id", "original.page_id").collect())
    assert originals == {1: None, 5: 1, 6: 1, 7: None, 8: 7}
    assert resolved_df.filter("refers_to_record = original.record_id").count() == 3
    payloads_df = (
        read_captures(merged_df, with_payload=True)
        .select("page_id", "payload")
        .dropna()
    )
    assert sorted(payloads_df.collect()) == [(1, b"x"), (7, b"y")]


def test_orphaned_revisit_remains_unresolved(spark, tmp_path):
    response = records.response_record(
        1, "http://example.org/", b"gone", "2025-01-01T00:00:00Z"
    )
    missing_original = {"record_id": "<urn:uuid:0>", "url": None, "date": None}
    path = tmp_path / "orphan.warc.gz"
    path.write_bytes(
        records.as_revisit(
            response, records.digest(b"gone"), missing_original
        ).compressed(1)
    )
    files_df = spark.createDataFrame([(path.as_uri(),)], "path string")
    [row] = resolve_revisits(
        deduplicate_archives(files_df, str(tmp_path / "new"))
    ).collect()
    assert (row.refers_to_record, row.payload_bytes, row.original) == (
        "<urn:uuid:0>",
        None,
        None,
    )


def test_rejects_corrupt_archives():
    member = records.response_record(
        1, None, b"payload", "2025-01-01T00:00:00Z"
    ).compressed(1)
    # Simulated corruption: truncation, a bad checksum, and content that is not a WARC record.
    for content in (member[:-3], member[:-8] + bytes(8), gzip.compress(b"plain text")):
        with pytest.raises(records.CorruptArchiveError):
            list(records.read_records(io.BytesIO(member + content)))
