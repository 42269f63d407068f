"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import assert_same_rows, collect_rows

# Column names that collide with the operators' internal columns or that need quoting.
CLASHING_COLUMNS = dict.fromkeys(
    "text_key spans document findings kept n_words group ids nth _salt a.b".split(),
    "extra",
)
_TEXT, _NUMBER = pa.string(), pa.int64()
_EXTRA_COLUMN_TYPES = dict.fromkeys(CLASHING_COLUMNS, _TEXT)
SCHEMAS = {
    "documents": dict(
        doc_id=_NUMBER, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_NUMBER
    ),
    "benchmark": dict(item_id=_NUMBER, text=_TEXT),
    "pages": dict(page_id=_NUMBER, url=_TEXT, html=_TEXT),
}
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe ön ça".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed: int, count: int = 90) -> str:
    return " ".join(words(seed, count))


def make_documents(*texts: str | None, **columns) -> list[dict]:
    return [
        dict(doc_id=doc_id, text=text, lang="xx", source="s", n_chars=len(text or ""))
        | columns
        for doc_id, text in enumerate(texts)
    ]


def _make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(SCHEMAS[name] | _EXTRA_COLUMN_TYPES)
    return pa.Table.from_pylist([row | CLASHING_COLUMNS for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows: list[dict], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(name, rows)).repartition(3)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all three tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_matches_expected(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that the leading columns of ``actual`` match ``expected``, ignoring any others."""
    columns = list(expected[0]) if expected else actual.columns
    assert actual.columns[: len(columns)] == columns
    assert_same_rows(
        [{name: row[name] for name in columns} for row in collect_rows(actual)],
        expected,
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    passage, question = prose(1, 70), prose(2, 14)
    rows = make_documents(
        *(None, None, "", " \t\n\x0b\x0c\r", "one", "One", "one two three four"),
        "\x00\x1c\x85\xa0",
        *(
            prose(3),
            prose(3),
            prose(3).replace("b", "B").replace(" ", "\n \t"),
            prose(3) + " more",
        ),
        f"{prose(4)} {passage} {prose(5)}",
        f"{passage}\n{prose(6)}\n{passage}\n",
        f"é😀 {question.upper().replace(' ', ', ')} - {question}. yes or NO?",
        "a" * 30_000,
        "ab cd " * 4_000,
        prose(7, 30_000),
        "▁marks ▁▁ <s> </s> <unk> <|endoftext|> é ́x İstanbul ΣΑΣ it's 日本語。�  ",
        "a@b.c_d@e.f x@y me@host.example. 1.2.3.4.5.6.7.8 256.1.1.1 001.02.0000003.255 1.2.3",
        "😀 4111 1111 1111 1111, 4111-1111-1111-1112 +1 (555) 010-9999) +4222222222222 +12 "
        * 2,
        "7" * 20_000 + " " + "1 " * 10_000 + "x@" + "y." * 10_000,
        *(prose(seed) for seed in range(100, 160)),
    )
    rows += [rows[-1], rows[-2] | {"text": prose(8)}, rows[-3] | {"doc_id": None}]
    rows += make_documents(prose(9), doc_id=-5, lang=None, source=None, n_chars=None)

    items = [
        question,
        question,
        "Yes, or no",
        "one",
        "",
        None,
        "?!",
        f"{passage[:200]} tail",
    ]
    benchmark = [
        {"item_id": 9 + index, "text": text} for index, text in enumerate(items)
    ]
    benchmark += [benchmark[0], {"item_id": None, "text": prose(100, 12)}]

    fake_header = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
    payloads = [
        None,
        "",
        "<p>é</p>",
        "<p>é</p>",
        fake_header,
        fake_header,
        "HTTP/1.1 200",
        prose(7, 200_000),
    ] * 2
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: revisit",
        "http://example.org/é",
    ] * 4
    pages = [
        {"page_id": 7 - index, "url": url, "html": html}
        for index, (url, html) in enumerate(zip(urls, payloads))
    ]
    pages += [
        pages[-1],
        pages[2] | {"page_id": None},
        {"page_id": None, "html": "alone"},
    ]
    return {"documents": rows, "benchmark": benchmark, "pages": pages}
