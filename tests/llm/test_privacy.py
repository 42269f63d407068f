"""Test PII and quasi-identifier masking. All names, addresses and numbers are synthetic."""

import math
import re
from collections import defaultdict

import pytest

from ridelake.llm import queries
from ridelake.llm.privacy.disclosure import DisclosurePolicy
from ridelake.llm.privacy.sanitise import sanitise_documents
from tests.llm import plain
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_matches_expected,
    make_documents,
    make_dataframe,
    prose,
    write_tables,
)
from tests.support.compare import assert_same_rows, read_input_rows


def reference_spans(rows: list[dict]) -> list[dict]:
    """Compute all spans to mask from an inverted index of entities, terms and generalised terms."""
    texts = [row["text"] or "" for row in rows]

    def generalise(term: str) -> str | None:
        return f"{term[:3]}*" if len(term) > 3 else None

    entities_by_doc = [{} for _ in texts]
    postings = defaultdict(set)
    for doc_index, text in enumerate(texts):
        for kind, start, end in (
            span.split(":") for span in plain.find_identifier_spans(text)
        ):
            value = text[int(start) : int(end)].lower()
            entity = "entity", (
                re.sub(r"\D", "", value) if kind in ("card", "phone") else value
            )
            entities_by_doc[doc_index][int(start), int(end)] = entity
        terms = {term.lower() for term in re.findall(r"[^\W_]+", text)}
        for key in {
            *entities_by_doc[doc_index].values(),
            *terms,
            *map(generalise, terms),
        }:
            postings[key].add(doc_index)

    def discloses(term: str, entity: tuple) -> bool:
        shared_docs = postings[term] & postings[entity]
        information_content = math.log2(len(texts) / len(postings[entity]))
        pmi = math.log2(len(shared_docs) / len(postings[term])) + information_content
        return pmi > 0.9 * information_content and (
            shared_docs == postings[term] or len(shared_docs) * pmi >= 10
        )

    def find_spans(text: str, entities: dict) -> str:
        spans = {"generalised": [], "removed": []}
        for match in re.finditer(r"[^\W_]+", text) if entities else ():
            term = match[0].lower()
            in_entity = any(
                start <= match.start() and match.end() <= end for start, end in entities
            )
            if not in_entity and any(
                discloses(term, entity) for entity in entities.values()
            ):
                is_safe = generalise(term) and not any(
                    discloses(generalise(term), e) for e in entities.values()
                )
                spans["generalised" if is_safe else "removed"].append(match.span())
        term_spans = [
            f"{kind}:{start}:{end}" for kind in spans for start, end in spans[kind]
        ]
        return ",".join(plain.find_identifier_spans(text) + term_spans)

    return [
        {"doc_id": row["doc_id"], "spans": find_spans(text, entities)}
        for row, text, entities in zip(rows, texts, entities_by_doc)
    ]


def reference_masked_text(text: str, spans: str) -> str:
    """Mask ``text`` using spans from :func:`reference_spans`. The spans must not overlap."""
    fields = (span.split(":") for span in spans.split(","))
    for start, end, kind in sorted(
        ((int(a), int(b), kind) for kind, a, b in fields), reverse=True
    ):
        stem = f"{text[start:end].lower()[:3]}*"
        text = (
            text[:start]
            + (stem if kind == "generalised" else f"[{kind.upper()}]")
            + text[end:]
        )
    return text


def test_personal_data_matches_reference(spark, any_corpus):
    rows = read_input_rows(any_corpus, "documents")
    result = queries.personal_data(spark, any_corpus)
    assert_matches_expected(result, plain.identifier_counts(rows))
    assert_same_rows(result.select("doc_id", "spans"), reference_spans(rows))


def test_disclosure_with_recurring_entities(spark, tmp_path):
    entities = [
        "ann@example.org",
        "10.0.0.7",
        "+1 555 010 9999",
        "+1 (555) 010-9999",
        "",
        "",
    ]
    texts = [
        f"{prose(n, 30)} {entities[n % 6]} {prose(n % 6 + 500, 8)} {prose(n % 7 + 600, 4)}"
        for n in range(60)
    ]
    rows = make_documents(*texts, texts[0], texts[0], *map(prose, range(700, 900)))
    expected = reference_spans(rows)
    assert all(
        any(kind in row["spans"] for row in expected)
        for kind in ("generalised", "phone")
    )
    result = queries.personal_data(spark, write_tables(tmp_path, documents=rows))
    assert_same_rows(result.select("doc_id", "spans"), expected)


@pytest.mark.parametrize("n_others", [20, 2_000])
def test_single_occurrence_entity_is_protected(spark, n_others):
    other_texts = ["the harbour of"] * n_others
    rows = make_documents("the Harpist Zyxwort of ann@example.org", *other_texts)
    expected = make_documents("the har* [REMOVED] of [EMAIL]", *other_texts)
    sanitised = sanitise_documents(make_dataframe(spark, rows))
    assert_same_rows(sanitised, [row | CLASHING_COLUMNS for row in expected])


def test_duplicate_documents_count_towards_disclosure_risk(spark):
    other_texts = ["the Zyxwort", *["the harbour of"] * 200]
    rows = make_documents(*["the Zyxwort of ann@example.org"] * 50, *other_texts)
    expected = make_documents(*["the [REMOVED] of [EMAIL]"] * 50, *other_texts)
    sanitised = sanitise_documents(make_dataframe(spark, rows))
    assert_same_rows(sanitised, [row | CLASHING_COLUMNS for row in expected])


def test_quasi_identifiers_are_generalised_or_removed(spark):
    cases = {
        "the Harpist of Qxz: ann@example.org": "the har* of [REMOVED]: [EMAIL]",
        "ANN@example.org, 😀 harpist of Qxz": "[EMAIL], 😀 har* of [REMOVED]",
        "the zyxwort of Jo Doe": "the [REMOVED] of [NAME]",
        "jo doe, zyxwort": "[NAME], [REMOVED]",
        "the onlyonce of 10.0.0.1": "the [REMOVED] of [IP]",
        "+4222222222222 or 1.2.3.4@host.example!": "[PHONE] [REMOVED] [EMAIL]!",
        None: None,
        **{
            f"the harbour of Jo Does {n}": f"the harbour of Jo Does {n}"
            for n in range(99)
        },
    }
    policy = DisclosurePolicy(protected_names=("Jo Doe",))
    sanitised = sanitise_documents(
        make_dataframe(spark, make_documents(*cases) * 2), policy
    )
    assert_same_rows(
        sanitised,
        [row | CLASHING_COLUMNS for row in make_documents(*cases.values())] * 2,
    )
