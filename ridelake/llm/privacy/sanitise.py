"""Masking of direct identifiers and of co-occurring terms that could allow re-identification."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common.documents import (
    repartition_small_input,
    text_key,
    text_or_empty,
    row_as_struct,
    join_text_results,
)
from ridelake.llm.common.expressions import let
from ridelake.llm.common.workspace import workspace
from ridelake.llm.privacy.disclosure import (
    TERM_FINDER,
    DisclosurePolicy,
    find_disclosing_forms,
)
from ridelake.llm.privacy.identifiers import (
    IDENTIFIER_FINDERS,
    has_any_match,
    find_matches,
    name_finder,
)
from ridelake.storage.scratch import checkpoint

GENERALISED, REMOVED = "generalised", "removed"
SPAN_KINDS = (
    *(finder.kind for finder in IDENTIFIER_FINDERS),
    "name",
    GENERALISED,
    REMOVED,
)

_SPAN_FIELDS = ("start", "end", "kind", "replacement")


def find_personal_data(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans``, sorted by start, for each input row.

    Each span has ``start`` and ``end`` offsets in code points, a ``kind`` from :data:`SPAN_KINDS`
    and a ``replacement``. Email and IP addresses, card and phone numbers and the policy's protected
    names are always flagged, and spans of different kinds may overlap. Each such value is an
    entity. In documents that mention it, a term that exceeds the disclosure threshold is
    generalised, or removed if its generalisation also exceeds it. Null texts and documents with no
    entities have no spans. Duplicate rows get identical spans, and other columns are ignored.
    """
    with_spans = join_text_results(
        documents, _spans_by_text(documents, policy), "doc_id"
    )
    spans = F.transform("spans", lambda span: span.dropFields("masked_until"))
    return with_spans.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def sanitise_documents(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Mask the spans from :func:`find_personal_data` in ``text``, preserving all rows and columns.

    A span contained in an earlier one gets no replacement of its own. If an ``n_chars`` column
    exists, it is recomputed for modified texts. Null texts stay null.
    """
    with_spans = join_text_results(
        documents, _spans_by_text(documents, policy), row_as_struct()
    )
    document = F.col("document")
    spans = F.col("spans")

    def replace_text(text: Column) -> Column:
        updated = document.withField("text", text)
        if "n_chars" not in documents.columns:
            return updated
        length = F.length(text).cast(documents.schema["n_chars"].dataType)
        return updated.withField("n_chars", length)

    sanitised = F.when(spans.isNull(), document).otherwise(
        let(_mask_spans(document["text"], spans), replace_text)
    )
    return with_spans.select(F.inline(F.array(sanitised)))


def _spans_by_text(documents: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    finders = [*IDENTIFIER_FINDERS]
    if names := [name for name in policy.protected_names if name]:
        finders.append(name_finder(names))
    corpus = repartition_small_input(documents.select(text_or_empty()))

    with workspace(documents.sparkSession) as scratch:
        texts = scratch.store(
            corpus.filter(has_any_match(finders, F.col("text")))
            .groupBy(text_key())
            .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
        )
        matches = scratch.store(find_matches(texts, finders))
        disclosing_forms = find_disclosing_forms(
            corpus, texts, matches, policy, scratch
        )
        identifiers = matches.withColumn("replacement", _redaction_label(F.col("kind")))
        spans = identifiers.select("text_key", *_SPAN_FIELDS).union(
            _term_spans(texts, disclosing_forms, policy).select(
                "text_key", *_SPAN_FIELDS
            )
        )
        return checkpoint(_collect_spans(spans))


def _redaction_label(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def _term_spans(
    texts: DataFrame, disclosing_forms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    terms = find_matches(
        texts.join(disclosing_forms.select("text_key").distinct(), "text_key"),
        [TERM_FINDER],
    )
    disclosing_stems = disclosing_forms.select("text_key", F.col("form").alias("stem"))
    is_stem_safe = F.col("stem").isNotNull() & F.col("stem_reveals").isNull()
    return (
        terms.withColumn("form", F.lower("match"))
        .join(disclosing_forms, ["text_key", "form"])
        .withColumn("stem", policy.generalised(F.col("form")))
        .join(
            disclosing_stems.withColumn("stem_reveals", F.lit(True)),
            ["text_key", "stem"],
            "left",
        )
        .withColumn("kind", F.when(is_stem_safe, GENERALISED).otherwise(REMOVED))
        .withColumn(
            "replacement",
            F.when(is_stem_safe, F.col("stem")).otherwise(
                _redaction_label(F.col("kind"))
            ),
        )
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each text's spans into a sorted array, dropping terms contained in an identifier.

    Each span's ``masked_until`` is the maximum end offset of the preceding spans.
    """
    is_term = F.col("kind").isin(GENERALISED, REMOVED)
    text_window = Window.partitionBy("text_key").orderBy(
        "start", F.desc("end"), is_term, "kind"
    )
    preceding_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    span = F.struct("start", "masked_until", "end", "kind", "replacement")
    return (
        spans.withColumn(
            "masked_until", F.zeroifnull(F.max("end").over(preceding_window))
        )
        .filter(~is_term | (F.col("end") > F.col("masked_until")))
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Apply the span replacements to ``text``.

    The text is split into characters once, as each ``substring`` call would rescan from the start.
    """

    def build_masked_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.concat_ws("", F.slice(characters, start + 1, length))

        def render_segment(span: Column) -> Column:
            replacement = F.when(
                span["end"] > span["masked_until"], span["replacement"]
            )
            return F.concat_ws(
                "", slice_text(span["masked_until"], span["start"]), replacement
            )

        trailing_text = slice_text(F.array_max(spans["end"]), F.size(characters))
        return F.concat_ws("", F.transform(spans, render_segment), trailing_text)

    return let(F.split(text, ""), build_masked_text)
