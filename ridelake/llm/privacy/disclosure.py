"""Corpus-based detection of terms that disclose a protected entity (Sánchez and Batet, 2016).

Mentioning an entity ``c`` discloses its information content, ``IC = -log p(c)``. A term ``t``
discloses part of that, measured by the pointwise mutual information ``PMI = log p(c | t) / p(c)``.
PMI equals IC if the term never occurs without the entity. Probabilities are document frequencies
divided by the total number of documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common.expressions import let
from ridelake.llm.common.workspace import Workspace
from ridelake.llm.privacy.identifiers import (
    TERM_CHARACTER,
    PatternFinder,
    extract_digits,
)
from ridelake.operators.joins import salted_join

TERM_FINDER = PatternFinder("term", f"{TERM_CHARACTER}+")


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising terms that disclose an entity.

    A term may disclose at most the fraction ``max_disclosure`` of an entity's information content.
    A term that never occurs without the entity discloses all of it, even if they co-occur only
    once. For any other term, exceeding the threshold is treated as chance unless the documents in
    which they co-occur, including duplicates, total at least ``min_evidence_bits``. A term is
    generalised to its first ``stem_length`` characters plus an asterisk. ``protected_names`` lists
    entities to protect in addition to the direct identifiers.
    """

    max_disclosure: float = 0.9
    min_evidence_bits: float = 10.0
    stem_length: int = 3
    protected_names: tuple[str, ...] = ()

    def generalised(self, term: Column) -> Column:
        """Return the term's stem plus an asterisk, or null if the term is too short to truncate."""
        stem = F.substring(term, 1, self.stem_length)
        return F.when(stem != term, F.concat(stem, F.lit("*")))


def find_disclosing_forms(
    corpus: DataFrame,
    texts: DataFrame,
    matches: DataFrame,
    policy: DisclosurePolicy,
    scratch: Workspace,
) -> DataFrame:
    """Return the ``(text_key, form)`` pairs where the form discloses an entity in the same text.

    A form is a lowercased term or its generalisation. ``corpus`` holds the text of every document.
    ``texts`` holds the distinct texts with identifier ``matches``, and their counts in ``copies``.
    """
    entity_texts = scratch.store(
        texts.join(_entities_by_text(texts, matches, scratch), "text_key")
    )
    forms = F.explode(_term_forms(policy)).alias("form")
    form_occurrences = scratch.store(entity_texts.select("text_key", "copies", forms))
    n_documents = max(1, corpus.count())

    # A form's co-occurrence count with any entity is an upper bound on its count with a specific
    # one. Use that bound to prune common words before pairing forms with entities.
    min_cooccurrence_ratio = (1 / n_documents) ** (1 - policy.max_disclosure)
    candidate_forms = scratch.store(
        form_occurrences.groupBy("form")
        .agg(F.sum("copies").alias("n_exposed"))
        .join(
            corpus.select(forms).groupBy("form").agg(F.count("*").alias("n_form")),
            "form",
        )
        .filter(F.col("n_exposed") >= min_cooccurrence_ratio * F.col("n_form"))
        .select("form", "n_form")
    )
    cooccurrences = scratch.store(
        salted_join(form_occurrences, candidate_forms, ["form"])
        .join(entity_texts.select("text_key", "entities"), "text_key")
        .select("text_key", "copies", "form", "n_form", F.inline("entities"))
    )

    information_content = F.log2(n_documents / F.col("n_entity"))
    pmi = F.log2(F.col("n_both") / F.col("n_form")) + information_content
    is_exclusive = F.col("n_both") == F.col("n_form")
    disclosing_pairs = (
        cooccurrences.groupBy("entity", "form", "n_entity", "n_form")
        .agg(F.sum("copies").alias("n_both"))
        .filter(pmi > policy.max_disclosure * information_content)
        .filter(is_exclusive | (F.col("n_both") * pmi >= policy.min_evidence_bits))
        .select("entity", "form")
    )
    disclosing_forms = salted_join(
        cooccurrences, disclosing_pairs, ["entity", "form"], "semi"
    )
    return scratch.store(disclosing_forms.select("text_key", "form").distinct())


def _term_forms(policy: DisclosurePolicy) -> Column:
    def with_stems(terms: Column) -> Column:
        stems = F.transform(terms, lambda term: policy.generalised(term))
        return F.array_union(terms, F.array_compact(stems))

    distinct_terms = F.array_distinct(TERM_FINDER.matches(F.col("text")))
    return let(F.transform(distinct_terms, lambda term: F.lower(term)), with_stems)


def _entities_by_text(
    texts: DataFrame, matches: DataFrame, scratch: Workspace
) -> DataFrame:
    """Return the ``entities`` mentioned in each text, with their document counts.

    Entities that occur in exactly the same texts have identical statistics and are merged. A list
    of a thousand addresses quoted in several places therefore costs no more than one address.
    """
    is_number = F.col("kind").isin("card", "phone")
    value = F.when(is_number, extract_digits(F.col("match"))).otherwise(
        F.lower("match")
    )
    mentions = scratch.store(
        matches.select("text_key", value.alias("value"))
        .distinct()
        .join(texts.select("text_key", "copies"), "text_key")
    )
    entities = mentions.groupBy("value").agg(
        F.bit_xor(F.xxhash64("text_key")).alias("entity"),
        F.sum("copies").alias("n_entity"),
    )
    return (
        salted_join(mentions, entities, ["value"])
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("entity", "n_entity")).alias("entities"))
    )
