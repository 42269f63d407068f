"""Filter out documents whose text statistics are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common.documents import (
    DOCUMENTS_PER_TASK,
    repartition_small_input,
    text_key,
    text_or_empty,
    row_as_struct,
)
from ridelake.llm.common.workspace import Workspace, workspace
from ridelake.llm.quality import chi_square
from ridelake.llm.quality.mcd import RobustModels
from ridelake.llm.quality.statistics import text_statistics
from ridelake.operators.joins import Lookup, salted_join
from ridelake.storage.scratch import checkpoint

# Maps each feature to its resolution: the standard deviation allowed even if peers do not vary.
# Log, square root and arcsine square root are variance-stabilising transforms. The two repetition
# ratios are smoothed so that a single repeated line does not dominate a short text.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.08,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / (n_lines + 10)))": 0.12,
    "asin(sqrt(n_repeat_words / (n_words + 50)))": 0.12,
}
_GLOBAL_GROUP = "{}"
_DEDUP_KEYS = ["lang", "source", "text_key"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base checks (``min_words``, ``max_repeat_percent``) and outlier detection.

    Documents that pass the base checks are compared with their peers: the distinct texts with the
    same language and source. Groups smaller than ``min_peers`` fall back to the language, then to
    the whole corpus. The model is fitted on the most concentrated ``support`` fraction of peers. A
    document is rejected if its distance has a p-value below ``outlier_chance``, assuming normality.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_peers: int = 50
    support: float = 0.6
    outlier_chance: float = 1e-5


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the :func:`.text_statistics` and the quality result for each input row.

    The result columns are ``base_failed``, ``kept``, the Mahalanobis ``distance`` and its
    ``peer_group``. The last two are null if the document failed the base checks, or if the corpus
    is too small to fit a model, in which case the document is kept. A null text has no words, and a
    null language or source is treated as a regular value. Duplicate texts within a source count
    once when fitting and get the same result. Other columns are ignored.
    """
    return _compute_quality_results(documents, rules).drop(*_DEDUP_KEYS)


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    rejected = (
        _compute_quality_results(documents, rules)
        .filter("NOT kept")
        .select(*_DEDUP_KEYS)
        .distinct()
    )
    keyed = documents.select(row_as_struct(), "lang", "source", text_key())
    accepted = salted_join(
        keyed, rejected, _DEDUP_KEYS, "anti", rows_per_task=DOCUMENTS_PER_TASK
    )
    return accepted.select("document.*")


def _compute_quality_results(documents: DataFrame, rules: QualityRules) -> DataFrame:
    texts = repartition_small_input(
        documents.select("doc_id", "lang", "source", text_or_empty())
    )
    counts = F.inline(F.array(text_statistics(F.col("text"))))
    base_failed = (F.col("n_words") < max(1, rules.min_words)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    features = F.when(~base_failed, F.array(*map(F.expr, _FEATURES))).alias("features")
    threshold = chi_square.quantile(1 - rules.outlier_chance, len(_FEATURES))

    with workspace(documents.sparkSession) as work:
        stats = work.store(
            texts.select("*", text_key()).select("doc_id", *_DEDUP_KEYS, counts)
        )
        peers = work.store(
            stats.filter(~base_failed).select(*_DEDUP_KEYS, features).distinct()
        )
        groups = Lookup(_peer_groups(peers, rules.min_peers, work), ["lang", "source"])
        models = RobustModels(
            work.store(_group_members(peers, groups.table)),
            [*_FEATURES.values()],
            rules.support,
            work,
        )

        scored = models.with_distance(groups.join(stats.select("*", features), "left"))
        squared_distance = F.col("squared_distance")
        return checkpoint(
            scored.select(
                *stats.columns,
                base_failed.alias("base_failed"),
                (~base_failed & (F.zeroifnull(squared_distance) <= threshold)).alias(
                    "kept"
                ),
                F.round(F.sqrt(squared_distance), 4).alias("distance"),
                F.when(squared_distance.isNotNull(), F.col("group")).alias(
                    "peer_group"
                ),
            )
        )


def _group_key(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _candidate_groups() -> Column:
    """Return a row's candidate peer group keys, from most to least specific."""
    return F.array(
        _group_key("lang", "source"), _group_key("lang"), F.lit(_GLOBAL_GROUP)
    )


def _peer_groups(peers: DataFrame, min_peers: int, work: Workspace) -> DataFrame:
    """Map each language and source to its most specific ``group`` with enough members."""
    candidates = work.store(
        peers.groupBy("lang", "source")
        .count()
        .select("*", F.posexplode(_candidate_groups()).alias("width", "group"))
    )
    eligible = (
        candidates.groupBy("group")
        .agg(F.sum("count").alias("n"))
        .filter(F.col("n") >= min_peers)
    )
    return (
        salted_join(candidates, eligible, ["group"], "semi")
        .groupBy("lang", "source")
        .agg(F.min_by("group", "width").alias("group"))
    )


def _group_members(peers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the ``features`` of all members of each ``group`` that is used as a peer group."""
    memberships = peers.select(
        F.explode(_candidate_groups()).alias("group"), "features"
    )
    return Lookup(groups.select("group").distinct(), ["group"]).join(
        memberships, "semi"
    )
