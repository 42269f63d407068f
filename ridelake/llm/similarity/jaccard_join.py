"""Compute exact connected components of the document similarity graph with a parity-sketch join.

1. Deduplicate identical texts, then self-join on parts of their sketches (:mod:`.pigeonhole`).
   This step has no false negatives.
2. Verify each candidate against one pivot, which connects large clusters at linear cost.
3. Compare neighbours that are still in different components by Hamming distance. Verify the
   nearest pairs first, then all remaining ones.

Only edges within a component are left unverified, and those cannot change the result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common.documents import (
    repartition_small_input,
    text_key,
    text_or_empty,
    row_as_struct,
    join_text_results,
)
from ridelake.llm.common.fetch import map_selected_texts
from ridelake.llm.common.tasks import Columns, map_texts
from ridelake.llm.common.workspace import Workspace, workspace
from ridelake.llm.similarity import neighbourhoods, pigeonhole
from ridelake.llm.similarity.parity import JaccardThreshold, folded_sketches
from ridelake.llm.similarity.shingles import shingle_sets
from ridelake.llm.similarity.stars import components_of
from ridelake.operators.joins import salted_join
from ridelake.storage.scratch import checkpoint

_TEXTS_SCHEMA = "text_key binary, first_doc_id long, text string, n_shingles long"
_CANDIDATES_SCHEMA = "text_id long, text string, n_shingles long, sketch binary"


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least
    ``min_percent``; shingles are compared by 64-bit hash. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if all of its ids are null. Documents
    with no words or null text are singletons. Edges depend only on the text, so sharing an id does
    not connect two rows. Other columns are ignored.
    """
    clusters = _cluster_texts(documents, shingle_words, JaccardThreshold(min_percent))
    labelled = join_text_results(documents, clusters.drop("is_first"), "doc_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each :func:`group_near_duplicates` cluster.

    Null ids sort last, and ties are broken by hashes of the text and the row. Rows with no words
    are always kept. All columns are preserved.
    """
    clusters = _cluster_texts(documents, shingle_words, JaccardThreshold(min_percent))
    has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]")
    keyed_docs = documents.filter(has_words).select(
        row_as_struct(), "doc_id", text_key()
    )
    # Spark also applies the window group limit before the shuffle, so a task emits one row per text.
    tie_break = F.xxhash64(F.col("document").cast("string"))
    text_window = Window.partitionBy("text_key").orderBy(
        F.asc_nulls_last("doc_id"), tie_break
    )
    deduplicated = keyed_docs.withColumn(
        "nth", F.row_number().over(text_window)
    ).filter("nth = 1")
    representatives = deduplicated.join(clusters.filter("is_first"), "text_key", "semi")
    return representatives.select("document.*").union(documents.filter(~has_words))


def _cluster_texts(
    documents: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``is_first`` (in its cluster) per ``text_key``."""
    distinct_texts = (
        repartition_small_input(documents.select("doc_id", text_or_empty()))
        .groupBy(text_key())
        .agg(F.min("doc_id").alias("first_doc_id"), F.first("text").alias("text"))
    )
    with workspace(documents.sparkSession) as work:
        with_counts = map_texts(
            distinct_texts,
            partial(_with_shingle_count, shingle_words=shingle_words),
            _TEXTS_SCHEMA,
        )
        texts = work.store(
            with_counts.withColumn("text_id", F.monotonically_increasing_id())
        )
        components = _find_components(texts, shingle_words, threshold, work)

        metadata = texts.drop("text")
        clustered = work.store(metadata.join(components, "text_id"))
        sort_key = F.struct(F.isnull("first_doc_id"), "first_doc_id", "text_key")
        representatives = clustered.groupBy("component").agg(
            F.min(sort_key).alias("first")
        )
        assignments = salted_join(clustered, representatives, ["component"]).select(
            "text_id", "first"
        )
        return checkpoint(
            metadata.join(assignments, "text_id", "left").select(
                "text_key",
                "n_shingles",
                F.coalesce("first.first_doc_id", "first_doc_id").alias("component_id"),
                (F.coalesce("first.text_key", "text_key") == F.col("text_key")).alias(
                    "is_first"
                ),
            )
        )


def _find_components(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold, work: Workspace
) -> DataFrame:
    """Return the ``component`` of each ``text_id`` that has at least one edge."""
    probes = work.store(pigeonhole.build_probes(texts, shingle_words, threshold))
    members = work.store(neighbourhoods.assign_pivots(probes))
    add_sketch = partial(_with_sketch, shingle_words=shingle_words)
    candidate_ids = members.select("text_id").distinct()
    candidates = work.store(
        map_selected_texts(texts, candidate_ids, add_sketch, _CANDIDATES_SCHEMA)
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        text_lookup = candidates.select("text_id", "text")
        with_texts = salted_join(pairs, text_lookup.toDF("dst", "dst_text"), ["dst"])
        with_texts = salted_join(
            with_texts, text_lookup.toDF("src", "text"), ["src"], key_source=pairs
        )
        verify_batch = partial(
            _find_similar_pairs, shingle_words=shingle_words, threshold=threshold
        )
        return work.store(map_texts(with_texts, verify_batch, "src long, dst long"))

    def compute_components(edges: DataFrame) -> DataFrame:
        return work.store(components_of(edges).toDF("text_id", "component"))

    components = compute_components(
        verify_pairs(work.store(neighbourhoods.pivot_pairs(members)))
    )
    for nearest_only in (True, False):
        labelled = candidates.drop("text").join(components, "text_id", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "text_id"))
        pairs = neighbourhoods.find_candidate_pairs(
            members, labelled, threshold, nearest_only, work
        )
        pairs = work.store(pairs)
        if pairs.isEmpty():
            break
        if not (edges := verify_pairs(pairs)).isEmpty():
            components = compute_components(edges.union(components))
    return components


def _with_shingle_count(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    n_shingles = shingle_sets(batch["text"], shingle_words).lengths
    return {name: batch[name] for name in batch.schema.names} | {
        "n_shingles": n_shingles
    }


def _with_sketch(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    shingles = shingle_sets(batch["text"], shingle_words)
    new_columns = {
        "n_shingles": shingles.lengths,
        "sketch": folded_sketches(shingles).to_binary(),
    }
    return {name: batch[name] for name in batch.schema.names} | new_columns


def _find_similar_pairs(
    batch: pa.RecordBatch, shingle_words: int, threshold: JaccardThreshold
) -> Columns:
    src_sets, dst_sets = (
        shingle_sets(batch[name], shingle_words) for name in ("text", "dst_text")
    )
    diff_sizes = [
        len(np.setxor1d(a, b, assume_unique=True)) for a, b in zip(src_sets, dst_sets)
    ]
    edges = batch.filter(
        diff_sizes <= threshold.max_difference(src_sets.lengths, dst_sets.lengths)
    )
    return {"src": edges["src"], "dst": edges["dst"]}
