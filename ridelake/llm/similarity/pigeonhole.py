"""Pigeonhole join: find texts that match on a part of their parity sketches.

A corpus has nearly as many signatures as words, and most occur once. They are shuffled as packed
binary values, one per batch and bucket, and only shared signatures are expanded into rows.

Prefix filtering keeps just a few of these per sketch. With signatures globally ordered rarest first,
two sketches that differ in at most ``d`` parts share a signature among the first ``d + 1`` of each.
Unique signatures sort first, so original texts are pruned immediately, and boilerplate sorts last.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common.ragged import Ragged, python_values, find_runs
from ridelake.llm.common.tasks import Columns, map_groups, map_texts
from ridelake.llm.similarity.parity import SKETCH, JaccardThreshold, compute_signatures
from ridelake.llm.similarity.shingles import shingle_sets

SHINGLES_PER_BUCKET = 1_500_000
# A signature seen at least this often in one batch is common. To avoid skew from frequent passages,
# its occurrences are not sent to its bucket, which only receives a marker that it is common.
COMMON_SIGNATURE_THRESHOLD = 4

_BATCH_BYTES = 4 * 1024 * 1024
_COMMON_SENTINEL = np.iinfo(np.int32).max
_RUN = np.dtype([*SKETCH.descr, ("length", "<i4")])
_PACKS_SCHEMA = (
    "target long, bucket long, runs binary, remainders binary, common binary"
)
_SHARED_SIGNATURES_SCHEMA = (
    "text_id long, band byte, n_parts int, n_probes int, signature long, frequency int"
)


def build_probes(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``text_id`` and ``signature`` rows such that similar texts share a signature.

    ``oddness`` measures how much of the text is unique: 0 if none of it is, and always below 1.
    ``texts`` must be materialised so that a retried task sees the same batches.
    """
    n_shingles = texts.agg(F.sum("n_shingles")).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(8 * parallelism, n_shingles // SHINGLES_PER_BUCKET)
    pack_batch = partial(
        _pack_signatures,
        shingle_words=shingle_words,
        threshold=threshold,
        n_buckets=n_buckets,
    )
    packs = map_texts(
        texts.select("text_id", "text"), pack_batch, _PACKS_SCHEMA, _BATCH_BYTES
    )
    # One partition per bucket: hash partitioning would give some several buckets and others none.
    partition_id = F.when(F.col("target") >= 0, F.col("target").cast("int")).otherwise(
        F.hash("target")
    )
    partitioned = packs.withColumn("task", partition_id).repartitionById(
        n_buckets, "task"
    )
    shared = map_groups(
        partitioned, ["task", "target"], _shared_signatures, _SHARED_SIGNATURES_SCHEMA
    )

    sketch_window = Window.partitionBy("text_id", "band").orderBy(
        "frequency", "signature"
    )
    unbounded_window = sketch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        shared.withColumn(
            "n_unique", F.col("n_parts") - F.count("*").over(unbounded_window)
        )
        .withColumn("place", F.col("n_unique") + F.row_number().over(sketch_window))
        .filter("place <= n_probes")
        .select(
            "text_id",
            "signature",
            (F.col("n_unique") / F.col("n_probes")).alias("oddness"),
        )
    )


def _pack_signatures(
    batch: pa.RecordBatch,
    shingle_words: int,
    threshold: JaccardThreshold,
    n_buckets: int,
) -> Columns:
    """Pack a batch's signatures, truncating each to its bucket and a 32-bit remainder.

    Bucket size stays constant as the corpus grows, so the collision rate does too. A collision
    costs an extra comparison but never causes a missed match.
    """
    sketches, signatures = compute_signatures(
        shingle_sets(batch["text"], shingle_words), threshold
    )
    text_ids = batch["text_id"].to_numpy()
    buckets = ((signatures.values >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    remainders = signatures.values.astype(np.uint32)
    keys = buckets << 32 | remainders
    sorted_keys = np.sort(keys)
    key_starts, counts = find_runs(sorted_keys)
    common_keys = sorted_keys[key_starts[counts >= COMMON_SIGNATURE_THRESHOLD]]
    is_common = _membership_mask(common_keys, keys)

    # Each bucket has an even slot for signatures sent to it and an odd one for those grouped by batch.
    slots = (2 * buckets + is_common).astype(np.min_scalar_type(2 * n_buckets))
    order = np.argsort(slots, kind="stable")
    slots = slots[order]
    sketch_indices = signatures.owners()[order]
    run_starts, run_lengths = find_runs(slots, sketch_indices)
    runs = sketches[sketch_indices[run_starts]]
    fields = (
        text_ids[runs["row"]],
        runs["band"],
        runs["n_parts"],
        runs["n_probes"],
        run_lengths,
    )

    used_slots = np.union1d(slots[run_starts], 2 * (common_keys >> 32))

    def pack_by_slot(values: np.ndarray, value_slots: np.ndarray) -> pa.Array:
        offsets = np.append(np.searchsorted(value_slots, used_slots), len(values))
        return Ragged(values, offsets).to_binary()

    return {
        "target": np.where(used_slots % 2, -1 - text_ids[0], used_slots // 2),
        "bucket": used_slots // 2,
        "runs": pack_by_slot(
            np.asarray(np.rec.fromarrays(fields, _RUN)), slots[run_starts]
        ),
        "remainders": pack_by_slot(remainders[order], slots),
        "common": pack_by_slot(common_keys.astype(np.uint32), 2 * (common_keys >> 32)),
    }


def _shared_signatures(packs: pa.Table) -> Columns:
    """Return the shared signatures of one bucket, or the common signatures of one batch."""

    def unpack_signatures(column: str) -> np.ndarray:
        remainders = Ragged.of_bytes(python_values(packs[column]), np.uint32)
        return (
            np.repeat(packs["bucket"].to_numpy(), remainders.lengths) << 32
            | remainders.values
        )

    signatures = unpack_signatures("remainders")
    if packs["target"][0].as_py() < 0:
        frequencies = np.full(len(signatures), _COMMON_SENTINEL)
    else:
        codes = pa.array(signatures).dictionary_encode().indices.to_numpy()
        frequencies = np.bincount(codes)[codes]
        frequencies[_membership_mask(unpack_signatures("common"), signatures)] = (
            _COMMON_SENTINEL
        )

    shared_indices = np.flatnonzero(frequencies > 1)
    runs = Ragged.of_bytes(python_values(packs["runs"]), _RUN).values
    run_indices = np.repeat(np.arange(len(runs)), runs["length"])[shared_indices]
    return {
        "text_id": runs["row"][run_indices],
        **{name: runs[name][run_indices] for name in ("band", "n_parts", "n_probes")},
        "signature": signatures[shared_indices],
        "frequency": frequencies[shared_indices],
    }


def _membership_mask(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
