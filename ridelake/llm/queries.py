"""Predefined corpus queries. Each applies one operator to a full table in ``data_dir``.

Long outputs are reported as digests, so that two runs can be compared row by row. Queries that
write files put them into a new folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import find_contamination
from ridelake.llm.privacy.identifiers import IDENTIFIER_FINDERS
from ridelake.llm.privacy.sanitise import SPAN_KINDS, find_personal_data
from ridelake.llm.quality.rules import evaluate_quality
from ridelake.llm.repeats.byte_passages import remove_repeated_bytes
from ridelake.llm.repeats.word_passages import remove_repeated_words
from ridelake.llm.similarity.jaccard_join import group_near_duplicates
from ridelake.llm.tables import (
    PIECE_MODEL,
    WORD_VOCABULARY,
    read_table,
    vocabulary_path,
)
from ridelake.llm.tokens.pieces import encode_texts
from ridelake.llm.tokens.token_store import read_token_store, write_token_store
from ridelake.llm.warc.archives import write_archives
from ridelake.llm.warc.revisits import deduplicate_archives, resolve_revisits
from ridelake.storage.scratch import new_scratch_folder, scratch_folder

_END_ID = 2


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and summarise the result per document."""
    cleaned = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text", "kept")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte strings that occur more than once and summarise the result per document."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans", "spans"),
        _sha256("kept_bytes", "kept"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and flag outliers for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance", "peer_group"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's direct identifiers and the terms that would allow re-identification."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", labels)

    direct_kinds = [finder.kind for finder in IDENTIFIER_FINDERS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_array_size(filter_spans(kind), kind) for kind in direct_kinds),
        _sha256(format_spans(direct_kinds), "base"),
        format_spans([*SPAN_KINDS]).alias("spans"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that share ten consecutive words with each document."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        *("doc_id", "n_words", "n_hit"),
        _array_size("item_ids", "items"),
        _sha256(F.concat_ws(",", "item_ids"), "items"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and decode them back to text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_texts(
        documents, vocabulary_path(PIECE_MODEL), with_decoded=True
    ).select(
        "doc_id",
        _array_size("ids", "tokens"),
        _sha256(F.concat_ws(",", F.col("ids").cast("array<string>")), "ids"),
        _sha256("decoded", "decoded"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to entropy-coded token files, then read them back and summarise them."""
    folder = new_scratch_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_store(documents, folder, vocabulary_path(WORD_VOCABULARY), _END_ID)
    stored = read_token_store(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read them back and summarise them."""
    with scratch_folder(spark) as crawl_folder:
        raw_archives = write_archives(
            read_table(spark, data_dir, "pages"), crawl_folder
        )
        archives = deduplicate_archives(
            raw_archives, new_scratch_folder(spark, "archives")
        )
    return resolve_revisits(archives).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        F.col("original.page_id").alias("refers_to"),
    )


def _array_size(values: Column | str, name: str) -> Column:
    return F.size(values).cast("long").alias(f"n_{name}")


def _sha256(value: Column | str, name: str) -> Column:
    return F.sha2(value, 256).alias(f"{name}_sha256")
