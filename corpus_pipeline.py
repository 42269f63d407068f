"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, sanitise,
tokenise.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_FOLDER

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns. Handling of nulls, ties and duplicate rows
is documented on the operator each stage calls. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import drop_contaminated
from ridelake.llm.privacy.sanitise import sanitise_documents
from ridelake.llm.quality.rules import filter_by_quality
from ridelake.llm.similarity.jaccard_join import drop_near_duplicates
from ridelake.llm.tables import PIECE_MODEL, read_table, vocabulary_path
from ridelake.llm.tokens.pieces import encode_texts
from ridelake.session import build_session
from ridelake.storage.scratch import new_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them. No documents are dropped."""
    return sanitise_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the SentencePiece ``ids`` for each document."""
    encoded = encode_texts(docs, vocabulary_path(PIECE_MODEL))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last one.

    Each stage writes Parquet to a subfolder of ``output_dir`` that must not exist yet, and the next
    stage reads it back. ``output_dir`` defaults to a new folder under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
