"""Inputs for the built-in corpus queries: Parquet tables in one directory, and vocabularies.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Extra columns are allowed.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.tables import input_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
