"""SentencePiece encoding and decoding of DataFrames, in Arrow batches and without a shuffle."""

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common.documents import repartition_small_input, text_or_empty
from ridelake.llm.common.ragged import Ragged
from ridelake.llm.common.tasks import Columns, map_partitions, map_texts
from ridelake.llm.tokens.piece_model import PieceModel, parse_model


def encode_texts(
    documents: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's text and return ``doc_id`` and ``ids``, without BOS or EOS tokens.

    ``with_decoded`` adds a ``decoded`` column with the ids decoded back to text. Null text is
    treated as empty and produces no ids. Duplicate rows are kept and other columns are ignored.
    Each uncached fragment and the full first text of each batch are validated against the
    sentencepiece library; a mismatch fails the job.
    """
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    encode = partial(
        _encode, content=_read_model(model_path), with_decoded=with_decoded
    )
    texts = documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return map_texts(repartition_small_input(texts), encode, schema)


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Null ids and arrays produce no text."""
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    decode = partial(_decode, content=_read_model(model_path))
    return map_partitions(df.select("doc_id", ids), decode, "doc_id long, text string")


def _read_model(path: str) -> bytes:
    content = Path(path).read_bytes()
    parse_model(content)
    return content


@lru_cache(maxsize=1)
def _get_model(content: bytes) -> PieceModel:
    """Return the model, cached per Python worker so that tasks reuse its fragment cache."""
    return PieceModel(content)


def _encode(batch: pa.RecordBatch, content: bytes, with_decoded: bool) -> Columns:
    model = _get_model(content)
    ids = model.encode(batch["text"])
    model.check(batch["text"][0].as_py(), next(iter(ids)))
    columns = {"doc_id": batch["doc_id"], "ids": ids.to_lists()}
    return columns | {"decoded": model.decode(ids)} if with_decoded else columns


def _decode(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[Columns]:
    for batch in batches:
        id_lists = batch["ids"]
        ids = Ragged.of_lengths(
            id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()
        )
        yield {"doc_id": batch["doc_id"], "text": _get_model(content).decode(ids)}
