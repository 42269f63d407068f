"""Test tokenizers against their reference libraries, and token files with exact round trips."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ridelake.llm import queries
from ridelake.llm.common import prefix_scan
from ridelake.llm.common.ragged import Ragged
from ridelake.llm.tables import (
    PIECE_MODEL,
    WORD_VOCABULARY,
    read_table,
    vocabulary_path,
)
from ridelake.llm.tokens import rans
from ridelake.llm.tokens.frames import pack_frame, unpack_frame
from ridelake.llm.tokens.piece_model import (
    TokenizerMismatchError,
    PieceModel,
    parse_model,
)
from ridelake.llm.tokens.pieces import decode_ids, encode_texts
from ridelake.llm.tokens.separator_scan import count_tokens, list_token_files
from ridelake.llm.tokens.token_store import read_token_store, write_token_store
from ridelake.llm.tokens.word_tokenizer import encode_documents
from ridelake.session import session_settings
from tests.llm import plain
from tests.llm.corpus import (
    assert_matches_expected,
    make_documents,
    make_dataframe,
    prose,
)
from tests.support.compare import read_input_rows, collect_rows
from tests.support.faults import inject_task_failures

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x85\xa0▁.,;!'#sea1Σİ́",
    " " * 9,
    "the",
    "'ll",
    "<|endoftext|>",
    "<s>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def model_content() -> bytes:
    return Path(vocabulary_path(PIECE_MODEL)).read_bytes()


def test_sentencepiece_round_trip(spark, any_corpus):
    expected = plain.sentencepiece_round_trip(read_input_rows(any_corpus, "documents"))
    assert_matches_expected(
        queries.sentencepiece_round_trip(spark, any_corpus), expected
    )


def test_encode_and_decode_match_sentencepiece(model_content):
    model = PieceModel(model_content)
    reference = plain.load_sentencepiece_model()
    ids_strategy = st.lists(
        st.integers(0, 3) | st.integers(120, 270) | st.integers(0, 31_999)
    )

    @HYPOTHESIS_SETTINGS
    @given(TEXTS_STRATEGY, ids_strategy)
    def assert_matches_reference(texts, ids):
        assert [
            row.tolist() for row in model.encode(pa.array(texts))
        ] == reference.encode(texts)
        row = Ragged.of_lengths(np.array(ids, np.int32), [len(ids)])
        assert model.decode(row) == [reference.decode(ids)]

    assert_matches_reference()


def test_mismatch_with_sentencepiece_raises(model_content, monkeypatch):
    monkeypatch.setattr(PieceModel, "_merge", lambda _, fragment: list(fragment))
    with pytest.raises(TokenizerMismatchError):
        PieceModel(model_content).encode(pa.array(["the"]))


def test_rejects_unsupported_model_type(model_content):
    model = parse_model(model_content)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="merge type"):
        parse_model(model.SerializeToString())


def test_decode_ids_restores_texts_and_handles_nulls(spark):
    path = vocabulary_path(PIECE_MODEL)
    texts = [" two  blanks\n🧿", ""]
    encoded_df = encode_texts(make_dataframe(spark, make_documents(*texts)), path)
    with_nulls_df = encoded_df.union(
        spark.sql("VALUES (2, NULL), (3, array(NULL, 264))")
    )
    assert sorted(decode_ids(with_nulls_df, path).collect()) == list(
        enumerate([*texts, "", "a"])
    )


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_fragment_encoding_matches_full_text_encoding(name, special_as_text):
    rng = random.Random(1)
    tokenizer_json = Path(vocabulary_path(name)).read_text("utf-8")
    texts = [
        None,
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 30)) for n in range(3000)),
    ]
    actual = encode_documents(pa.array(texts), tokenizer_json, 2, special_as_text)
    expected = plain.encode_token_ids(texts, special_as_text, name)
    assert [row.tolist() for row in actual] == [[*ids, 2] for ids in expected]


def test_token_files(spark, any_corpus):
    storage_order = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    rows = collect_rows(
        read_table(spark, any_corpus, "documents").orderBy(*storage_order)
    )
    assert_matches_expected(
        queries.token_files(spark, any_corpus), plain.token_files(rows)
    )


def test_multi_file_store_tolerates_task_failures_and_detects_corruption(
    spark, tmp_path
):
    rows = make_documents(*map(prose, range(200)))
    store_dir = tmp_path / "token store"
    texts_df = inject_task_failures(
        make_dataframe(spark, rows).select("doc_id", "text")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            texts_df, str(store_dir), vocabulary_path(WORD_VOCABULARY), end_id=2
        )
    stored_df = read_token_store(spark, str(store_dir))
    checksums_df = stored_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    assert_matches_expected(checksums_df, plain.token_files(rows))
    with pytest.raises(FileExistsError):
        write_token_store(
            texts_df, str(store_dir), vocabulary_path(WORD_VOCABULARY), end_id=2
        )

    first_file, _, *_ = sorted(store_dir.glob("*.rans"))
    first_file.write_bytes(first_file.read_bytes()[:-4] + b"oops")
    with pytest.raises(PythonException, match="CorruptTokens"):
        stored_df.collect()


@pytest.mark.parametrize(
    "size", [1, 31, 32, 33, rans.BLOCK_TOKENS, 3 * rans.BLOCK_TOKENS + 5]
)
@pytest.mark.parametrize("largest_id", [0, 70_000])
def test_blocks_round_trip_independently_and_compress_near_entropy(size, largest_id):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), largest_id)
    counts = np.bincount(ids)
    table = rans.FrequencyTable.of_counts(counts)
    encoded = rans.encode(ids, table)
    blocks = rans.decode(encoded, table)
    assert blocks.ravel()[:size].tolist() == ids.tolist()
    assert rans.decode(encoded, table, slice(-1, None)).tolist() == blocks[-1:].tolist()
    assert 8 * encoded.words.nbytes <= 1.01 * -np.log2(counts[ids] / size).sum()


def test_detects_frame_corruption_at_every_byte_offset():
    tokens = Ragged.of_lengths(np.arange(300) % 200, [100, 200])
    table = rans.FrequencyTable.of_counts(np.bincount(tokens.values))
    content = pack_frame(pa.array([None, 7]), tokens, table)
    assert unpack_frame(content, table)[0].to_pylist() == [None, 7]
    for offset in range(len(content)):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 4]) + content[offset + 1 :]
        )
        with pytest.raises(rans.CorruptTokens):
            unpack_frame(corrupted, table)


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_counts_document_tokens_across_blocks(
    spark, tmp_path, monkeypatch, id_type, block_tokens
):
    monkeypatch.setattr(prefix_scan, "FAN_OUT_BITS", 2)
    end_id, near_miss_ids = 0x0101, [0x0100, 0x0001]
    doc_lengths = {
        "a": [0, 0, 3, 6, 90, 0, 7, 13],
        "b c": [40, 2],
        "open": [50],
        "empty": [],
    }
    expected = []
    for name, sizes in doc_lengths.items():
        ids = []
        for index, size in enumerate(sizes):
            is_terminated = name == "a" or index < len(sizes) - 1
            expected.append(
                (
                    f"{name}.bin".replace(" ", "%20"),
                    index,
                    len(ids),
                    size,
                    is_terminated,
                )
            )
            ids += (near_miss_ids * size)[:size] + [end_id] * is_terminated
        np.array(ids, id_type).tofile(tmp_path / f"{name}.bin")

    files_df = list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(spark.sql("VALUES (NULL, 4)"))
    counts_df = count_tokens(files_df, end_id, id_type, block_tokens)
    actual_df = counts_df.withColumn("path", F.substring_index("path", "/", -1))
    assert sorted(actual_df.collect()) == sorted(expected)


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="2-byte ids"):
        count_tokens(list_token_files(spark, str(tmp_path)), end_id=0)
