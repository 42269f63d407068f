"""Encoding and decoding with a SentencePiece BPE model."""

import heapq
import re
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ridelake.llm.common.ragged import Ragged
from ridelake.llm.tokens.fragments import FragmentEncoder

# SentencePiece stores spaces as this marker, and treats the marker in input text as a space.
_SPACE_MARKER = "▁"
_FRAGMENT_CACHE_SIZE = 500_000
_PIECE_TYPE = ModelProto.SentencePiece
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class TokenizerMismatchError(AssertionError):
    """Raised when a result differs from that of the sentencepiece library."""


def parse_model(content: bytes) -> ModelProto:
    """Parse a serialized model, rejecting features that :class:`PieceModel` does not support."""
    model = ModelProto.FromString(content)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    unsupported_types = {piece.type for piece in model.pieces} & {
        _PIECE_TYPE.USER_DEFINED,
        _PIECE_TYPE.UNUSED,
    }
    checks = {
        "is not of the merge type": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap,
        "collapses white space": normalizer.remove_extra_whitespaces,
        "attaches blanks to the word before": trainer.treat_whitespace_as_suffix,
        "has user-defined or unused pieces": unsupported_types,
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"unsupported SentencePiece model: it {' and '.join(errors)}")
    return model


class PieceModel:
    """BPE tokenizer that validates each newly encoded fragment against sentencepiece."""

    def __init__(self, content: bytes) -> None:
        model = parse_model(content)
        self._adds_blank = model.normalizer_spec.add_dummy_prefix
        self._ids = {}
        self._costs = {}
        self._byte_ids = {}
        surfaces = []
        can_merge = np.zeros((256, 256), bool)
        for piece_id, piece in enumerate(model.pieces):
            surface = b""
            if piece.type == _PIECE_TYPE.NORMAL:
                text = piece.piece.replace(_SPACE_MARKER, " ")
                self._ids[text], self._costs[text], surface = (
                    piece_id,
                    -piece.score,
                    text.encode(),
                )
                for pair in pairwise(surface):
                    can_merge[pair] = True
            elif piece.type == _PIECE_TYPE.BYTE:
                surface = bytes.fromhex(piece.piece[3:-1])
                self._byte_ids[surface[0]] = piece_id
            elif piece.type == _PIECE_TYPE.UNKNOWN:
                surface = model.trainer_spec.unk_surface.encode()
            surfaces.append(surface)
        self._surfaces = Ragged.of_bytes(surfaces)
        self._kinds = np.array([piece.type for piece in model.pieces], np.uint8)
        # Two bytes can only be merged if they are adjacent in at least one piece.
        self._fragments = FragmentEncoder(
            can_merge, self._encode_fragments, _FRAGMENT_CACHE_SIZE
        )

        self._library = SentencePieceProcessor(model_proto=content)
        model.normalizer_spec.add_dummy_prefix = False
        self._fragment_library = SentencePieceProcessor(
            model_proto=model.SerializeToString()
        )

    def encode(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of_texts(pc.replace_substring(texts, _SPACE_MARKER, " "))
        if self._adds_blank:
            has_text = text_bytes.lengths > 0
            values = np.insert(
                text_bytes.values, text_bytes.offsets[:-1][has_text], ord(" ")
            )
            text_bytes = Ragged.of_lengths(values, text_bytes.lengths + has_text)
        return self._fragments.encode(text_bytes)

    def decode(self, ids: Ragged) -> list[str]:
        """Decode ids, dropping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        surfaces = self._surfaces.take(ids.values)
        content, texts = surfaces.values.tobytes(), []
        for offset, piece_types in zip(
            ids.offsets, Ragged(self._kinds[ids.values], ids.offsets)
        ):
            is_control = piece_types == _PIECE_TYPE.CONTROL
            bounds = surfaces.offsets[offset:][
                [0, *np.flatnonzero(is_control), len(piece_types)]
            ]
            text = "".join(
                _decode_utf8(content[start:end]) for start, end in pairwise(bounds)
            )
            if (
                text
                and self._adds_blank
                and piece_types[is_control.argmin()] == _PIECE_TYPE.NORMAL
            ):
                text = text.removeprefix(" ")
            texts.append(text)
        return texts

    def check(self, text: str, ids: np.ndarray) -> None:
        """Validate a full text's ids and their decoded output against sentencepiece."""
        expected = self._library.encode(text)
        decoded = self.decode(Ragged.of_lengths(ids, [len(ids)]))
        if ids.tolist() != expected or decoded != [self._library.decode(expected)]:
            raise TokenizerMismatchError(f"the text that begins with {text[:80]!r}")

    def _encode_fragments(self, fragments: list[str]) -> list[list[int]]:
        encoded = [self._to_ids(self._merge(fragment)) for fragment in fragments]
        expected = (
            self._fragment_library.encode(fragments, num_threads=1) if fragments else []
        )
        if encoded != expected:
            mismatch = next(
                f for f, a, b in zip(fragments, encoded, expected) if a != b
            )
            raise TokenizerMismatchError(f"the fragment {mismatch[:80]!r}")
        return encoded

    def _merge(self, fragment: str) -> list[str]:
        """Apply BPE merges, highest score first and leftmost on ties, until none remain.

        Each symbol is stored at the index of its first character, with its other positions left
        empty. A heap entry becomes stale once either of its two symbols changes.
        """
        costs, size = self._costs, len(fragment)
        symbols = [*fragment, ""]
        previous = list(range(-1, size))
        pairs = enumerate(map(add, fragment, fragment[1:]))
        heap = [
            (costs[pair], left, left + 1, pair) for left, pair in pairs if pair in costs
        ]
        heapq.heapify(heap)
        while heap:
            _, left, right, piece = heapq.heappop(heap)
            end = left + len(piece)
            if not symbols[left] or right + len(symbols[right]) != end:
                continue
            symbols[left], symbols[right], previous[end] = piece, "", left
            if left and (pair := symbols[previous[left]] + piece) in costs:
                heapq.heappush(heap, (costs[pair], previous[left], left, pair))
            if end < size and (pair := piece + symbols[end]) in costs:
                heapq.heappush(heap, (costs[pair], left, end, pair))
        return list(filter(None, symbols))

    def _to_ids(self, symbols: list[str]) -> list[int]:
        ids = []
        for symbol in symbols:
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))
