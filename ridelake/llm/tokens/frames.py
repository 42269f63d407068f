"""Token file format. A file is a sequence of frames, each holding consecutive whole documents.

All numbers are little-endian. A frame consists of:

- the magic bytes ``RANS``, the format version, the CRC-32 of the frequency table, and the counts
  of documents, blocks, steps per block and words, 32 bits each;
- for each document, its id, an id validity flag and its token count (:data:`_DOCUMENT`);
- for each block, a checkpoint (:data:`.rans.CHECKPOINT`);
- the CRC-32 of all of the above;
- the encoded words of all blocks.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from ridelake.llm.common.ragged import Ragged
from ridelake.llm.tokens import rans

_SIGNATURE = b"RANS", 1
_HEADER = struct.Struct("<4s6I")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


def pack_frame(doc_ids: pa.Array, tokens: Ragged, table: rans.FrequencyTable) -> bytes:
    encoded = rans.encode(tokens.values, table)
    documents = np.empty(len(tokens), _DOCUMENT)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = tokens.lengths
    sizes = (
        len(documents),
        len(encoded.checkpoints),
        encoded.n_steps,
        len(encoded.words),
    )
    header = _HEADER.pack(*_SIGNATURE, table.checksum, *sizes)
    header += documents.tobytes() + encoded.checkpoints.tobytes()
    return header + _CHECKSUM.pack(zlib.crc32(header)) + encoded.words.tobytes()


def unpack_frame(frame: bytes, table: rans.FrequencyTable) -> tuple[pa.Array, Ragged]:
    """Decode a frame into document ids and tokens. Raises :class:`.rans.CorruptTokens`."""
    *format_fields, n_documents, n_blocks, n_steps, n_words = _HEADER.unpack_from(frame)
    if format_fields != [*_SIGNATURE, table.checksum]:
        raise rans.CorruptTokens("not a frame of this format and frequency table")
    checkpoints_offset = _HEADER.size + n_documents * _DOCUMENT.itemsize
    checksum_offset = checkpoints_offset + n_blocks * rans.CHECKPOINT.itemsize
    words_offset = checksum_offset + _CHECKSUM.size
    if frame[checksum_offset:words_offset] != _CHECKSUM.pack(
        zlib.crc32(frame[:checksum_offset])
    ):
        raise rans.CorruptTokens("the head of a frame is damaged")

    documents = np.frombuffer(frame, _DOCUMENT, n_documents, _HEADER.size)
    checkpoints = np.frombuffer(frame, rans.CHECKPOINT, n_blocks, checkpoints_offset)
    encoded = rans.CodedBlocks(
        n_steps, checkpoints, np.frombuffer(frame, "<u4", n_words, words_offset)
    )
    token_ids = rans.decode(encoded, table).ravel()[: documents["n_tokens"].sum()]
    doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
    return doc_ids, Ragged.of_lengths(token_ids, documents["n_tokens"])
