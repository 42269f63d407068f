"""Static range asymmetric numeral system (rANS) coding of token ids (Duda, 2013; Giesen, 2014).

Ids are split into independently decodable blocks. Within a block they are interleaved across
:data:`LANES` coders, which share one stream of 32-bit words. Each step is vectorized over all lanes
of all blocks, so one NumPy operation processes a thousand ids or more.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ridelake.llm.common.ragged import prefix_sums

BLOCK_TOKENS = 1 << 15
LANES = 32

# The initial decoder state for a block, and the expected CRC-32 of its decoded ids.
CHECKPOINT = np.dtype(
    [("first_word", "<i8"), ("states", "<i8", LANES), ("checksum", "<u4")]
)

_SCALE_BITS = 20
_SLOTS = 1 << _SCALE_BITS
# Renormalization keeps each coder's state between 2**31 and 2**63.
_STATE_LOWER_BOUND = 1 << 31


class CorruptTokens(ValueError):
    """Raised when stored token ids fail checksum or format validation."""


class FrequencyTable:
    """Token frequencies, normalized to a total of ``2 ** 20`` slots."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.int64)
        self.first_slots = prefix_sums(self.frequencies)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate one slot to each observed id and the rest in proportion to the counts."""
        is_present = counts > 0
        n_free_slots = _SLOTS - int(is_present.sum())
        if n_free_slots < 0:
            raise ValueError(f"at most {_SLOTS} different ids can be coded")
        cumulative_slots = np.rint(
            prefix_sums(counts) / max(1, counts.sum()) * n_free_slots
        )
        return cls(is_present + np.diff(cumulative_slots))

    @classmethod
    def from_bytes(cls, content: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(content, "<u4"))

    def to_bytes(self) -> bytes:
        return self.frequencies.astype("<u4").tobytes()

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.to_bytes())

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.int32), self.frequencies
        )


@dataclass(frozen=True)
class CodedBlocks:
    """Encoded blocks of ``n_steps * LANES`` ids each. The last is padded with the final id."""

    n_steps: int
    checkpoints: np.ndarray
    words: np.ndarray


def encode(ids: np.ndarray, table: FrequencyTable) -> CodedBlocks:
    """Encode a non-empty array of ids. rANS is LIFO, so ids are processed in reverse order."""
    n_blocks = -(-len(ids) // BLOCK_TOKENS)
    n_steps = -(-len(ids) // (n_blocks * LANES))
    blocks = np.pad(
        ids.astype("<i4"), (0, n_blocks * n_steps * LANES - len(ids)), "edge"
    )
    blocks = blocks.reshape(n_blocks, n_steps, LANES)

    states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND)
    words = np.empty(blocks.shape, "<u4")
    emit_mask = np.empty(blocks.shape, bool)
    for step in reversed(range(n_steps)):
        symbols = blocks[:, step].astype(np.intp)
        frequencies = table.frequencies.take(symbols)
        if not frequencies.all():
            raise ValueError("an id is missing from the frequency table")
        emit_mask[:, step] = needs_renorm = states >> (63 - _SCALE_BITS) >= frequencies
        words[:, step] = states
        quotients, remainders = np.divmod(
            np.where(needs_renorm, states >> 32, states), frequencies
        )
        states = (
            (quotients << _SCALE_BITS) + remainders + table.first_slots.take(symbols)
        )

    checkpoints = np.empty(n_blocks, CHECKPOINT)
    checkpoints["first_word"] = prefix_sums(
        [np.count_nonzero(mask) for mask in emit_mask]
    )[:-1]
    checkpoints["states"] = states
    checkpoints["checksum"] = [zlib.crc32(block) for block in blocks]
    return CodedBlocks(n_steps, checkpoints, np.compress(emit_mask.ravel(), words))


def decode(
    encoded: CodedBlocks, table: FrequencyTable, block_slice: slice = slice(None)
) -> np.ndarray:
    """Decode the selected blocks into one row of ids each, or raise :class:`CorruptTokens`."""
    checkpoints = encoded.checkpoints[block_slice]
    blocks = np.empty((len(checkpoints), encoded.n_steps, LANES), "<i4")
    states = checkpoints["states"].copy()
    last_read = checkpoints["first_word"][:, None] - 1
    words = np.append(encoded.words, np.uint32(0))
    for step in range(encoded.n_steps):
        slots = states & (_SLOTS - 1)
        blocks[:, step] = symbols = table.id_of_slot.take(slots).astype(np.intp)
        states = table.frequencies.take(symbols) * (states >> _SCALE_BITS)
        states += slots - table.first_slots.take(symbols)
        needs_renorm = states < _STATE_LOWER_BOUND
        offsets = last_read + needs_renorm.cumsum(axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(offsets, mode="clip"), states
        )
        last_read = offsets[:, -1:]

    checksums = [zlib.crc32(block) for block in blocks]
    if (states != _STATE_LOWER_BOUND).any() or checksums != checkpoints[
        "checksum"
    ].tolist():
        raise CorruptTokens("a block does not decode to the ids that were written")
    return blocks.reshape(len(checkpoints), -1)
