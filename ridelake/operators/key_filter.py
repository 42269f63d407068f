"""A Bloom filter for pre-filtering rows against a large key set without a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.storage.scratch import checkpoint

# With one row of two longs per word, the filter is always small enough to broadcast.
FILTER_WORDS = 900_001
# Offsets of the six-bit hash fields that each select one bit in a 64-bit word.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


class KeyBloomFilter:
    """A Bloom filter built eagerly from the 64-bit ``key_hash`` of ``keys``.

    Its size is bounded, so the false positive rate grows with the number of keys. There are no
    false negatives.
    """

    def __init__(self, keys: DataFrame, key_hash: Column) -> None:
        keys_by_word = keys.groupBy(_word(key_hash).alias("_word"))
        self._words = checkpoint(
            keys_by_word.agg(F.bit_or(_bits(key_hash)).alias("_bits"))
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        joined = df.join(
            F.broadcast(self._words), _word(key_hash) == F.col("_word"), "left"
        )
        mask = _bits(key_hash)
        is_candidate = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        candidates = joined.filter(is_candidate)
        unmatched = joined.filter(~is_candidate)
        return candidates.drop("_word", "_bits"), unmatched.drop("_word", "_bits")


def _word(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(FILTER_WORDS))


def _bits(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
