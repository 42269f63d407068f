"""Null-safe equi-joins that handle skewed join keys."""

import json
from collections.abc import Callable, Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridelake.operators.key_filter import KeyBloomFilter
from ridelake.storage.scratch import checkpoint

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_TASK = 2_000_000

# Only the most frequent keys are salted. Any other key holds at most 1 / _MAX_SALTED_KEYS of the
# rows. At 16 bytes per key, the list is always small enough to broadcast.
_MAX_SALTED_KEYS = 100_000
_SKEWED_KEYS_TYPE = "array<struct<_key_hash: long, _salts: long>>"
_SAMPLES_PER_TASK = 200
_BYTES_PER_ROW, _BYTES_PER_COLUMN = 40, 16

JoinFunction = Callable[..., DataFrame]


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


class Lookup:
    """A lookup table with few rows per key, prepared for joins with large, skewed DataFrames.

    The table is materialised eagerly to estimate its size. A small table is broadcast to avoid a
    shuffle. Otherwise both sides are shuffled, with skewed keys salted across several tasks. A semi
    join then shuffles only the rows that :meth:`split` cannot rule out.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = checkpoint(table)
        self.keys = keys
        self._join = _choose_join_by_size(_estimate_size_bytes(self.table))
        self.moves_rows = self._join is salted_join

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` (left) to this table (right), with the semantics of :func:`join_on`."""
        if self.moves_rows and how == "left_semi":
            rows, _ = self.split(rows)
        return self._join(rows, self.table, self.keys, how)

    def unsalted(self) -> "Lookup":
        """Return a copy that skips skew detection and salting, for inputs with unique join keys."""
        lookup = copy(self)
        if self.moves_rows:
            lookup._join = join_on
        return lookup

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches without shuffling them."""
        if rows.select(*self.keys).dtypes != self.table.select(*self.keys).dtypes:
            # Skip the Bloom filter: equal values of different types have different hashes.
            return rows, rows.limit(0)
        return self._filter.split(rows, F.xxhash64(*self.keys))

    @cached_property
    def _filter(self) -> KeyBloomFilter:
        return KeyBloomFilter(self.table, F.xxhash64(*self.keys))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a single-use :class:`Lookup`."""
    return Lookup(lookup, keys).join(rows, how)


def choose_lookup_join(ids: DataFrame, n_columns: int) -> JoinFunction:
    """Choose a join strategy once, instead of calling :func:`join_lookup` in every iteration.

    Each lookup must have at most one row per id in the single-column ``ids``, and at most
    ``n_columns`` columns, each holding such an id or a number.
    """
    id_bytes = F.octet_length(F.col(ids.columns[0]).cast("string"))
    n_rows, max_id_bytes = ids.agg(F.count("*"), F.max(id_bytes)).first()
    return _choose_join_by_size(
        n_rows
        * (_BYTES_PER_ROW + n_columns * (_BYTES_PER_COLUMN + (max_id_bytes or 0)))
    )


def _estimate_size_bytes(rows: DataFrame) -> float:
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_COLUMN * len(rows.columns)).cast(
        "long"
    )
    for name, dtype in rows.dtypes:
        if dtype.startswith(("array", "map", "struct")):
            return float("inf")
        if dtype in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(name))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _choose_join_by_size(lookup_bytes: float) -> JoinFunction:
    return _broadcast_join if lookup_bytes <= BROADCAST_BYTES else salted_join


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    return join_on(rows, F.broadcast(lookup), keys, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Run :func:`join_on` with a ``lookup`` of any size, salting the skewed keys of ``rows``.

    Pass ``key_source`` to detect skew on a DataFrame that has the same keys but is cheaper to scan.
    For wide rows, set ``rows_per_task`` below the default ``ROWS_PER_TASK``.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    sample_source = rows if key_source is None else key_source
    skewed_keys = _find_skewed_keys(
        sample_source, key_hash, rows_per_task or ROWS_PER_TASK
    )
    if not skewed_keys:
        return join_on(rows, lookup, keys, how)
    skewed_keys_array = F.from_json(
        F.lit(json.dumps([row.asDict() for row in skewed_keys])), _SKEWED_KEYS_TYPE
    )
    skewed_keys_df = rows.sparkSession.range(1).select(F.inline(skewed_keys_array))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(
            F.broadcast(skewed_keys_df), "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    # Salt by input partition id: unlike a random number it is stable across task retries, and
    # unlike a row hash it also distributes exact duplicates.
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt(rows, F.pmod(F.spark_partition_id(), n_salts))
    salted_lookup = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return join_on(salted_rows, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_skewed_keys(
    rows: DataFrame, key_hash: Column, rows_per_task: int
) -> list[Row]:
    """Return the hash of each skewed key and the number of salt buckets it needs.

    A few hundred samples per task reliably detect any key that fills a task, so rare keys need not
    be counted. The estimate only affects load balancing: every row still takes part in the join.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample = rows.sample(fraction, seed=0)
    # Check whether the whole input fits in one task. This reads no columns and stops early.
    if len(sample.select().take(_SAMPLES_PER_TASK + 1)) <= fraction * rows_per_task:
        return []
    return (
        sample.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / (fraction * rows_per_task)).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
        .collect()
    )
