"""A versioned Parquet table with atomic commits and snapshot reads.

Overwriting a folder in place destroys the old table before the new one exists, and cannot read
from the table it replaces. Instead, every write goes to a new folder and is committed by a small
version file that lists the table's folders::

    <location>/write=<id>/started_at_date=2025-01-31/part-....parquet
    <location>/_versions/00000007.json

A job that fails before the commit leaves the table unchanged. Writes never delete files; see
:mod:`ridelake.storage.expiry`. Each table supports only one writer at a time.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.operators.joins import Lookup, join_lookup
from ridelake.session import ADAPTIVE_EXECUTION, batched_listing
from ridelake.storage import files, sql_text
from ridelake.storage.scratch import get_parquet_options
from ridelake.storage.version_log import VersionLog, is_write_at_or_before, new_write_id

# Unlike Snappy, zstd also compresses unique values such as ride IDs and timestamps.
COMPRESSION = "zstd"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    written_at: float = 0

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return self.folders
        return [
            folder
            for folder in self.folders
            if _get_partition_name(folder) in partitions
        ]

    def folders_outside(self, partitions: Collection[str]) -> list[str]:
        return [
            folder
            for folder in self.folders
            if _get_partition_name(folder) not in partitions
        ]


@dataclass(frozen=True)
class StoredTable:
    """A table at ``location``, optionally partitioned by a date or a short label.

    With ``cluster_by``, each file in a partition holds one sorted range of that column. Tables
    with few partitions can disable ``rebalance``, the shuffle that prevents every task from
    writing to every partition.

    Keyword arguments to the write methods are committed atomically with the data as metadata
    (:attr:`notes`), so a job can record its progress together with its output. Every folder that a
    write creates is added to ``own_folders``.
    """

    spark: SparkSession
    location: str
    partition_by: str | None = None
    cluster_by: str | None = None
    rebalance: bool = True
    own_folders: set[str] = field(default_factory=set, compare=False, repr=False)

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    @property
    def versions(self) -> VersionLog:
        return VersionLog(self.spark, self.location)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.versions.has(1)

    @property
    def notes(self) -> dict[str, Any]:
        """The latest committed value of each metadata key."""
        return self._current().notes

    def read(
        self, partitions: Collection[str] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or ``partitions``, at version ``as_of`` or the latest."""
        version = self._written() if as_of is None else self._version(as_of)
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{self.location}/{folder}" for folder in version.folders_of(partitions)
        ]
        if not paths:
            return self.spark.sql(sql_text.select_empty(schema))
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        with batched_listing(self.spark):
            return reader.parquet(*paths).select(*schema.names)

    def writes_per_partition(self) -> Counter[str]:
        """Count the writes that added files to each partition since it was last overwritten."""
        return Counter(map(_get_partition_name, self._current().folders))

    def read_or_empty(
        self, schema: StructType, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            self.read(partitions)
            if self.exists()
            else self.spark.sql(sql_text.select_empty(schema))
        )

    def unseen(
        self, df: DataFrame, keys: Sequence[str], arrival_col: str | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not yet in the table.

        For rows with file contents, pass the arrival timestamp column as ``arrival_col``. New rows
        are then found without reading the contents, and the source can skip all earlier rows.
        """
        if not self.exists():
            return df
        if arrival_col is None:
            return join_lookup(
                df, self.read().select(*keys).distinct(), keys, "left_anti"
            )
        new_keys = Lookup(self.unseen(df.select(*keys, arrival_col), keys), keys)
        min_arrival = new_keys.table.agg(F.min(arrival_col).cast("string")).first()[0]
        recent_df = df.filter(
            F.col(arrival_col) >= F.lit(min_arrival).cast("timestamp_ntz")
        )
        return new_keys.join(recent_df, "left_semi")

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``, as strings."""
        value = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
        )
        return {row[0] for row in df.select(value).distinct().collect()}

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``df``."""
        self.prepare_replacement(df, **metadata)()

    def prepare_replacement(self, df: DataFrame, **metadata: Any) -> Callable[[], None]:
        """Stage ``df`` as a full overwrite and return a function that commits it."""
        return self._prepare(self._lay_out(df), self._current(), [], metadata)

    def annotate(self, **metadata: Any) -> None:
        """Commit a metadata-only update."""
        base = self._written()
        self._commit(base, base.schema, base.folders, metadata)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append ``df``, which must match the table's schema."""
        base = self._current()
        self._write(self._lay_out(df), base, base.folders, metadata)

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any that receive no rows."""
        base = self._current()
        self._write(self._lay_out(df), base, base.folders_outside(partitions), {})

    def replace_matches(
        self, keys: Lookup, df: DataFrame, partitions: Collection[str], **metadata: Any
    ) -> None:
        """Upsert atomically: delete the rows in ``partitions`` matching ``keys`` and insert ``df``.

        Retained rows are already partitioned, so they are copied without a shuffle where possible.
        If ``keys`` is too large to broadcast, only candidate matches are shuffled for the join.
        """
        if keys.moves_rows:
            candidates_df, retained_df = keys.split(self.read(partitions))
            df = keys.join(candidates_df, "left_anti").unionByName(df)
        else:
            retained_df = keys.join(self.read(partitions), "left_anti")
        if self.cluster_by:
            output_df = self._lay_out(retained_df.unionByName(df))
        else:
            output_df = retained_df.unionByName(self._lay_out(df))
        base = self._current()
        self._write(output_df, base, base.folders_outside(partitions), metadata)

    def unused_folders(self, min_version: int | None = None) -> list[str]:
        """List write and partition folders unreferenced from ``min_version`` onward.

        ``min_version`` defaults to the latest version.
        """
        version = self._current() if min_version is None else self._version(min_version)
        used = set(version.folders)
        used_writes = {name.split("/")[0] for name in version.folders}
        unused = []
        for write_folder in files.list_entry_names(self.spark, self.location):
            if not is_write_at_or_before(
                write_folder.partition("write=")[2], version.number
            ):
                continue
            if write_folder not in used_writes:
                unused.append(write_folder)
            elif write_folder not in used:
                unused += [
                    name
                    for name in self._partition_folders(write_folder)
                    if name not in used
                ]
        return [f"{self.location}/{name}" for name in unused]

    def as_sql(self, partitions: Collection[str] | None = None) -> str:
        """Build the SQL equivalent of :meth:`read`, for use in a catalog view."""
        version = self._written()
        schema = StructType.fromJson(version.schema)
        partitions_by_write = defaultdict(list)
        for folder in version.folders_of(partitions):
            partitions_by_write[folder.split("/")[0]].append(
                _get_partition_name(folder)
            )
        selects = []
        for write_folder, active_partitions in partitions_by_write.items():
            select = sql_text.select_parquet(schema, f"{self.location}/{write_folder}")
            if self.partition_by:
                expr = f"coalesce(CAST({self.partition_by} AS STRING), '{_NULL_PARTITION}')"
                select += f" WHERE {expr} IN ({', '.join(map(sql_text.literal, active_partitions))})"
            selects.append(select)
        return " UNION ALL ".join(selects) or sql_text.select_empty(schema)

    def _version(self, number: int) -> _TableVersion:
        return _TableVersion(**self.versions.read(number))

    def _current(self) -> _TableVersion:
        return self._version(self.versions.newest())

    def _written(self) -> _TableVersion:
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.location}")
        return version

    def _write(
        self,
        df: DataFrame,
        base: _TableVersion,
        retained_folders: list[str],
        metadata: dict,
    ) -> None:
        self._prepare(df, base, retained_folders, metadata)()

    def _prepare(
        self,
        df: DataFrame,
        base: _TableVersion,
        retained_folders: list[str],
        metadata: dict,
    ) -> Callable[[], None]:
        schema = df.schema.jsonValue()
        if retained_folders and _get_column_types(schema) != _get_column_types(
            base.schema
        ):
            raise ValueError(f"the new rows do not have the columns of {self.location}")
        write_folder = f"write={new_write_id(base.number + 1)}"
        self.own_folders.add(f"{self.location}/{write_folder}")
        writer = df.write.options(compression=COMPRESSION, **get_parquet_options(df))
        writer.parquet(f"{self.location}/{write_folder}", partitionBy=self.partition_by)
        new_folders = (
            self._partition_folders(write_folder)
            if self.partition_by
            else [write_folder]
        )
        self.own_folders.update(f"{self.location}/{folder}" for folder in new_folders)
        return partial(
            self._commit, base, schema, retained_folders + new_folders, metadata
        )

    def _commit(
        self, base: _TableVersion, schema: dict, folders: list[str], metadata: dict
    ) -> None:
        version = _TableVersion(
            base.number + 1, schema, folders, {**base.notes, **metadata}
        )
        self.versions.write(version.number, vars(version))

    def _partition_folders(self, write_folder: str) -> list[str]:
        names = files.list_entry_names(self.spark, f"{self.location}/{write_folder}")
        return [f"{write_folder}/{name}" for name in names if "=" in name]

    def _lay_out(self, df: DataFrame) -> DataFrame:
        """Repartition so each partition's file count scales with its size, even under skew."""
        sort_cols = [name for name in (self.partition_by, self.cluster_by) if name]
        if not (sort_cols and self.rebalance):
            return df
        if (
            not self.cluster_by
            and df.sparkSession.conf.get(ADAPTIVE_EXECUTION) == "true"
        ):
            return df.hint("rebalance", self.partition_by)
        # Salt with the input partition ID so that a hot key spans several files.
        salted_df = df.withColumn("_input", F.spark_partition_id())
        salted_df = salted_df.repartitionByRange(*sort_cols, "_input").drop("_input")
        return salted_df.sortWithinPartitions(*sort_cols)


def _get_partition_name(folder: str) -> str:
    """Return a folder's partition value, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def _get_column_types(schema: dict) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(schema)
    }
