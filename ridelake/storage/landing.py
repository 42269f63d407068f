"""The landing zone: typed trips under ``raw/``, upserted by source file name.

A folder per source file would create millions of small objects, each needing its own commit.
Instead, a load writes all its files to one folder, ``raw/<load id>``, and the small manifest table
``landed_files`` maps each file name to the load holding its current version. Replacing that table
publishes the whole load atomically, including files that no longer contain any records.

Every change refreshes the ``external_trips`` view, which reads the landing zone in place.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ridelake.operators.joins import join_lookup
from ridelake.schema import (
    EXTRA_COLUMNS,
    EXTRA_COLUMNS_TYPE,
    LANDED_SCHEMA,
    TRIP_COLUMNS_WITH_SOURCE,
    START_DATE,
)
from ridelake.storage import files, sql_text
from ridelake.storage.scratch import checkpoint
from ridelake.storage.table import COMPRESSION
from ridelake.storage.version_log import is_write_at_or_before, new_write_id
from ridelake.storage.warehouse import View, Warehouse

EXTERNAL_TABLE = "external_trips"
VERSION_ORDER = ["delivered_at", "delivery_id"]

_FILE_METADATA_SCHEMA = (
    "source_file string, delivered_at timestamp_ntz, delivery_id long, "
    "from_folder boolean, load_id string"
)
_LANDED_SCHEMA_WITH_EXTRAS = StructType(
    [*LANDED_SCHEMA, StructField(EXTRA_COLUMNS, EXTRA_COLUMNS_TYPE)]
)


class LandingZone:
    """The landing zone of a warehouse.

    Load metadata is stored in the manifest's notes. ``loads`` records each load's number of
    ``files``, how many are ``in_use``, and a ``has_extras`` flag. ``copies`` records the ``folder``
    and number of ``files`` of each load rewritten by :meth:`shed_replaced_files`.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.landed_files = warehouse.table("landed_files")

    def publish(
        self,
        versions_df: DataFrame,
        parse_trips: Callable[[DataFrame], DataFrame],
        from_folder: bool = False,
    ) -> None:
        """Upsert the files in ``versions_df``, loading only the latest version of each.

        ``versions_df`` has the columns ``source_file``, ``delivered_at`` and ``delivery_id``. With
        ``from_folder``, it reflects a folder's current contents and wins regardless of timestamp.
        ``parse_trips`` receives the winning versions and returns their typed rows, so superseded
        deliveries are never parsed. If no incoming version wins, nothing is written.
        """
        load_id = self._new_id()
        latest_df = checkpoint(self._newest(versions_df, load_id, from_folder))
        files_in_use = dict(latest_df.groupBy("load_id").count().collect())
        if load_id in files_in_use:
            trips = parse_trips(
                latest_df.filter(F.col("load_id") == load_id).drop("load_id")
            )
            stats = {
                **self._loads(),
                load_id: self._write(trips, load_id, files_in_use[load_id]),
            }
            loads = {
                load: {**stats[load], "in_use": n} for load, n in files_in_use.items()
            }
            self.landed_files.replace(latest_df, loads=loads)
        self.expose()

    def compact(self, n_spared: int = 0) -> None:
        """Compact current rows into one load, skipping the ``n_spared`` loads with the most files.

        The merged loads can then be expired, and readers need no join to skip superseded files.
        """
        loads = self._loads()
        skipped = sorted(loads, key=lambda load: -loads[load]["in_use"])[:n_spared]
        if len(loads) - len(skipped) < 2:
            return
        load_id = self._new_id()
        n_files = sum(
            stats["in_use"] for load, stats in loads.items() if load not in skipped
        )
        compacted_stats = self._write(
            self.read(skipped, with_extras=True), load_id, n_files
        )
        load_id_col = F.when(
            F.col("load_id").isin(skipped), F.col("load_id")
        ).otherwise(load_id)
        self.landed_files.replace(
            self.landed_files.read().withColumn("load_id", load_id_col),
            loads={load_id: compacted_stats, **{load: loads[load] for load in skipped}},
        )
        self.expose()

    def expose(self) -> None:
        """Refresh the external table to reflect the landing zone's current contents."""
        query = self.as_sql(with_extras=self.has_extras())
        self.warehouse.publish_views(
            {EXTERNAL_TABLE: View.on(self.landed_files, query)}
        )

    def load_ids(self) -> list[str]:
        """Return the IDs of loads that hold the current version of at least one file."""
        return sorted(self._loads())

    def has_extras(self) -> bool:
        """Return whether any active load has values in columns outside the trip schema."""
        return any(stats.get("has_extras") for stats in self._loads().values())

    def read(
        self, excluded_loads: Collection[str] = (), with_extras: bool = False
    ) -> DataFrame:
        """Read the rows of each file's current version, with columns sorted by name."""
        return self.warehouse.spark.sql(self.as_sql(excluded_loads, with_extras))

    def current_files(self) -> DataFrame:
        """Return metadata for each file's current version, including empty files."""
        return self.landed_files.read_or_empty(
            StructType.fromDDL(_FILE_METADATA_SCHEMA)
        )

    def file_names(self, excluded_loads: Collection[str] = ()) -> DataFrame:
        """Return each ``source_file`` covered by :meth:`read`, including empty files."""
        included_df = self.current_files().filter(
            ~F.col("load_id").isin(list(excluded_loads))
        )
        return included_df.select("source_file")

    def read_with_delivery_ids(self) -> DataFrame:
        """Read the landed rows in table column order, each with its ``delivery_id``."""
        deliveries = self.current_files().select("source_file", "delivery_id")
        trips = self.read().select(*TRIP_COLUMNS_WITH_SOURCE, START_DATE)
        return join_lookup(trips, deliveries, ["source_file"])

    def as_sql(
        self, excluded_loads: Collection[str] = (), with_extras: bool = False
    ) -> str:
        """Build a query that reads the landing zone in place, for use in a catalog view.

        Only partially superseded loads need a join against the manifest.
        """
        schema = _LANDED_SCHEMA_WITH_EXTRAS if with_extras else LANDED_SCHEMA
        loads = {
            load: stats
            for load, stats in self._loads().items()
            if load not in excluded_loads
        }
        intact_loads = [
            load for load, stats in loads.items() if stats["in_use"] == stats["files"]
        ]
        partial_loads = [
            load for load, stats in loads.items() if stats["in_use"] < stats["files"]
        ]
        selects = [self._select(intact_loads, schema)] if intact_loads else []
        if partial_loads:
            selects.append(
                f"{self._select(partial_loads, schema)} LEFT SEMI JOIN ({self.landed_files.as_sql()})"
                " AS files USING (source_file, load_id)"
            )
        return " UNION ALL ".join(selects) or sql_text.select_empty(schema)

    def partly_replaced(self, min_version: int) -> dict[str, str]:
        """Return paths, by load ID, of loads storing files superseded as of ``min_version``."""
        copies = self._note("copies")
        return {
            load: self._path(_get_load_folder(load, copies))
            for load, stats in self._note("loads", min_version).items()
            if stats["in_use"] < copies.get(load, stats)["files"]
        }

    def shed_replaced_files(self, min_version: int) -> None:
        """Rewrite each :meth:`partly_replaced` load to a new folder, dropping superseded files."""
        if not (to_rewrite := self.partly_replaced(min_version)):
            return
        active_files_df = self.landed_files.read(as_of=min_version).select(
            "source_file", "load_id"
        )
        snapshot = self._note("loads", min_version)
        loads = self._loads()
        copies = self._note("copies")
        for load, path in to_rewrite.items():
            copies[load] = {
                "folder": f"{load}.{self._new_id()}",
                "files": snapshot[load]["in_use"],
            }
            stored_df = self.warehouse.spark.read.parquet(path)
            retained_df = join_lookup(
                stored_df, active_files_df, active_files_df.columns, "left_semi"
            )
            self._store(retained_df, copies[load]["folder"])
            if load in loads:
                loads[load]["files"] = copies[load]["files"]
        self.landed_files.annotate(loads=loads, copies=copies)

    def unused_folders(
        self, min_version: int | None = None, rewrite_version: int | None = None
    ) -> list[str]:
        """List load folders unreferenced from ``min_version`` onward, including aborted loads.

        Also lists the former folders of loads rewritten as of ``rewrite_version``. Both arguments
        default to the latest version.
        """
        latest = self.landed_files.versions.newest()
        min_version, rewrite_version = (
            latest if v is None else v for v in (min_version, rewrite_version)
        )
        loads = self._note("loads", min_version)
        copies = self._note("copies", rewrite_version)

        def is_unused(folder: str) -> bool:
            load = folder.partition(".")[0]
            write_id = folder.rpartition(".")[2]
            if is_write_at_or_before(load, min_version) and load not in loads:
                return is_write_at_or_before(write_id, latest)
            return folder != _get_load_folder(load, copies) and is_write_at_or_before(
                write_id, rewrite_version
            )

        folders = files.list_entry_names(
            self.warehouse.spark, self.warehouse.path("raw")
        )
        return [self._path(folder) for folder in folders if is_unused(folder)]

    def _write(self, trips: DataFrame, load_id: str, n_files: int) -> dict:
        """Write a new load and return its entry for the ``loads`` metadata."""
        may_have_extras = EXTRA_COLUMNS in trips.columns
        if not may_have_extras:
            trips = trips.withColumn(
                EXTRA_COLUMNS, F.lit(None).cast(EXTRA_COLUMNS_TYPE)
            )
        load_df = trips.select(
            *_LANDED_SCHEMA_WITH_EXTRAS.names, F.lit(load_id).alias("load_id")
        )
        stored_df = self._store(load_df.select(*sorted(load_df.columns)), load_id)
        has_extras = (
            may_have_extras and not stored_df.dropna(subset=EXTRA_COLUMNS).isEmpty()
        )
        return {"files": n_files, "in_use": n_files, "has_extras": has_extras}

    def _store(self, df: DataFrame, folder: str) -> DataFrame:
        self.warehouse.own_folders.add(self._path(folder))
        df.write.parquet(self._path(folder), compression=COMPRESSION)
        return self.warehouse.spark.read.schema(df.schema).parquet(self._path(folder))

    def _new_id(self) -> str:
        return new_write_id(self.landed_files.versions.newest() + 1)

    def _path(self, folder: str) -> str:
        return self.warehouse.path(f"raw/{folder}")

    def _loads(self) -> dict[str, dict]:
        return self._note("loads")

    def _note(self, key: str, version: int | None = None) -> dict[str, dict]:
        log = self.landed_files.versions
        return (
            log.read(log.newest() if version is None else version)
            .get("notes", {})
            .get(key, {})
        )

    def _select(self, load_ids: list[str], schema: StructType) -> str:
        copies = self._note("copies")
        folders = ",".join(sorted(_get_load_folder(load, copies) for load in load_ids))
        return sql_text.select_parquet(schema, self._path("{" + folders + "}"))

    def _newest(
        self, versions_df: DataFrame, load_id: str, from_folder: bool
    ) -> DataFrame:
        """Return each file's latest version. Versions that are already landed keep their load ID."""
        origin_cols = {"from_folder": F.lit(from_folder), "load_id": F.lit(load_id)}
        incoming_df = versions_df.select("source_file", *VERSION_ORDER).withColumns(
            origin_cols
        )
        is_landed = F.col("load_id") != load_id
        precedence = F.struct(
            ~is_landed & F.lit(from_folder), *VERSION_ORDER, is_landed, *origin_cols
        )
        return (
            self.current_files()
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy("source_file")
            .agg(F.max(precedence).alias("newest"))
            .select(
                "source_file",
                *(f"newest.{name}" for name in (*VERSION_ORDER, *origin_cols)),
            )
        )


def _get_load_folder(load_id: str, copies: dict[str, dict]) -> str:
    return copies[load_id]["folder"] if load_id in copies else load_id
