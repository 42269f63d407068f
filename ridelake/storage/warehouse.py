"""The warehouse where jobs store tables and publish views.

View definitions are persisted in the warehouse itself, under ``_names``. They therefore outlive
the session regardless of its catalog, and several can be updated atomically.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake.session import batched_listing, run_concurrently
from ridelake.storage import files, sql_text
from ridelake.storage.scratch import new_scratch_folder
from ridelake.storage.table import StoredTable
from ridelake.storage.version_log import VersionLog

DEFAULT_DATABASE = "ridelake"

_naming_lock = Lock()


@dataclass(frozen=True)
class View:
    """A view definition: a query, plus the stored ``table`` and ``version`` it reads, if any."""

    query: str
    table: str | None = None
    version: int = 0

    @classmethod
    def on(cls, table: StoredTable, query: str | None = None) -> "View":
        """Create a view on the current version of ``table``, selecting all rows by default."""
        return cls(query or table.as_sql(), table.name, table.versions.newest())


class Warehouse:
    """A root folder for tables and a catalog database for the views that expose them.

    ``own_folders`` tracks the data folders written through this instance.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = database
        self.own_folders: set[str] = set()
        self._names = VersionLog(spark, self.path("_names"))

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse for a one-off run, isolated from production data and views."""
        return cls(
            spark,
            new_scratch_folder(spark, label),
            f"{DEFAULT_DATABASE}_scratch_{label}",
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, **layout: Any) -> StoredTable:
        """Return the :class:`StoredTable` ``name`` with the given ``layout``. It need not exist."""
        return StoredTable(
            self.spark, self.path(name), own_folders=self.own_folders, **layout
        )

    def tables(self) -> list[StoredTable]:
        """List all tables that have a committed version."""
        names = [
            name
            for name in files.list_entry_names(self.spark, self.root)
            if name[0].isalpha()
        ]
        return [table for table in map(self.table, names) if table.exists()]

    def publish_table(self, name: str, df: DataFrame) -> StoredTable:
        """Overwrite the table ``name`` with ``df`` and refresh the view of the same name."""
        table = self.table(name)
        self.replace_together({table: df})
        return table

    def replace_together(self, df_by_table: Mapping[StoredTable, DataFrame]) -> None:
        """Overwrite tables concurrently, then switch their views atomically if all succeed."""
        writes = [
            partial(table.prepare_replacement, df) for table, df in df_by_table.items()
        ]
        for commit in run_concurrently(self.spark, *writes):
            commit()
        self.publish(*df_by_table)

    def publish(self, *tables: StoredTable) -> None:
        """Point each table's view at its current version, skipping tables that do not exist."""
        self.publish_views(
            {table.name: View.on(table) for table in tables if table.exists()}
        )

    def publish_views(self, views: Mapping[str, View]) -> None:
        """Persist view definitions in the warehouse, then register them in the session catalog."""
        with _naming_lock:
            changed = self._record(views)
        stale_views = {
            name: view
            for name, view in views.items()
            if name in changed
            or not self.spark.catalog.tableExists(self.catalog_name(name))
        }
        self._create_views(stale_views)

    def publish_external_table(
        self, name: str, schema: StructType, location: str
    ) -> None:
        """Publish a view that reads external Parquet files in place."""
        query = sql_text.select_parquet(
            schema, files.qualify_path(self.spark, location)
        )
        self.publish_views({name: View(query)})

    def views(self) -> dict[str, View]:
        """Return the current definition of every view published to this warehouse by any job."""
        return self._views_in(self._names.newest())

    def view(self, name: str) -> DataFrame:
        """Read a published view. Works in any session."""
        with batched_listing(self.spark):
            return self.spark.sql(self.views()[name].query)

    def attach(self) -> None:
        """Register all published views in the catalog so a new session can query them with SQL."""
        self._create_views(self.views())

    def catalog_name(self, name: str) -> str:
        """Return the quoted, fully qualified name of a view."""
        return f"{sql_text.quote_identifier(self.database)}.{sql_text.quote_identifier(name)}"

    def _views_in(self, version: int) -> dict[str, View]:
        definitions = self._names.read(version).get("views", {})
        return {name: View(**view) for name, view in definitions.items()}

    def _record(self, views: Mapping[str, View]) -> set[str]:
        """Commit view definitions and return the names that changed.

        Retries on conflict, since jobs on other tables may be publishing concurrently.
        """
        version = self._names.newest()
        existing = self._views_in(version)
        changed = {name for name, view in views.items() if existing.get(name) != view}
        if changed:
            merged = {
                name: asdict(view) for name, view in {**existing, **views}.items()
            }
            try:
                self._names.write(version + 1, {"views": merged})
            except FileExistsError:
                return self._record(views)
        return changed

    def _create_views(self, views: Mapping[str, View]) -> None:
        if not views:
            return
        database = sql_text.quote_identifier(self.database)
        location = sql_text.literal(self.path("catalog"))
        statements = [
            f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {view.query}"
            for name, view in views.items()
        ]
        with batched_listing(self.spark):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
            run_concurrently(
                self.spark, *[partial(self.spark.sql, ddl) for ddl in statements]
            )
