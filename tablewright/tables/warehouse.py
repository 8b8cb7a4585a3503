"""A database of tables and views, addressed by unqualified name."""

from __future__ import annotations

import atexit
import re
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tablewright.cluster import Folder
from tablewright.sqltext import quote
from tablewright.tables.catalog import Catalog, Relation, unique_backup_name
from tablewright.tables.publishing import (
    BASE,
    DEFERRED,
    PREVIOUS,
    READY,
    AUXILIARY_SUFFIXES,
    Publisher,
)

_PLACEHOLDER = re.compile(r"\{\{\s*(\w+)\s*\}\}")


def referenced_relations(query: str) -> list[str]:
    """Return the relation names that a query references as ``{{name}}``."""
    return _PLACEHOLDER.findall(query)


@dataclass(frozen=True)
class Warehouse:
    """A database of tables and views. Create one with :meth:`open` or :meth:`scratch`."""

    catalog: Catalog

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> Warehouse:
        """Open a database, creating it at ``location`` if it is not in the catalog.

        Without a metastore, tables written by earlier applications are restored from storage. Views
        store no data and are not restored; the next build recreates them. Interrupted swaps are
        resolved on open, so only open a warehouse while no other application is writing to it.
        """
        catalog = Catalog(spark, database, saves_definitions=not _has_metastore(spark))
        if not spark.catalog.databaseExists(quote(database)):
            default_location = (
                f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}.db"
            )
            database_dir = Folder(spark, location or default_location)
            if catalog.saves_definitions and database_dir.exists():
                _restore_catalog(catalog, database_dir)
            else:
                catalog.create(database_dir)
        auxiliary_names = (
            name for name in catalog.names() if name.endswith((PREVIOUS, READY, BASE))
        )
        for name in sorted({name.rpartition("__")[0] for name in auxiliary_names}):
            Publisher(catalog, name).finish_swaps()
        return cls(catalog)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """A new database under ``spark.checkpoint.dir``, which ends with the application."""
        catalog = Catalog(spark, f"scratch_{uuid.uuid4().hex}")
        catalog.create(Folder.scratch(spark))
        if _has_metastore(spark):
            atexit.register(_drop_scratch_database, catalog)
        return cls(catalog)

    @property
    def spark(self) -> SparkSession:
        return self.catalog.spark

    def in_session(self, spark: SparkSession) -> Warehouse:
        """Return this warehouse bound to another session of the same application."""
        return Warehouse(replace(self.catalog, spark=spark))

    def names(self) -> list[str]:
        """List the names of all relations, including auxiliary ones."""
        return self.catalog.names()

    def describe(self, name: str) -> Relation | None:
        """Return the relation's metadata, or None if it does not exist."""
        return self.publisher(name).describe()

    def read(self, name: str) -> DataFrame:
        """Read all rows, even after an interrupted write. Re-read the relation after each write."""
        return Publisher(self.catalog, name).read()

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL, resolving ``{{name}}`` placeholders to relations in this warehouse."""
        return self.spark.sql(self._resolved(query))

    def create_view(self, name: str, query: str) -> None:
        """Create a view from a :meth:`sql`-style query, replacing any relation of that name."""
        self.recover(name)
        self.publisher(name).replace_by_view(self._resolved(query))

    def recover(self, name: str) -> Relation | None:
        """Complete or roll back any interrupted write, and return the relation's metadata.

        Every write calls this first, and :meth:`read` does not require it. It is needed only when
        views or SQL reference the relation before its next write.
        """
        return self.publisher(name).recover()

    def refresh(self, name: str) -> None:
        """Invalidate this session's cache for a relation that another session wrote to."""
        for table in (name + BASE, name + DEFERRED, name):
            if self.catalog.exists(table):
                self.spark.catalog.refreshTable(self.catalog.qualified(table))

    def publisher(self, name: str) -> Publisher:
        if name.lower().endswith(AUXILIARY_SUFFIXES):
            raise ValueError(
                f"the name {name} has an ending that is reserved for side relations"
            )
        return Publisher(self.catalog, name)

    def _resolved(self, query: str) -> str:
        return _PLACEHOLDER.sub(lambda match: self.catalog.qualified(match[1]), query)


def _has_metastore(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def _restore_catalog(catalog: Catalog, database_dir: Folder) -> None:
    catalog.restore(database_dir)
    for name in database_dir.subfolders():
        if name.endswith(AUXILIARY_SUFFIXES) and not catalog.exists(name):
            # Most likely orphaned files from an interrupted drop of an auxiliary table.
            (database_dir / name).move_to(database_dir / unique_backup_name(name))


def _drop_scratch_database(catalog: Catalog) -> None:
    if SparkSession.getActiveSession():
        catalog.spark.sql(f"DROP DATABASE IF EXISTS {quote(catalog.database)} CASCADE")
