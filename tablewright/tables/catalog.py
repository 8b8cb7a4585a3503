"""Wrappers for the DDL and metadata commands run against Spark's catalog."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tablewright.cluster import Folder, run_catalog_command
from tablewright.operators.schemas import type_sql
from tablewright.sqltext import column_list_sql, literal, quote

# Store the key by column position, because Spark redacts properties that contain "token".
_KEY_PROPERTY = "tablewright.key_positions"
_LAYOUT_PROPERTY = "tablewright.layout"
_OVERLAY_PROPERTY = "tablewright.overlay"
_DEFINITION_FILE = "_definition.sql"
_ADDED_COLUMNS_FILE = "_columns_after_{}.sql"
# Each partition has two possible locations, so new data can be written while the old is in use.
_ALTERNATE_LOCATION_DIR = "spare"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NEEDS_URI_ESCAPES = re.compile(r'[\s%?#\[\]{}<>"^`|\\]')

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StorageSpec:
    """A table's physical layout: primary key, partitioning and bucketing."""

    key: tuple[str, ...] = ()
    layout: str = "none"
    partition_column: str | None = None
    buckets: int | None = None
    bucket_by: tuple[str, ...] = ()

    def folder(self, partition: object) -> str:
        """Return the directory name for a partition value (an integer, a date or None)."""
        return f"{self.partition_column}={_HIVE_DEFAULT_PARTITION if partition is None else partition}"

    def definition(self, schema: StructType) -> str:
        """Build the DDL that follows the table name in ``CREATE TABLE``."""
        clauses = [f"({_columns_sql(schema)}) USING parquet"]
        if self.partition_column:
            clauses.append(f"PARTITIONED BY ({quote(self.partition_column)})")
        if self.buckets:
            bucket_columns = column_list_sql(self.bucket_by)
            clauses.append(
                f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self.buckets} BUCKETS"
            )
        properties = {
            _KEY_PROPERTY: json.dumps(
                [schema.names.index(column) for column in self.key]
            ),
            _LAYOUT_PROPERTY: self.layout,
        }
        pairs = (
            f"{literal(name)} = {literal(value)}" for name, value in properties.items()
        )
        return "\n".join([*clauses, f"TBLPROPERTIES ({', '.join(pairs)})"])


@dataclass(frozen=True)
class Relation:
    """Catalog metadata for a table or view.

    Attributes:
        kind: ``table`` or ``view``.
        storage: Set for tables written by this library.
        has_deferred_rows: Whether the table is currently a merge-on-read view that applies
            deferred upserts to its base table.
    """

    kind: str
    location: str | None = None
    storage: StorageSpec | None = None
    has_deferred_rows: bool = False


@dataclass(frozen=True)
class Catalog:
    """Catalog operations scoped to a single database.

    Attributes:
        saves_definitions: Whether to persist each table's DDL in its directory for :meth:`restore`.
            Spark's default in-memory catalog is lost when the application ends.
    """

    spark: SparkSession
    database: str
    saves_definitions: bool = False

    def create(self, folder: Folder) -> None:
        self.spark.sql(
            f"CREATE DATABASE {quote(self.database)} LOCATION {literal(folder.uri)}"
        )

    def restore(self, folder: Folder) -> None:
        """Register the database and all tables with saved DDL, without modifying their files.

        Spark can only create a managed table in an empty location, so everything is created in a
        scratch directory first and then pointed at its actual location.
        """
        self.create(Folder.scratch(self.spark))
        for name in folder.subfolders():
            if ddl := (folder / name).read_text(_DEFINITION_FILE):
                table = self.qualified(name)
                self.spark.sql(f"CREATE TABLE {table} {ddl}")
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION {literal((folder / name).uri)}"
                )
                while columns_ddl := (folder / name).read_text(
                    self._next_columns_file(name)
                ):
                    self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns_ddl})")
                if column := self.entry(name).storage.partition_column:
                    # Register partitions explicitly: those recovered by Spark are not updated when
                    # the table is renamed.
                    for parent_dir in (
                        folder / name,
                        folder / name / _ALTERNATE_LOCATION_DIR,
                    ):
                        partitions = (
                            subdir
                            for subdir in parent_dir.subfolders()
                            if subdir.startswith(f"{column}=")
                        )
                        self.point_partitions(
                            name, {subdir: parent_dir / subdir for subdir in partitions}
                        )
                    self.measure(name)
        self.spark.sql(
            f"ALTER DATABASE {quote(self.database)} SET LOCATION {literal(folder.uri)}"
        )

    @property
    def location(self) -> str:
        return self.spark.catalog.getDatabase(quote(self.database)).locationUri

    def qualified(self, name: str) -> str:
        return f"{quote(self.database)}.{quote(name)}"

    def names(self) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN {quote(self.database)}").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def entry(self, name: str) -> Relation | None:
        if not self.exists(name):
            return None
        metadata_json = run_catalog_command(
            self.spark, f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        )
        metadata = json.loads(metadata_json)
        properties = metadata.get("table_properties", {})
        if metadata["type"] == "VIEW":
            return Relation("view", has_deferred_rows=_OVERLAY_PROPERTY in properties)
        if _KEY_PROPERTY not in properties:
            return Relation("table", metadata.get("location"))
        storage = StorageSpec(
            key=tuple(
                metadata["columns"][index]["name"]
                for index in json.loads(properties[_KEY_PROPERTY])
            ),
            layout=properties[_LAYOUT_PROPERTY],
            partition_column=metadata.get("partition_columns", [None])[0],
            buckets=metadata.get("num_buckets"),
            bucket_by=tuple(metadata.get("bucket_columns", ())),
        )
        return Relation("table", metadata["location"], storage)

    def create_view(self, name: str, query: str, is_overlay: bool = False) -> None:
        properties_sql = (
            f"TBLPROPERTIES ('{_OVERLAY_PROPERTY}' = 'true')" if is_overlay else ""
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} {properties_sql} AS {query}"
        )

    def create_table(self, name: str, df: DataFrame, storage: StorageSpec) -> None:
        """Write ``df`` to a new table without repartitioning, dropping the table on failure.

        The table is created empty first, so a failed write leaves no orphaned files.
        """
        # Spark loses track of partitions when renaming a table whose path needs URI escaping.
        if storage.partition_column and _NEEDS_URI_ESCAPES.search(self.location):
            raise ValueError(
                f"partitioned tables need a plainer path than {self.location}"
            )
        ddl = storage.definition(df.schema)
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} {ddl}")
        try:
            if self.saves_definitions:
                self.folder(name).write_text(_DEFINITION_FILE, ddl)
            df.write.insertInto(self.qualified(name))
            if storage.partition_column:
                self.measure(name)
        except Exception:
            self.discard(name)
            raise

    def add_columns(self, name: str, columns: Iterable[StructField]) -> None:
        """Add columns without rewriting data files. The new columns are null for existing rows."""
        if columns_ddl := _columns_sql(columns):
            folder = self.folder(name)
            filename = self._next_columns_file(name)
            if self.saves_definitions and not (folder / filename).exists():
                folder.write_text(filename, columns_ddl)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({columns_ddl})"
            )

    def rename(self, old: str, new: str, kind: str = "table") -> None:
        self.spark.sql(
            f"ALTER {kind} {self.qualified(old)} RENAME TO {self.qualified(new)}"
        )

    def discard(self, name: str, relation: Relation | None = None) -> None:
        """Drop a table or view. Tables not written by this library are renamed instead."""
        relation = relation or self.entry(name)
        if relation and (relation.kind == "view" or relation.storage):
            self.spark.sql(f"DROP {relation.kind} {self.qualified(name)}")
        elif relation:
            self.rename(name, unique_backup_name(name))

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self.entry(name).location)

    def partition_folders(self, name: str) -> set[str]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()
        return {row.partition for row in rows}

    def point_partitions(self, name: str, locations: Mapping[str, Folder]) -> None:
        """Set the location of each given partition, adding any that do not exist yet."""
        table = self.qualified(name)
        existing = self.partition_folders(name)
        location_sql = {
            folder: f"LOCATION {literal(location.uri)}"
            for folder, location in locations.items()
        }
        if new_specs := " ".join(
            f"{_partition_spec(folder)} {location_sql[folder]}"
            for folder in location_sql.keys() - existing
        ):
            self.spark.sql(f"ALTER TABLE {table} ADD {new_specs}")
        for folder in location_sql.keys() & existing:
            self.spark.sql(
                f"ALTER TABLE {table} {_partition_spec(folder)} SET {location_sql[folder]}"
            )

    def drop_partitions(self, name: str, folders: Iterable[str]) -> None:
        if specs := ", ".join(map(_partition_spec, folders)):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {specs}")

    def measure(self, name: str) -> None:
        """Compute size statistics, which Spark otherwise lacks for a partitioned table."""
        self.spark.sql(
            f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS NOSCAN"
        )

    def _next_columns_file(self, name: str) -> str:
        return _ADDED_COLUMNS_FILE.format(len(self.read(name).columns))


def partition_locations(folder: str) -> tuple[str, str]:
    """Return a partition's default and alternate paths, relative to the table directory."""
    return folder, f"{_ALTERNATE_LOCATION_DIR}/{folder}"


def unique_backup_name(name: str) -> str:
    """Generate a unique backup name for a conflicting object that this library does not own."""
    backup_name = f"{name}_kept_{uuid.uuid4().hex[:8]}"
    log.warning(
        "%s is not known to be this library's, so it is kept as %s", name, backup_name
    )
    return backup_name


def _columns_sql(columns: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quote(field.name)} {type_sql(field.dataType)}" for field in columns
    )


def _partition_spec(folder: str) -> str:
    column, _, value = folder.partition("=")
    return f"PARTITION ({quote(column)} = {literal(None if value == _HIVE_DEFAULT_PARTITION else value)})"
