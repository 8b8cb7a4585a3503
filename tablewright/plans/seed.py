"""Load CSV seed files into typed, keyed tables."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import run_in_parallel, materialize
from tablewright.errors import InvalidSeedError
from tablewright.functions.forms import TextFormat
from tablewright.operators.upsert import MergeRule
from tablewright.sources.files import read_header, read_records
from tablewright.sources.records import parse_records
from tablewright.sources.seeds import Seed
from tablewright.sqltext import Names, column_list_sql, literal, unused_name
from tablewright.tables import KeyedTable, Warehouse

REPORT_SCHEMA = (
    "file_name string, column_count int, records bigint, malformed bigint, keyless bigint, "
    "stored_rows bigint"
)
# Each file's load filters the combined records of all files. Above this file count, the records
# are sorted first so that Parquet statistics let the scan skip other files' records.
MAX_UNSORTED_FILES = 5
MAX_TABLES = 100_000

log = logging.getLogger(__name__)


def load_seed(
    warehouse: Warehouse, name: str, seed: Seed, records_df: DataFrame, **table_settings
) -> KeyedTable:
    """Overwrite the table ``name`` with a file's valid records, keeping the last one per key."""
    position_col = unused_name("_record_id", seed.columns)
    valid_df = seed.with_inferred_types(records_df).accepted(records_df, position_col)
    keep_last_rule = MergeRule(order_by=position_col, transient=position_col)
    return KeyedTable(warehouse, name, seed.key, **table_settings).write(
        valid_df, keep_last_rule
    )


def load_seed_file(
    warehouse: Warehouse,
    name: str,
    path: str,
    key: Names | None = None,
    column_types: Mapping[str, TextFormat | str] | None = None,
    strict: bool = False,
    **table_settings,
) -> KeyedTable:
    """Load a CSV file with a header, or a directory of such files, using :func:`load_seed`.

    Rejected records are counted and logged. If ``strict``, any rejected record fails the load.
    """
    header, columns = read_header(warehouse.spark, path)
    seed = Seed(columns, key, column_types or {})
    records_df = read_records(warehouse.spark, path, header)
    profile = seed.inspect(records_df)
    if error_summary := ", ".join(
        f"{count} {reason}" for reason, count in profile.faults.items() if count
    ):
        if strict:
            raise InvalidSeedError(
                f"{path} has records that cannot be stored: {error_summary}"
            )
        log.warning(
            "of %d records in %s, some are rejected: %s",
            profile.records,
            path,
            error_summary,
        )
    return load_seed(warehouse, name, profile.seed, records_df, **table_settings)


def load_seed_folder(
    warehouse: Warehouse, name: str, path: str, seed: Seed
) -> DataFrame:
    """Load the files whose header matches the seed's unquoted column names, and audit every line.

    Returns one row per record or rejected line, with its ``file``, first ``line_no`` and
    ``outcome``, plus the table's ``row`` if the outcome is ``stored``. A file with a different
    header is reported as a single ``bad_header`` row.
    """
    records_df = read_records(warehouse.spark, path, ",".join(seed.columns))
    seed = seed.with_inferred_types(records_df)
    table_df = load_seed(warehouse, name, seed, records_df).read()
    table_df = table_df.selectExpr(
        f"struct({column_list_sql(seed.key)}) AS key", "struct(*) AS row"
    )

    outcome_expr = "IF(record_id.line_no = 1, 'bad_header', outcome) AS outcome"
    outcomes_df = seed.outcomes(records_df).selectExpr(
        "record_id.*", outcome_expr, "key"
    )
    stored_df = outcomes_df.filter("outcome = 'stored'").join(table_df, "key", "left")
    dropped_df = outcomes_df.filter("outcome != 'stored'")
    return stored_df.unionByName(dropped_df, allowMissingColumns=True).drop("key")


def load_seed_catalog(
    warehouse: Warehouse, manifest_df: DataFrame, lines: DataFrame
) -> DataFrame:
    """Load each file in the manifest into its own table and report record counts per file.

    Args:
        manifest_df: One row per table to create: ``file_name``, ``header`` and ``primary_key``.
            Files with an invalid header or key are logged and skipped.
        lines: The records of all files: ``file_name``, ``record_id`` and ``record``.
    """
    seeds = {}
    manifest_entries = parse_records(manifest_df, "header").take(MAX_TABLES + 1)
    if len(manifest_entries) > MAX_TABLES:
        raise InvalidSeedError(f"one load creates at most {MAX_TABLES} tables")
    for file in manifest_entries:
        key = (
            None
            if file.primary_key is None
            else file.primary_key.replace(" ", "").split(",")
        )
        try:
            seeds[file.file_name] = _seed_from_header(file.cells or [], key)
        except InvalidSeedError as error:
            log.warning("%s is not loaded: %s", file.file_name, error)
    if len(seeds) > MAX_UNSORTED_FILES:
        lines = materialize(lines.orderBy("file_name", "record_id"))
    jobs = [
        partial(_load_and_report, warehouse, name, seed, lines)
        for name, seed in seeds.items()
    ]
    report_literals = (
        ", ".join(map(literal, report))
        for report in run_in_parallel(warehouse.spark, jobs)
    )
    rows_sql = ", ".join(f"struct({report})" for report in report_literals)
    return warehouse.spark.sql(
        f"SELECT inline(CAST(array({rows_sql}) AS array<struct<{REPORT_SCHEMA}>>))"
    )


def table_name(file_name: str) -> str:
    """Return a file's table name, sanitized and suffixed with a hash if it is not catalog-safe."""
    sanitized = re.sub(r"[^a-z0-9]+", "_", file_name.lower())[:64].strip("_")
    if sanitized and sanitized == file_name:
        return sanitized
    return f"{sanitized}_{hashlib.sha256(file_name.encode()).hexdigest()[:12]}"


def _seed_from_header(header: list[str | None], key: list[str] | None) -> Seed:
    """Build a seed from a CSV header.

    Spark column names are case-insensitive, so a name that differs from an earlier one only in
    case is suffixed with its position.
    """
    column_mapping = {}
    for position, name in enumerate(header, start=1):
        if name and name not in column_mapping:
            has_collision = name.lower() in (
                seen_name.lower() for seen_name in column_mapping
            )
            column_mapping[name] = f"{name}__{position}" if has_collision else name
    key = None if key is None else [column_mapping.get(name, name) for name in key]
    return Seed([column_mapping.get(name) for name in header], key)


def _load_and_report(
    warehouse: Warehouse, file: str, seed: Seed, lines: DataFrame
) -> tuple:
    records_df = parse_records(lines.filter(F.col("file_name") == file))
    profile = seed.inspect(records_df)
    table_df = load_seed(warehouse, table_name(file), profile.seed, records_df).read()
    error_counts = (profile.faults[reason] for reason in ("malformed", "null_key"))
    return file, len(seed.columns), profile.records, *error_counts, table_df.count()
