"""Keyed Parquet tables and views in Spark's catalog."""

from tablewright.tables.catalog import Relation
from tablewright.tables.keyed import KeyedTable, Ttl
from tablewright.tables.layouts import (
    ByCondition,
    ByLoad,
    ByPeriod,
    Deferral,
    Hashed,
    KeyBuckets,
    KeyRanges,
    Layout,
    SizedRanges,
    Sizing,
    Versions,
)
from tablewright.tables.warehouse import Warehouse

__all__ = [
    "ByCondition",
    "ByLoad",
    "ByPeriod",
    "Deferral",
    "Hashed",
    "KeyBuckets",
    "KeyRanges",
    "KeyedTable",
    "Layout",
    "Relation",
    "SizedRanges",
    "Sizing",
    "Ttl",
    "Versions",
    "Warehouse",
]
