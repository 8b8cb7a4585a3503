"""The shop's source tables, each stored as a Parquet file or directory named ``<table>.parquet``.

Timestamps are in UTC and amounts are in cents. The three ``raw_`` tables are append-only change
logs, so an id appears once per change and may be null.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.keys import latest_per_key
from tablewright.sources.loads import LoadLog

# Columns that order raw rows by arrival. The last row for each id is its current version.
ARRIVAL_ORDER = ("loaded_at", "row_seq")

MAX_BATCH_BYTES = 256 * 1024**3

# Accepted values for order status and payment method.
STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")
RETURN_STATUSES = ("return_pending", "returned")
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

_LOAD_METADATA_SCHEMA = "loaded_at timestamp_ntz, row_seq bigint"
_PRODUCT_SCHEMA = (
    "product_id bigint, product_name string, category string, price_cents bigint, "
    "updated_at timestamp_ntz"
)
SCHEMAS = {
    "raw_customers": f"id bigint, first_name string, last_name string, {_LOAD_METADATA_SCHEMA}",
    "raw_orders": (
        "id bigint, user_id bigint, order_date date, status string, updated_at timestamp_ntz, "
        + _LOAD_METADATA_SCHEMA
    ),
    "raw_payments": (
        "id bigint, order_id bigint, payment_method string, amount bigint, "
        f"created_at timestamp_ntz, {_LOAD_METADATA_SCHEMA}"
    ),
    "account_extracts": (
        "customer_id bigint, email string, tier string, city string, credit_cents bigint, "
        "is_subscribed boolean, locale string, updated_at timestamp_ntz, extracted_at timestamp_ntz"
    ),
    "stock_extracts": (
        "product_id bigint, warehouse string, on_hand bigint, shelf string, "
        "extracted_at timestamp_ntz"
    ),
    "products": _PRODUCT_SCHEMA,
    "product_history": (
        f"scd_id string, {_PRODUCT_SCHEMA}, scd_updated_at timestamp_ntz, scd_valid_from timestamp_ntz, "
        "scd_valid_to timestamp_ntz"
    ),
    "shipments": (
        "shipment_id bigint, order_id bigint, product_id bigint, carrier string, "
        "tracking_code string, shown_chars int, route string, route_sep string, "
        "created_at timestamp_ntz, delivered_at timestamp_ntz, promised_in bigint, "
        "promised_unit string, is_signed boolean, quoted_cents bigint, billed_cents bigint, "
        "weight_kg double, customs_text string, tags array<string>, "
        "destination struct<city: string, postcode: string>, note string"
    ),
    "shipment_updates": (
        "shipment_id bigint, order_id bigint, carrier string, delivered_at timestamp_ntz, "
        "billed_cents int, locker_code string, row_seq bigint"
    ),
    "shipment_mirror": (
        "shipment_id bigint, order_id bigint, carrier string, delivered_at timestamp_ntz, "
        "billed_cents bigint"
    ),
    "csv_files": "file_name string, header string, primary_key string",
    "csv_records": "record_id bigint, file_name string, record string",
    "csv_uploads": "file_id bigint, folder string, content string",
}

# Columns common to shipments, shipment_updates and shipment_mirror.
SHARED_SHIPMENT_COLUMNS = (
    "shipment_id",
    "order_id",
    "carrier",
    "delivered_at",
    "billed_cents",
)


@dataclass(frozen=True)
class ShopData:
    """Reader for a directory of source tables. Explicit schemas avoid a schema inference job."""

    spark: SparkSession
    folder: str
    loaded_until: datetime | None = None

    def as_of(self, cutoff: datetime) -> ShopData:
        """Return a copy whose :meth:`current` only reads loads at or before ``cutoff``."""
        return replace(self, loaded_until=cutoff)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read all rows of a source table, optionally selecting only ``columns``."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return df.selectExpr(*columns) if columns else df

    def stream(self, name: str, batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read a source table as a stream that processes new files in micro-batches."""
        # The streaming file source accepts a glob, but not a plain path to a single file.
        path_glob = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path_glob)

    def log(self, name: str, *columns: str) -> LoadLog:
        """Read a ``raw_`` table as a load log, always including the ``ARRIVAL_ORDER`` columns."""
        return LoadLog(
            self.table(name, *columns, *ARRIVAL_ORDER) if columns else self.table(name)
        )

    def extracts(self, name: str, *columns: str) -> LoadLog:
        """Read ``columns`` and ``extracted_at`` as a load log with one full extract per load."""
        return LoadLog(self.table(name, *columns, "extracted_at"), "extracted_at")

    def current(self, name: str, *columns: str) -> DataFrame:
        """Return ``id`` and ``columns`` of the latest row per non-null id in a ``raw_`` table."""
        required_columns = dict.fromkeys(("id", *columns, *ARRIVAL_ORDER))
        log = LoadLog(self.table(name, *required_columns).filter("id IS NOT NULL"))
        loaded_df = log.until(self.loaded_until) if self.loaded_until else log.rows
        return latest_per_key(loaded_df, "id", ARRIVAL_ORDER).selectExpr("id", *columns)
