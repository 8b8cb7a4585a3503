"""Jobs that query and audit SCD Type 2 history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.snapshots import PRODUCT_HISTORY_RULE
from tablewright.operators import history
from tablewright.operators.snapshots import SnapshotRule
from tablewright.shop.data import ARRIVAL_ORDER, ShopData

MONTH_STARTS = (
    datetime(2023, 11, 1),
    datetime(2023, 12, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
)


def history_as_of(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return the product catalogue as of each given timestamp (month starts by default)."""
    product_history = ShopData(spark, data_dir).table("product_history")
    versions = product_history.drop("updated_at", "scd_updated_at")
    as_of_df = history.versions_as_of(versions, PRODUCT_HISTORY_RULE, times)
    return as_of_df.select(
        "as_of", "product_id", "scd_id", "product_name", "category", "price_cents"
    )


def history_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shipment to its product's category and price as of the shipment's creation."""
    data = ShopData(spark, data_dir)
    return history.point_in_time_join(
        data.table("shipments", "shipment_id", "product_id", "created_at"),
        data.table("product_history"),
        PRODUCT_HISTORY_RULE,
        at="created_at",
        take="scd_id, category, price_cents",
    )


def history_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long orders stay in each status."""
    change_log = ShopData(spark, data_dir).log(
        "raw_orders", "id", "status", "updated_at"
    )
    rule = SnapshotRule("id", updated_at="updated_at", check_cols="status")
    status_history = history.versions_from_changes(change_log.rows, rule, ARRIVAL_ORDER)
    return history.time_in_state(status_history, rule, "status")


def check_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit product history for overlaps, inverted ranges, null starts and multiple open rows."""
    return history.audit(
        ShopData(spark, data_dir).table("product_history"), PRODUCT_HISTORY_RULE
    )
