"""Jobs that maintain SCD Type 2 tables. Most replay the shop's extracts, one snapshot run each."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.history import versions_from_changes
from tablewright.operators.keys import latest_per_key, drop_null_keys
from tablewright.operators.snapshots import (
    CHANGE_TYPE,
    HistoryColumns,
    SnapshotRule,
    list_changes,
)
from tablewright.plans.replay import pending_loads
from tablewright.plans.snapshot import as_history_table, run_snapshot
from tablewright.shop.data import ARRIVAL_ORDER, ShopData
from tablewright.tables import ByPeriod, KeyedTable, Ttl, Warehouse

TIER_AND_CITY_RULE = SnapshotRule("customer_id", check_cols="tier, city")
PRODUCT_HISTORY_RULE = SnapshotRule(
    "product_id", "timestamp", "updated_at", hard_deletes="invalidate"
)
CATALOGUE_READ_AT = datetime(2024, 4, 1, 2)
LOCALE_ADDED_AT = datetime(2024, 2, 1)
FAR_FUTURE = datetime(2199, 12, 31)
CLOSED_VERSION_TTL = Ttl("scd_valid_to", timedelta(days=30))


def snapshot_initial(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Initialize order history with one open version per order, valid from its ``updated_at``."""
    columns = ("user_id", "order_date", "status", "updated_at")
    orders = ShopData(spark, data_dir).current("raw_orders", *columns)
    rule = SnapshotRule("id", "timestamp", "updated_at")
    return run_snapshot(_get_history_table(spark, warehouse), orders, rule).read()


def snapshot_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot accounts, adding a version whenever an account's ``updated_at`` advances."""
    rule = SnapshotRule("customer_id", "timestamp", "updated_at")
    columns = ("email", "tier", "city", "credit_cents", "updated_at")
    return _replay_snapshots(
        spark, data_dir, warehouse, "account_extracts", rule, *columns
    ).drop("updated_at")


def snapshot_timestamp(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot accounts with the timestamp strategy, closing versions on hard delete.

    If a deleted account reappears with the same ``updated_at``, that version is reopened.
    """
    rule = SnapshotRule(
        "customer_id", "timestamp", "updated_at", hard_deletes="invalidate"
    )
    history = _replay_snapshots(
        spark,
        data_dir,
        warehouse,
        "account_extracts",
        rule,
        "tier",
        "city",
        "updated_at",
    )
    return history.drop("updated_at")


def snapshot_check_cols(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot accounts by comparing tier and city, ignoring email-only changes."""
    return _replay_snapshots(
        spark,
        data_dir,
        warehouse,
        "account_extracts",
        TIER_AND_CITY_RULE,
        "email",
        "tier",
        "city",
    )


def snapshot_check_all(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot accounts by comparing every business column, for a complete audit trail."""
    columns = ("email", "tier", "city", "credit_cents", "is_subscribed", "locale")
    return _replay_snapshots(
        spark,
        data_dir,
        warehouse,
        "account_extracts",
        SnapshotRule("customer_id"),
        *columns,
    )


def snapshot_check_updated_at(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot accounts by comparing tier and city, with versions valid from ``updated_at``."""
    rule = replace(TIER_AND_CITY_RULE, updated_at="updated_at")
    history = _replay_snapshots(
        spark,
        data_dir,
        warehouse,
        "account_extracts",
        rule,
        "tier",
        "city",
        "updated_at",
    )
    return history.drop("updated_at")


def snapshot_delete_invalidate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot accounts, closing the open version when an account is deleted from the source."""
    rule = replace(TIER_AND_CITY_RULE, hard_deletes="invalidate")
    return _replay_snapshots(
        spark, data_dir, warehouse, "account_extracts", rule, "tier", "city"
    )


def snapshot_delete_new_record(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot accounts, inserting a tombstone each time an account is deleted from the source."""
    rule = replace(TIER_AND_CITY_RULE, hard_deletes="new_record")
    return _replay_snapshots(
        spark, data_dir, warehouse, "account_extracts", rule, "tier", "city"
    )


def snapshot_composite_key(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot stock keyed by product and warehouse, closing versions on hard delete."""
    rule = SnapshotRule("product_id, warehouse", hard_deletes="invalidate")
    return _replay_snapshots(
        spark, data_dir, warehouse, "stock_extracts", rule, "on_hand", "shelf"
    )


def snapshot_valid_to_current(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot accounts, using a far-future end date for versions opened after the first run."""
    rule = SnapshotRule("customer_id")
    history = _get_history_table(spark, warehouse)
    columns = ("customer_id", "credit_cents", "is_subscribed")
    extracts = ShopData(spark, data_dir).extracts("account_extracts", *columns)
    for extracted_at in pending_loads(history, extracts):
        if history.warehouse.describe(history.name):
            rule = replace(rule, valid_to_current=FAR_FUTURE)
        run_snapshot(
            history, extracts.at(extracted_at).select(*columns), rule, extracted_at
        )
    return history.read()


def snapshot_add_columns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot accounts across a source schema change that adds the ``locale`` column."""
    rule = SnapshotRule("customer_id")
    history = _get_history_table(spark, warehouse)
    columns = ("customer_id", "tier", "city", "locale")
    extracts = ShopData(spark, data_dir).extracts("account_extracts", *columns)
    for extracted_at in pending_loads(history, extracts):
        source_columns = columns if extracted_at >= LOCALE_ADDED_AT else columns[:-1]
        run_snapshot(
            history,
            extracts.at(extracted_at).select(*source_columns),
            rule,
            extracted_at,
        )
    versions = history.read()
    exprs = [
        name if name in versions.columns else f"string(NULL) AS {name}"
        for name in columns
    ]
    return versions.selectExpr(
        "scd_id", *exprs, "scd_updated_at", "scd_valid_from", "scd_valid_to"
    )


def snapshot_meta_names(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot customer names using custom names for the SCD metadata columns.

    Customers absent from a load cannot have changed, so each run reads only its own load.
    """
    change_log = ShopData(spark, data_dir).log("raw_customers")
    meta_columns = HistoryColumns("version_id", "changed_at", "starts_at", "ends_at")
    warehouse = warehouse or Warehouse.scratch(spark)
    history = KeyedTable(warehouse, "name_history", meta_columns.id)
    for loaded_at in pending_loads(history, change_log):
        customers = latest_per_key(
            drop_null_keys(change_log.at(loaded_at), "id"), "id", ARRIVAL_ORDER
        ).drop(*ARRIVAL_ORDER)
        run_snapshot(
            history, customers, SnapshotRule("id", columns=meta_columns), loaded_at
        )
    return history.read()


def snapshot_scd_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored product version's SCD ID to check that later runs will match it."""
    versions = ShopData(spark, data_dir).table("product_history")
    id_expr = PRODUCT_HISTORY_RULE.id_sql(versions.schema, "scd_updated_at")
    version_ids = versions.selectExpr(
        "scd_id", "product_id", f"{id_expr} AS computed_id"
    )
    return version_ids.selectExpr("*", "scd_id = computed_id AS is_reproducible")


def snapshot_changes(
    spark: SparkSession, data_dir: str, run_at: datetime = CATALOGUE_READ_AT
) -> DataFrame:
    """Return the inserts, updates and deletes that the next catalogue snapshot would apply."""
    data = ShopData(spark, data_dir)
    history = data.table("product_history")
    products = data.table("products")
    columns = ("product_id", "product_name", "category", "price_cents")
    changes = list_changes(history, products, PRODUCT_HISTORY_RULE, run_at)
    return changes.select(
        CHANGE_TYPE, "scd_id", *columns, "scd_valid_from", "scd_valid_to"
    )


def snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = CATALOGUE_READ_AT,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Import the existing product history if needed, then merge one catalogue snapshot into it."""
    data = ShopData(spark, data_dir)
    history = as_history_table(
        _get_history_table(spark, warehouse), PRODUCT_HISTORY_RULE
    )
    if not history.warehouse.describe(history.name):
        history.write(data.table("product_history"))
    return run_snapshot(
        history, data.table("products"), PRODUCT_HISTORY_RULE, run_at
    ).read()


def snapshot_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the full history of each order's status and customer from the change log."""
    change_log = ShopData(spark, data_dir).log(
        "raw_orders", "id", "user_id", "status", "updated_at"
    )
    rule = SnapshotRule("id", updated_at="updated_at", check_cols="user_id, status")
    versions = versions_from_changes(change_log.rows, rule, ARRIVAL_ORDER).drop(
        "updated_at", *ARRIVAL_ORDER
    )
    return _get_history_table(spark, warehouse).write(versions).read()


def snapshot_ttl(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 3, 1, 2),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the product history, then expire versions closed at least 30 days before ``as_of``."""
    layout = ByPeriod(CLOSED_VERSION_TTL.column, "quarter")
    history = _get_history_table(
        spark, warehouse, layout=layout, ttl=CLOSED_VERSION_TTL
    )
    unexpired = (
        history.write(ShopData(spark, data_dir).table("product_history"))
        .expire(as_of)
        .read()
    )
    return unexpired.select(
        "scd_id", "product_id", "price_cents", "scd_valid_from", "scd_valid_to"
    )


def _get_history_table(
    spark: SparkSession, warehouse: Warehouse | None, **options
) -> KeyedTable:
    warehouse = warehouse or Warehouse.scratch(spark)
    return KeyedTable(warehouse, "history", "scd_id", **options)


def _replay_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    source_table: str,
    rule: SnapshotRule,
    *columns: str,
) -> DataFrame:
    extracts = ShopData(spark, data_dir).extracts(source_table, *rule.key, *columns)
    history = _get_history_table(spark, warehouse)
    for extracted_at in pending_loads(history, extracts):
        run_snapshot(
            history, extracts.at(extracted_at).drop("extracted_at"), rule, extracted_at
        )
    return history.read()
