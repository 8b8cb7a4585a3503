"""Maps each deterministic job to the reference SQL for its expected result."""

from tablewright.jobs import (
    checks,
    checks_sql,
    functions,
    functions_sql,
    history,
    history_sql,
    incremental,
    incremental_sql,
    marts,
    marts_sql,
    relational,
    relational_sql,
    seeds,
    seeds_sql,
    snapshots,
    snapshots_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)

EXPECTED = {
    marts.mart_customers: marts_sql.CUSTOMERS_MART,
    marts.mart_orders: marts_sql.ORDERS_MART,
    marts.mart_monthly_revenue: marts_sql.MONTHLY_REVENUE,
    marts.mart_delivery_times: marts_sql.WEEKLY_DELIVERY_TIMES,
    marts.shop_staging: marts_sql.STAGED_PAYMENTS,
    marts.shop_test_suite: marts_sql.TEST_RESULTS,
    marts.shop_build_gated: marts_sql.GATED_BUILD_RESULTS,
    marts.shop_rule_gate: marts_sql.GATED_BUILD_LOG,
    marts.shop_orders_snapshot: marts_sql.ORDERS_MART_HISTORY,
    seeds.seed_load: seeds_sql.LOAD_REPORT,
    seeds.seed_infer_types: seeds_sql.INFERRED_TYPES,
    seeds.seed_typed_rows: seeds_sql.VOUCHERS,
    seeds.seed_column_types: seeds_sql.LOYALTY_CARDS,
    seeds.seed_normalize_values: seeds_sql.SUPPORT_CALLS,
    seeds.seed_primary_key: seeds_sql.PRICES,
    seeds.seed_rejected_records: seeds_sql.REJECTED_PRICES,
    tables.scan_relation: tables_sql.PRODUCT_PRICES,
    tables.table_materialize: tables_sql.SHIPPED_PRODUCTS,
    tables.table_replace: tables_sql.LAST_ACCOUNT_EXTRACT,
    tables.view_materialize: tables_sql.CUSTOMER_NAMES,
    tables.table_partition_at_keys: tables_sql.ORDERS_BY_DATE_RANGE,
    tables.table_uniform_partitions: tables_sql.SHIPMENTS_BY_ID_RANGE,
    tables.table_ttl_expire: tables_sql.UNEXPIRED_SHIPMENTS,
    incremental.incremental_run: incremental_sql.LAST_LOADED_ORDERS,
    incremental.incremental_high_water_mark: incremental_sql.ORDERS_AFTER_WATERMARK,
    incremental.incremental_newer_wins: incremental_sql.LAST_UPDATED_ORDERS,
    incremental.incremental_upsert: incremental_sql.MERGED_PAYMENTS,
    incremental.incremental_deferred: incremental_sql.LAST_LOADED_CUSTOMERS,
    incremental.incremental_small_batches: incremental_sql.ORDERS_AFTER_DAILY_BATCHES,
    incremental.incremental_sql_model: incremental_sql.ORDER_MILESTONES,
    incremental.table_add_column: incremental_sql.ORDER_ARCHIVE,
    incremental.incremental_staging: incremental_sql.CUSTOMER_ACTIVITY,
    incremental.incremental_full_refresh: incremental_sql.ACCOUNTS_SINCE_REFRESH,
    incremental.incremental_partitioned: incremental_sql.ORDERS_BY_MONTH,
    incremental.incremental_tested_upsert: incremental_sql.VALID_PAYMENTS,
    incremental.incremental_mart_customers: incremental_sql.CUSTOMERS_MART_WITH_CHANGE_TIME,
    incremental.incremental_daily_revenue: incremental_sql.DAILY_REVENUE,
    incremental.incremental_schema_ignore: incremental_sql.SHIPMENTS_WITH_TARGET_COLUMNS,
    incremental.incremental_schema_append: incremental_sql.SHIPMENTS_WITH_ALL_COLUMNS,
    incremental.incremental_schema_sync: incremental_sql.SHIPMENTS_WITH_SOURCE_COLUMNS,
    incremental.incremental_schema_fail: incremental_sql.SHIPMENTS_WITHOUT_LOCKER_UPDATES,
    snapshots.snapshot_initial: snapshots_sql.FIRST_ORDER_VERSIONS,
    snapshots.snapshot_run: snapshots_sql.ACCOUNTS_BY_UPDATE_TIME,
    snapshots.snapshot_timestamp: snapshots_sql.ACCOUNTS_BY_UPDATE_TIME_AND_PRESENCE,
    snapshots.snapshot_check_cols: snapshots_sql.ACCOUNTS_BY_TIER_AND_CITY,
    snapshots.snapshot_check_all: snapshots_sql.ACCOUNTS_BY_ALL_COLUMNS,
    snapshots.snapshot_check_updated_at: snapshots_sql.ACCOUNTS_DATED_BY_SOURCE,
    snapshots.snapshot_delete_invalidate: snapshots_sql.ACCOUNTS_CLOSED_WHEN_ABSENT,
    snapshots.snapshot_delete_new_record: snapshots_sql.ACCOUNTS_WITH_TOMBSTONES,
    snapshots.snapshot_composite_key: snapshots_sql.STOCK_HISTORY,
    snapshots.snapshot_valid_to_current: snapshots_sql.ACCOUNTS_OPEN_UNTIL_FAR_FUTURE,
    snapshots.snapshot_add_columns: snapshots_sql.ACCOUNTS_WITH_LOCALE_ADDED,
    snapshots.snapshot_meta_names: snapshots_sql.NAME_HISTORY,
    snapshots.snapshot_scd_id: snapshots_sql.RECOMPUTED_VERSION_IDS,
    snapshots.snapshot_changes: snapshots_sql.PRODUCT_CHANGES,
    snapshots.snapshot_merge: snapshots_sql.MERGED_PRODUCT_HISTORY,
    snapshots.snapshot_backfill: snapshots_sql.ORDER_STATUS_HISTORY,
    snapshots.snapshot_ttl: snapshots_sql.UNEXPIRED_VERSIONS,
    history.history_as_of: history_sql.CATALOGUE_AT_MONTH_STARTS,
    history.history_point_in_time_join: history_sql.SHIPMENTS_WITH_PRICE_AT_CREATION,
    history.history_status_durations: history_sql.STATUS_DURATIONS,
    history.check_history_integrity: history_sql.HISTORY_PROBLEMS,
    checks.check_accepted_values: checks_sql.INVALID_STATUSES,
    checks.check_relationships: checks_sql.UNKNOWN_CUSTOMERS,
    checks.check_unique: checks_sql.DUPLICATE_TRACKING_CODES,
    checks.check_not_null: checks_sql.PAYMENTS_WITHOUT_AMOUNT,
    checks.check_primary_key: checks_sql.INVALID_PAYMENT_KEYS,
    checks.check_assert_equal: checks_sql.MISBILLED_SHIPMENTS,
    checks.check_singular: checks_sql.BUSINESS_RULE_RESULTS,
    checks.relation_diff: checks_sql.MIRROR_DIFFERENCE,
    checks.relation_diff_by_key: checks_sql.MIRROR_DIFFERENCE_BY_KEY,
    relational.project_staging: relational_sql.STAGED_ORDERS,
    relational.project_conditional: relational_sql.DELIVERY_STATES,
    relational.filter_predicates: relational_sql.CHANGES_TO_FOLLOW_UP,
    relational.filter_null_safe_equals: relational_sql.BILLED_AS_QUOTED,
    relational.join_inner: relational_sql.LATE_PAYMENTS,
    relational.join_left: relational_sql.ORDERS_WITH_NAMES,
    relational.join_anti: relational_sql.CUSTOMERS_WITHOUT_ORDERS,
    relational.agg_grouped: relational_sql.SHIPMENTS_PER_PRODUCT,
    relational.agg_pivot: relational_sql.PAYMENTS_PER_ORDER,
    relational.agg_scalar_subquery: relational_sql.ORDER_SHARES,
    relational.agg_bool_or: relational_sql.SHIPMENT_FLAGS_PER_ORDER,
    relational.set_union_all: relational_sql.BOTH_FEEDS,
    relational.set_except: relational_sql.ONLY_IN_MIRROR,
    relational.set_intersect: relational_sql.ALSO_IN_MIRROR,
    functions.fn_length_position_right: functions_sql.NOTE_METRICS,
    functions.fn_replace_concat: functions_sql.REWRITTEN_TEXTS,
    functions.fn_split_part: functions_sql.ROUTE_HUBS,
    functions.fn_hash: functions_sql.CUSTOMER_HASHES,
    functions.fn_dateadd: functions_sql.DUE_TIMES,
    functions.fn_date_trunc_last_day: functions_sql.CALENDAR_PERIODS,
    functions.fn_datediff: functions_sql.BOUNDARIES_CROSSED,
    functions.fn_current_time: functions_sql.COMPARISONS_TO_NOW,
    functions.fn_arrays: functions_sql.SHIPMENT_ARRAYS,
    functions.fn_safe_cast: functions_sql.PARSED_CUSTOMS_VALUES,
    functions.fn_type_casts: functions_sql.PORTABLE_VALUES,
    streams.stream_upsert: streams_sql.CURRENT_PAYMENTS,
    streams.stream_seed_load: seeds_sql.PRICES_WITH_RECORD_ID,
    streams.stream_snapshot: snapshots_sql.FULL_ORDER_HISTORY,
    streams.stream_mart_orders: marts_sql.ORDERS_MART,
    streams.stream_checks: streams_sql.FAILURES_PER_LOAD,
}
