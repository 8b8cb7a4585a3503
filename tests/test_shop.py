import pytest

from tablewright import KeyedTable, Warehouse
from tablewright.jobs import incremental, incremental_sql, marts, marts_sql, snapshots
from tablewright.shop import live_marts
from tablewright.shop.__main__ import main
from tablewright.shop.data import ShopData
from tablewright.shop.project import RAW_TABLES, build_from_csv, control_totals
from tablewright.sources.records import write_csv
from tests.expected_results import EXPECTED
from tests.odd_shop import LOAD_TIMESTAMPS, generate_edge_case_tables, write_shop_tables
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    check_cases_concurrently,
    run_sql,
)


@pytest.fixture(scope="module")
def csv_folder(spark, odd_shop_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    for name in RAW_TABLES:
        write_csv(ShopData(spark, odd_shop_dir).table(name), f"{folder}/{name}.csv")
    return str(folder)


def test_build_from_csv_is_idempotent(warehouse, odd_shop_dir, csv_folder):
    result = build_from_csv(warehouse, csv_folder, run_at=at("2024-01-01"))
    assert to_multiset(result.verdicts) == to_multiset(
        run_sql(marts_sql.TEST_RESULTS, odd_shop_dir)[1]
    )
    assert_matches_sql(
        warehouse.read("customers"), marts_sql.CUSTOMERS_MART, odd_shop_dir
    )
    assert_matches_sql(warehouse.read("orders"), marts_sql.ORDERS_MART, odd_shop_dir)
    assert control_totals(warehouse).count() == 9

    first_build_rows = {
        name: to_multiset(warehouse.read(name)) for name in warehouse.names()
    }
    build_from_csv(warehouse, csv_folder, run_at=at("2024-02-01"))
    assert {
        name: to_multiset(warehouse.read(name)) for name in warehouse.names()
    } == first_build_rows


def test_cli_exits_nonzero_when_data_tests_fail(csv_folder, capsys):
    assert main([csv_folder, "--tests", "gate"]) == 1
    assert "|orders_snapshot|skipped|" in capsys.readouterr().out


def test_customers_mart_recovers_from_partial_failure_in_each_load(
    spark, warehouse, odd_shop_dir, monkeypatch
):
    def upsert_or_fail(table, *args):
        if table.name == failing_table:
            raise OSError("stopped between two tables")
        return original_upsert(table, *args)

    logs = [ShopData(spark, odd_shop_dir).log(name) for name in RAW_TABLES]
    original_upsert = KeyedTable.upsert
    mart = KeyedTable(warehouse, "customers", "customer_id")
    for loaded_at, failing_table in zip(
        LOAD_TIMESTAMPS, ("customers_order_totals", "customers_days", "customers")
    ):
        batches = [log.at(loaded_at) for log in logs]
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(KeyedTable, "upsert", upsert_or_fail)
            live_marts.update_customers_mart(mart, *batches, loaded_at)
        live_marts.update_customers_mart(mart, *batches, loaded_at)
    assert_matches_sql(
        mart.read(), incremental_sql.CUSTOMERS_MART_WITH_CHANGE_TIME, odd_shop_dir
    )


def test_jobs_resume_from_existing_warehouse_state(spark, odd_shop_dir, tmp_path):
    initial_tables = {
        name: [row for row in rows if LOAD_TIMESTAMPS[-1] not in row]
        for name, rows in generate_edge_case_tables().items()
    }
    initial_data_dir = write_shop_tables(tmp_path, initial_tables)

    def check(job):
        warehouse = Warehouse.scratch(spark)
        job(spark, initial_data_dir, warehouse=warehouse)
        assert_matches_sql(
            job(spark, odd_shop_dir, warehouse=warehouse), EXPECTED[job], odd_shop_dir
        )

    jobs = [
        incremental.incremental_mart_customers,
        incremental.incremental_sql_model,
        incremental.incremental_staging,
        incremental.table_add_column,
        marts.shop_orders_snapshot,
        snapshots.snapshot_delete_new_record,
        snapshots.snapshot_valid_to_current,
    ]
    check_cases_concurrently(check, jobs)
