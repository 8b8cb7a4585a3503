"""Test crash recovery by injecting a failure before each catalog change or directory move."""

import math
import threading
import uuid
from datetime import date, timedelta

import pytest
from pyspark.sql import SparkSession

from tablewright import KeyedTable, MergeRule, Warehouse
from tablewright.cluster import Folder
from tablewright.tables import ByPeriod, Deferral, KeyRanges, Ttl
from tablewright.tables.publishing import BASE, DEFERRED
from tests.support import at, to_multiset, check_cases_concurrently, frame

DATED_SCHEMA = "id int, day date"
INITIAL_ROWS = [(1, date(2024, 1, 1)), (2, date(2024, 2, 1)), (3, date(2024, 3, 1))]
UPSERT_ROWS = [(2, date(2024, 3, 2)), (4, None)]
EXPECTED_ROWS = [INITIAL_ROWS[0], INITIAL_ROWS[2], *UPSERT_ROWS]


class SimulatedCrash(BaseException):
    """Simulated process crash that bypasses cleanup in ``except Exception`` handlers."""


@pytest.fixture
def process(monkeypatch):
    """Return thread-local state; set ``steps_left`` to inject a crash after that many steps."""
    state = threading.local()

    def inject_crash(original, is_step):
        def wrapper(self, argument):
            if is_step(argument):
                state.steps_left = getattr(state, "steps_left", math.inf) - 1
                if state.steps_left < 0:
                    raise SimulatedCrash
            return original(self, argument)

        return wrapper

    def is_ddl(sql):
        return sql.split()[0] in ("CREATE", "ALTER", "DROP")

    monkeypatch.setattr(SparkSession, "sql", inject_crash(SparkSession.sql, is_ddl))
    monkeypatch.setattr(Folder, "move_to", inject_crash(Folder.move_to, bool))
    return state


def as_table(table, rows):
    table.write(rows)


def as_view(table, rows):
    KeyedTable(table.warehouse, "source", "id").write(rows)
    table.warehouse.create_view("t", "SELECT * FROM {{source}}")


def with_deferred_rows(table, rows):
    table.write(rows.filter("id = 1")).upsert(rows)


def upserted_twice(table, rows):
    table.write(rows).upsert(rows)


def upsert_wider(table, rows):
    return table.upsert(
        rows.selectExpr("*", "1 AS n"), MergeRule(on_schema_change="append_new_columns")
    )


SCENARIOS = {
    "table_by_table": ({}, as_table, KeyedTable.write, EXPECTED_ROWS),
    "view_by_table": ({}, as_view, KeyedTable.write, EXPECTED_ROWS),
    "upsert": ({}, as_table, KeyedTable.upsert, UPSERT_ROWS),
    "partitions": (
        {"layout": ByPeriod("day")},
        as_table,
        KeyedTable.upsert,
        UPSERT_ROWS,
    ),
    "moved_partitions": (
        {"layout": ByPeriod("day")},
        upserted_twice,
        KeyedTable.upsert,
        UPSERT_ROWS,
    ),
    "new_column": ({"layout": ByPeriod("day")}, as_table, upsert_wider, UPSERT_ROWS),
    "first_deferral": (
        {"deferral": Deferral()},
        as_table,
        KeyedTable.upsert,
        UPSERT_ROWS,
    ),
    "later_deferral": (
        {"deferral": Deferral()},
        with_deferred_rows,
        KeyedTable.upsert,
        UPSERT_ROWS,
    ),
    "merging": (
        {"deferral": Deferral(2, 100)},
        with_deferred_rows,
        KeyedTable.upsert,
        UPSERT_ROWS,
    ),
    "folding": (
        {"deferral": Deferral(2, 0)},
        with_deferred_rows,
        KeyedTable.upsert,
        UPSERT_ROWS,
    ),
}


@pytest.mark.parametrize("catalog", ["kept", "forgotten"])
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_interrupted_write_is_atomic_and_retryable(
    spark, tmp_path, process, scenario, catalog
):
    table_options, prepare, operation, input_rows = SCENARIOS[scenario]
    initial_df = frame(spark, DATED_SCHEMA, *INITIAL_ROWS)
    input_df = frame(spark, DATED_SCHEMA, *input_rows)

    def open_table(subdir):
        warehouse = Warehouse.open(
            spark, f"shop_{uuid.uuid4().hex}", f"{tmp_path}/{subdir}"
        )
        return KeyedTable(warehouse, "t", "id", **table_options)

    def set_up_table(steps_left):
        table = open_table(steps_left)
        prepare(table, initial_df)
        process.steps_left = steps_left
        return table

    def crash_and_retry(steps):
        table = set_up_table(steps)
        with pytest.raises(SimulatedCrash):
            operation(table, input_df)
        process.steps_left = math.inf
        table = open_table(steps) if catalog == "forgotten" else table
        if (catalog, prepare) != ("forgotten", as_view):
            assert to_multiset(table.read().select("id", "day")) in (
                to_multiset(INITIAL_ROWS),
                to_multiset(EXPECTED_ROWS),
            )
        assert to_multiset(
            operation(table, input_df).read().select("id", "day")
        ) == to_multiset(EXPECTED_ROWS)
        has_deferred_rows = table.warehouse.describe("t").has_deferred_rows
        backing_tables = {f"t{BASE}", f"t{DEFERRED}"} if has_deferred_rows else ()
        assert set(table.warehouse.names()) - {"source"} == {"t", *backing_tables}

    operation(set_up_table(100), input_df)
    total_steps = 100 - process.steps_left
    assert total_steps >= 4
    check_cases_concurrently(crash_and_retry, range(total_steps))


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_failed_model_leaves_table_and_catalog_unchanged(spark, warehouse, scenario):
    table_options, prepare, operation, input_rows = SCENARIOS[scenario]
    table = KeyedTable(warehouse, "t", "id", **table_options)
    prepare(table, frame(spark, DATED_SCHEMA, *INITIAL_ROWS))
    relations = warehouse.names()
    failing_df = frame(spark, DATED_SCHEMA, *input_rows).filter(
        "id < 4 OR raise_error('broken model') IS NULL"
    )
    with pytest.raises(Exception, match="broken model"):
        operation(table, failing_df)
    assert (to_multiset(table.read()), warehouse.names()) == (
        to_multiset(INITIAL_ROWS),
        relations,
    )


@pytest.mark.parametrize(
    "scenario", ["partitions", "moved_partitions", "later_deferral"]
)
def test_reopened_warehouse_discovers_tables_and_ignores_orphan_files(
    spark, tmp_path, scenario
):
    table_options, prepare, operation, input_rows = SCENARIOS[scenario]
    warehouse = Warehouse.open(spark, f"first_{scenario}", str(tmp_path))
    prepare(
        KeyedTable(warehouse, "t", "id", **table_options),
        frame(spark, DATED_SCHEMA, *INITIAL_ROWS),
    )
    (tmp_path / "t__next").mkdir()
    (tmp_path / "t__next" / "leftover").touch()

    reopened = Warehouse.open(spark, f"second_{scenario}", str(tmp_path))
    table = KeyedTable(reopened, "t", "id", **table_options)
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)
    assert to_multiset(
        operation(table, frame(spark, DATED_SCHEMA, *input_rows)).read()
    ) == to_multiset(EXPECTED_ROWS)
    assert to_multiset(table.rewrite().read()) == to_multiset(EXPECTED_ROWS)
    assert len(list(tmp_path.glob("*/leftover"))) == 1


@pytest.mark.parametrize("failing", range(2))
def test_unexpired_rows_stay_visible_after_failed_rename(
    spark, tmp_path, monkeypatch, failing
):
    expired = [(1, date(2024, 1, 1)), (8, date(2024, 1, 2))]
    unexpired = [(2, date(2024, 1, 31)), (9, date(2024, 2, 5))]
    warehouse = Warehouse.open(spark, f"expiring_{failing}", str(tmp_path))
    table = KeyedTable(
        warehouse, "t", "id", KeyRanges("id", [5]), ttl=Ttl("day", timedelta(days=30))
    )
    table.write(frame(spark, DATED_SCHEMA, *expired, *unexpired))
    partition_moves, move_to = [], Folder.move_to

    def move_or_fail(folder, destination):
        partition_moves.extend([folder] * ("partition_no=" in folder.uri))
        if len(partition_moves) > failing:
            raise OSError("the rename failed")
        move_to(folder, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", move_or_fail)
        table.expire(at("2024-02-15"))
    assert (
        to_multiset(table.read())
        == to_multiset(unexpired)
        <= to_multiset(warehouse.sql("SELECT id, day FROM {{t}}"))
    )
    reopened = Warehouse.open(spark, f"reopened_{failing}", str(tmp_path))
    assert (
        to_multiset(reopened.sql("SELECT id, day FROM {{t}}")),
        reopened.names(),
    ) == (to_multiset(unexpired), ["t"])
