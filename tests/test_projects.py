import re
from datetime import timedelta

import pytest

from tablewright import SnapshotRule
from tablewright.operators.checks import (
    AcceptedValues,
    NotNull,
    PrimaryKey,
    Relationship,
)
from tablewright.plans.incremental import newer_than_stored
from tablewright.plans.project import (
    Incremental,
    Rule,
    SeedFile,
    Snapshot,
    Table,
    View,
    build,
)
from tablewright.shop.data import ShopData
from tablewright.shop.sql_projects import milestone_models
from tablewright.tables import Ttl
from tests.support import assert_rows_equal, at, get_physical_plan, settings

JAN = at("2024-01-01")
FEB = at("2024-02-01")
MAR = at("2024-03-01")


@pytest.fixture
def build_with(warehouse, tmp_path):
    seed_path = tmp_path / "pets.csv"
    models = [
        SeedFile("pets", str(seed_path), checks=[PrimaryKey("id")]),
        View(
            "named",
            "SELECT id, lower(kind) AS kind FROM {{pets}}",
            checks=[NotNull("kind"), AcceptedValues("kind", ["cat", "dog"])],
        ),
        Table(
            "kinds",
            "SELECT kind, count(*) AS n FROM {{named}} GROUP BY kind",
            key="kind",
            checks=[Relationship("kind", to="named", field="kind")],
        ),
        Incremental(
            "arrivals",
            lambda stored, named: newer_than_stored(named, stored, "id"),
            key="id",
            needs=["named"],
        ),
        Snapshot(
            "kinds_history",
            "SELECT * FROM {{kinds}}",
            SnapshotRule("kind", hard_deletes="invalidate"),
            settings={"ttl": Ttl("scd_valid_to", timedelta(days=20))},
        ),
    ]

    def run_build(csv_rows, **options):
        seed_path.write_text(f"id,kind\n{csv_rows}")
        return build(warehouse, models, **options)

    return run_build


def test_each_materialization_handles_source_changes(warehouse, build_with):
    def read_history():
        return warehouse.read("kinds_history").select("kind", "n", "scd_valid_to")

    build_with("1,Cat\n", run_at=JAN)
    result = build_with("1,Dog\n2,Dog\n", run_at=FEB)
    assert set(result.outcomes.values()) == {"passed"} and len(result.verdicts) == 4
    assert_rows_equal(warehouse.read("kinds"), ("dog", 2))
    assert_rows_equal(warehouse.read("arrivals"), (1, "cat"), (2, "dog"))
    assert_rows_equal(read_history(), ("cat", 1, FEB), ("dog", 2, None))

    build_with("1,Dog\n", run_at=MAR, full_refresh=True)
    assert_rows_equal(warehouse.read("arrivals"), (1, "dog"))
    assert_rows_equal(read_history(), ("dog", 2, MAR), ("dog", 1, None))


def test_failed_check_skips_downstream_models_only_in_gated_build(
    warehouse, build_with
):
    build_with("1,cat\n", run_at=JAN)
    gated_result = build_with("1,cat\n2,eel\n3,eel\n4,\n", run_at=FEB, tests="gate")
    assert_rows_equal(
        gated_result.summary(),
        ("pets", "passed", 4, 0),
        ("named", "failed", 4, 3),
        *(
            (name, "skipped", None, None)
            for name in ("kinds", "arrivals", "kinds_history")
        ),
    )
    assert_rows_equal(warehouse.read("kinds"), ("cat", 1))

    assert build_with("2,eel\n", run_at=MAR).outcomes["named"] == "failed"
    assert_rows_equal(warehouse.read("kinds"), ("eel", 1))


def test_models_must_be_listed_in_dependency_order(warehouse):
    with pytest.raises(ValueError, match="later"):
        build(
            warehouse,
            [View("first", "SELECT * FROM {{later}}"), View("later", "SELECT 1 AS n")],
        )


def test_incremental_sql_model_filters_scan_by_its_high_water_mark(
    spark, warehouse, shop_dir
):
    data = ShopData(spark, shop_dir)
    build(warehouse, milestone_models(data.as_of(at("2024-01-15"))))
    source, model, _ = milestone_models(data)
    build(warehouse, [source])
    delta_df = warehouse.sql(model.later)
    assert min(row.last_loaded_at for row in delta_df.collect()) == at(
        "2024-02-01 02:00"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"DataFilters: \[[^\]]*loaded_at#\d+ > (Reused)?Subquery",
            get_physical_plan(delta_df.select("*")),
        )


def test_cross_model_rule_gates_downstream_models(warehouse):
    def run_build(paid_amount):
        models = [
            Table("due", "SELECT 1 AS id, 10 AS due", key="id"),
            Table("paid", f"SELECT 1 AS id, {paid_amount} AS paid", key="id"),
            Rule(
                "overpaid",
                "SELECT id FROM {{due}} JOIN {{paid}} USING (id) WHERE paid > due",
            ),
            Table("report", "SELECT * FROM {{paid}}", key="id", after=["overpaid"]),
        ]
        return list(build(warehouse, models, tests="gate").outcomes.values())

    assert run_build(9) == ["passed"] * 4
    assert run_build(11) == ["passed", "passed", "failed", "skipped"]
    assert_rows_equal(warehouse.read("report"), (1, 9))
    assert warehouse.names() == ["due", "paid", "report"]
