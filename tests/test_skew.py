"""Data skew tests in which one hot key accounts for a third of the rows.

Results must be exact, and no single task may process all of the hot key's rows.
"""

import pytest
from pyspark.sql import functions as F

from tablewright.cluster import cached, materialize
from tablewright.operators.ordered import (
    KeyOrder,
    following,
    greatest_before,
    last_non_null_before,
    previous,
)
from tablewright.operators.skew import HotKeys, lookup_join
from tests.support import to_multiset, get_physical_plan, settings

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark, as_if_large):
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def make_skewed_df(hot_key):
        return spark.range(0, NUM_ROWS, 1, 12).selectExpr(
            f"IF(id % 3 = 0, {hot_key}, id % 500) AS k",
            "id AS t",
            "IF(id % 700 < 20, hash(id), NULL) AS v",
        )

    with settings(spark, fixed_partitions_conf):
        yield make_skewed_df


def largest_task_share(df):
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("hot", ["7", "499", "NULL"])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti", "full"])
def test_salted_join_matches_unsalted_join(spark, skewed, how, hot):
    df = skewed(hot)
    lookup_df = spark.range(-5, 400).selectExpr("int(id) AS k", "-id AS w")
    salted_df = lookup_join(df, lookup_df, "k", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(df.join(lookup_df, "k", how))


@pytest.mark.parametrize(
    "columns", [["k", "t"], ["k"]], ids=["different_rows", "identical_rows"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, columns):
    joined_df = lookup_join(
        skewed("7").select(*columns), spark.range(500).toDF("k"), "k", "inner"
    )
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_sliced_scans_match_window_functions_and_distribute_hot_key(skewed, hot):
    df = skewed(hot)
    scanned_df = KeyOrder("k", "t", like=df).scan(
        df,
        a=previous("struct(v)"),
        b=following("t"),
        c=last_non_null_before("v"),
        d=greatest_before("v"),
    )
    ordered_window = "PARTITION BY k ORDER BY t"
    preceding_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected_df = df.selectExpr(
        "*",
        f"lag(struct(v)) OVER ({ordered_window})",
        f"lead(t) OVER ({ordered_window})",
        f"last(v) IGNORE NULLS OVER ({preceding_window})",
        f"max(v) OVER ({preceding_window})",
    )
    assert to_multiset(scanned_df) == to_multiset(expected_df)
    assert (
        largest_task_share(scanned_df) < 0.15 < 0.33 < largest_task_share(expected_df)
    )


def test_finds_no_hot_keys_in_uniform_or_empty_input(spark, as_if_large):
    assert HotKeys.find(spark.range(100_000), "xxhash64(id % 20000)") is None
    assert HotKeys.find(spark.range(0), "xxhash64(id)") is None


def test_lookup_is_broadcast_only_when_known_to_be_small(spark):
    large_df = materialize(
        spark.range(50_000).selectExpr("id AS k", "md5(string(id)) AS w")
    )
    small_keys_df = large_df.filter("w LIKE '000%'").select("k")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(large_df, small_keys_df, "k", "semi")
        )
        for keys_df, is_small in ((small_keys_df, True), (large_df.select("w"), False)):
            with cached(keys_df):
                keys_df.count()
                plan = get_physical_plan(
                    lookup_join(large_df, keys_df.select("*"), keys_df.columns, "semi")
                )
                assert ("Broadcast" in plan) == is_small
