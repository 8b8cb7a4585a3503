"""Test every job on the shop test data and on a small edge-case dataset (``odd_shop``).

The edge-case dataset is planned as if it were large, in a non-UTC session with ANSI mode disabled.
"""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tablewright.jobs import (
    checks,
    checks_sql,
    incremental,
    incremental_sql,
    marts,
    marts_sql,
    relational,
    relational_sql,
    tables,
)
from tests.expected_results import EXPECTED
from tests.odd_shop import generate_edge_case_tables, write_shop_tables
from tests.support import (
    LARGE_DATA_CONF,
    NON_DEFAULT_SESSION_CONF,
    assert_matches_sql,
    run_concurrently,
    run_sql,
    settings,
)


@pytest.fixture(scope="module", params=["shop", "odd_shop"])
def folder(request, spark):
    with settings(
        spark,
        (
            LARGE_DATA_CONF | NON_DEFAULT_SESSION_CONF
            if request.param == "odd_shop"
            else {}
        ),
    ):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    def check_job(job):
        assert_matches_sql(job(spark, folder), EXPECTED[job], folder)

    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    return run_concurrently(
        check_job, dict.fromkeys(test.callspec.params["job"] for test in selected_tests)
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


def test_materialized_staging_produces_same_totals(spark, odd_shop_dir):
    totals_df = incremental.incremental_staging(spark, odd_shop_dir, staging="table")
    assert_matches_sql(totals_df, incremental_sql.CUSTOMER_ACTIVITY, odd_shop_dir)


def test_gated_build_runs_marts_when_staging_passes(spark, tmp_path):
    data_dir = write_shop_tables(
        tmp_path, generate_edge_case_tables(only_listed_values=True)
    )
    results_df = marts.shop_build_gated(spark, data_dir)
    assert_matches_sql(results_df, marts_sql.GATED_BUILD_RESULTS, data_dir)
    assert results_df.filter("relation_name = 'orders'").first().outcome == "failed"


def test_hash_partitioning_colocates_rows_by_customer(spark, folder):
    stored_df = tables.table_hash_partition(spark, folder)
    expected_sql = "SELECT customer_id, extracted_at, email, tier FROM account_extracts"
    assert_matches_sql(stored_df.drop("partition_no"), expected_sql, folder)
    assignments = set(stored_df.select("customer_id", "partition_no").collect())
    partition_sizes = Counter(partition for _, partition in assignments)
    assert len(assignments) == len(dict(assignments))
    assert sorted(partition_sizes) == list(range(tables.HASH_PARTITIONS))
    assert max(partition_sizes.values()) <= 2 * len(assignments) / len(partition_sizes)


def test_upserts_keep_each_product_in_one_hash_partition(spark, folder):
    stored_df = incremental.incremental_hash_partitioned(spark, folder)
    assert_matches_sql(
        stored_df.drop("partition_no"), incremental_sql.LATEST_STOCK, folder
    )
    assignments = set(stored_df.select("product_id", "partition_no").collect())
    assert len(assignments) == len(dict(assignments))
    assert set(dict(assignments).values()) <= set(range(tables.HASH_PARTITIONS))


def test_balanced_boundaries_approximate_quantiles(spark, folder):
    _, rows = run_sql(
        "SELECT user_id FROM raw_orders WHERE user_id IS NOT NULL ORDER BY 1", folder
    )
    values = [value for (value,) in rows]
    boundaries = sorted(tables.table_balanced_boundaries(spark, folder).collect())
    assert [boundary_no for boundary_no, _ in boundaries] == list(range(1, 16))
    assert [key for _, key in boundaries] == sorted(key for _, key in boundaries)
    for boundary_no, key in boundaries:
        assert key in values
        assert bisect_left(values, key) <= (boundary_no / 16 + 0.005) * len(values) + 1
        assert bisect_right(values, key) >= (boundary_no / 16 - 0.005) * len(values) - 1


def test_key_estimates_approximate_exact_counts(spark, folder):
    exact = {row[:4]: row[4] for row in run_sql(checks_sql.EXACT_KEY_COUNTS, folder)[1]}
    estimated = {
        row[:4]: row[4] for row in checks.check_key_estimate(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_any_value_returns_city_from_same_postcode(spark, folder):
    expected = {
        row[0]: row[1:]
        for row in run_sql(relational_sql.CITIES_PER_POSTCODE, folder)[1]
    }
    actual = relational.agg_any_value(spark, folder).collect()
    assert sorted(row.postcode for row in actual) == sorted(expected)
    for postcode, city, shipment_count in actual:
        cities, expected_count = expected[postcode]
        assert city in (cities or [None])
        assert shipment_count == expected_count
