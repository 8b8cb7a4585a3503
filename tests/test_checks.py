from dataclasses import dataclass

from tablewright.operators.checks import (
    AcceptedValues,
    AssertEqual,
    NotNull,
    PrimaryKey,
    Relationship,
    RowCheck,
    Singular,
    Suite,
    Unique,
    flag_rows,
    run_checks,
)
from tablewright.operators.diff import diff_by_key, relation_diff
from tablewright.operators.profiles import balanced_boundaries, key_estimate
from tests.support import assert_rows_equal, frame

KEY_VALUE_SCHEMA = "id int, v string"
ROWS = [(1, "a"), (1, "a"), (2, "A"), (None, "it's"), (None, None)]


@dataclass(frozen=True)
class AtMostOne(RowCheck):
    column: str
    name = "at_most_one"

    def failure_sql(self):
        return f"{self.column} > 1"


def test_each_check_returns_its_failures(spark):
    df = frame(spark, KEY_VALUE_SCHEMA, *ROWS)
    parent_df = frame(spark, "k bigint", (2,), (2,), (None,))
    assert_rows_equal(NotNull("v").failures(df), (None, None))
    assert_rows_equal(Unique("id").failures(df), (1, 2))
    assert_rows_equal(AcceptedValues("v", ["A", "it's", None]).failures(df), ("a", 2))
    assert_rows_equal(AcceptedValues("id", []).failures(df), (1, 2), (2, 1))
    assert_rows_equal(Relationship("id", parent_df, "k").failures(df), (1,), (1,))
    assert_rows_equal(
        PrimaryKey("id").failures(df), (1, 2, "repeated"), (None, 2, "null_key")
    )


def test_assert_equal_is_null_safe(spark):
    df = frame(spark, "a int, b int", (1, 1), (None, None), (1, None), (1, 2))
    assert_rows_equal(AssertEqual("a", "b").failures(df), (1, None), (1, 2))


def test_run_checks_reports_passing_and_failing_checks(spark):
    df = frame(spark, KEY_VALUE_SCHEMA, *ROWS)
    no_rows_check = Singular("no_rows", lambda input_df: input_df)
    checks = [AtMostOne("id"), no_rows_check, NotNull("id"), NotNull("v")]
    suites = [Suite("m", df, checks), Suite("empty", df.limit(0), [no_rows_check])]
    assert_rows_equal(
        run_checks(suites),
        ("m", "id", "at_most_one", 1, "fail"),
        ("m", "id", "not_null", 2, "fail"),
        ("m", "v", "not_null", 1, "fail"),
        ("m", None, "no_rows", 5, "fail"),
        ("empty", None, "no_rows", 0, "pass"),
    )


def test_flag_rows_lists_all_failed_checks_per_row(spark):
    df = frame(spark, "id int", (1,), (1,), (2,), (3,), (None,))
    checks = [
        Unique("id"),
        AtMostOne("id"),
        Relationship("id", df.filter("id < 3"), "id"),
    ]
    assert_rows_equal(
        flag_rows(df, checks),
        *[(1, ["unique:id"])] * 2,
        (2, ["at_most_one:id"]),
        (3, ["at_most_one:id", "relationships:id"]),
        (None, []),
    )


def test_relation_diff_counts_duplicates_only_when_unmatched(spark):
    left_df = frame(spark, KEY_VALUE_SCHEMA, (1, "a"), (2, None), (3, "x"), (3, "x"))
    right_df = frame(
        spark, "v string, id bigint", ("a", 1), ("a", 1), ("a", 1), (None, 2), ("X", 3)
    )
    assert_rows_equal(relation_diff(left_df, right_df), (-1, 3, 5))
    assert_rows_equal(relation_diff(left_df, right_df, "id"), (-1, 0, 0))
    assert_rows_equal(relation_diff(left_df.limit(0), right_df.limit(0)), (0, 0, 0))


def test_diff_by_key_reports_first_matching_status(spark):
    source_df = frame(spark, KEY_VALUE_SCHEMA, (1, "a"), (2, None), (3, "c"), (4, "d"))
    replica_rows = [
        (1, "a"),
        (2, None),
        (2, None),
        (3, "c"),
        (3, None),
        (5, ""),
        (None, ""),
    ]
    replica_df = frame(spark, KEY_VALUE_SCHEMA, *replica_rows)
    assert_rows_equal(
        diff_by_key(source_df, replica_df, "id"),
        (2, "repeated", 2, None),
        (3, "changed", 2, "v"),
        (4, "missing", 0, None),
        (5, "extra", 1, None),
    )


def test_diff_by_key_compares_values_across_integer_widths(spark):
    source_df = frame(spark, "id bigint, n bigint", (1, 5), (2, 2**40))
    replica_df = frame(spark, "id int, n int", (1, 5), (2, 0))
    assert_rows_equal(diff_by_key(source_df, replica_df, "id"), (2, "changed", 1, "n"))


def test_estimates_stay_within_tolerance_beyond_exact_sketch_range(spark):
    min_key = 2**62 + 1
    df = spark.range(400_000).selectExpr(
        f"{min_key} + 2 * id AS k", "IF(id < 10, NULL, id) AS j"
    )
    for boundary_no, key in balanced_boundaries(df, "k", 16).collect():
        assert (
            key % 2 == 1 and abs((key - min_key) / 800_000 - boundary_no / 16) < 0.005
        )
    row_count, null_count, distinct_count = key_estimate(df, "k, j").first()
    assert (row_count, null_count) == (400_000, 10) and abs(
        distinct_count / 399_990 - 1
    ) < 0.02
    assert_rows_equal(key_estimate(df.filter("j IS NULL"), "j"), (10, 10, 0))
