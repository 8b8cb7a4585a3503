import calendar
import hashlib
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright import functions as fn
from tablewright.functions.times import MICROS_PER_UNIT, MONTHS_PER_UNIT, PERIODS, UNITS
from tests.support import (
    NON_DEFAULT_SESSION_CONF,
    assert_rows_equal,
    at,
    frame,
    settings,
)

SESSION_CONFS = {
    "utc_ansi": {"spark.sql.session.timeZone": "UTC", "spark.sql.ansi.enabled": "true"},
    "unusual": NON_DEFAULT_SESSION_CONF,
}


@pytest.fixture(params=SESSION_CONFS)
def check(request, spark):
    """Yield a helper that checks an expression against ``(*inputs, expected)`` cases."""

    def assert_evaluates_to(expression, ddl, *cases):
        input_df = frame(spark, ddl, *(case[:-1] for case in cases))
        assert [row[0] for row in input_df.select(expression).collect()] == [
            c[-1] for c in cases
        ]

    with settings(spark, SESSION_CONFS[request.param]):
        yield assert_evaluates_to


def test_length_counts_characters_or_bytes(check):
    check(fn.length("s"), "s string", ("é😀", 2), ("", 0), (None, None))
    check(fn.length("s", "byte"), "s string", ("é😀", 6), (None, None))


def test_position_returns_zero_for_no_match_or_null(check):
    cases = [("lo", "😀hello", 5), ("Lo", "hello", 0), (None, "a", 0), ("a", None, 0)]
    check(fn.position(F.col("part"), "s"), "part string, s string", *cases)


def test_right(check):
    cases = [("abc😀", 2, "c😀"), ("abc", 2**40, "abc"), (None, 0, ""), ("abc", 0, "")]
    null_cases = [
        ("abc", -1, None),
        ("abc", None, None),
        (None, 2, None),
        (None, 2**40, None),
    ]
    check(fn.right("s", F.col("n")), "s string, n bigint", *cases, *null_cases)


def test_replace_is_literal(check):
    cases = [
        ("a.b", ".", "a/b"),
        ("a:::b", "::", "a/:b"),
        ("ab", "", "ab"),
        ("ab", None, "ab"),
    ]
    check(
        fn.replace("s", F.col("old"), "/"),
        "s string, old string",
        *cases,
        (None, "a", None),
    )


@pytest.mark.parametrize("number", [1, 2, 3, -1, -2, -4])
def test_split_part_matches_python_split(check, number):
    cases = [(None, "|", None)]
    for text in ("", "a", "a|b|c", "|a||", "a:::b::", "a.b", "x→y", "a\\Eb"):
        for delimiter in (None, "", "|", "::", ".", "→", "\\E"):
            parts = text.split(delimiter) if delimiter else [text]
            in_range = abs(number) <= len(parts)
            cases.append(
                (text, delimiter, parts[number - (number > 0)] if in_range else None)
            )
    check(fn.split_part("s", F.col("d"), number), "s string, d string", *cases)


def test_concat_and_string_add_propagate_null(check):
    check(
        fn.concat("a", "b"),
        "a string, b int",
        ("x", 1, "x1"),
        ("", 1, "1"),
        ("x", None, None),
    )
    check(fn.string_add("s", "it's"), "s string", ("a", "ait's"), (None, None))
    check(fn.string_add("s", "-", "prepend"), "s string", ("a", "-a"))


def test_digest(check):
    cases = [(text, hashlib.md5(text.encode()).hexdigest()) for text in ("", "é", " a")]
    check(fn.digest("s"), "s string", *cases, (None, None))


def test_array_functions_preserve_order_duplicates_and_nulls(check, spark):
    check(fn.array_construct(["a", "b"], "int"), "a int, b int", (1, None, [1, None]))
    check(
        fn.array_append("a", 1), "a array<int>", ([1], [1, 1]), ([], [1]), (None, None)
    )
    check(
        fn.array_concat("a", "a"),
        "a array<int>",
        ([2, None], [2, None, 2, None]),
        (None, None),
    )
    assert (
        spark.range(1).select(fn.array_construct([], "float")).dtypes[0][1]
        == "array<double>"
    )


def test_aggregates_skip_nulls(spark):
    groups = {1: [True, None, False], 2: [None, False], 3: [None]}
    df = frame(
        spark, "g int, flag boolean", *((g, v) for g in groups for v in groups[g])
    )
    actual_df = df.groupBy("g").agg(fn.bool_or("flag"), fn.any_value("flag").isNull())
    assert_rows_equal(actual_df, (1, True, False), (2, False, False), (3, None, True))


def test_pivot_returns_zero_for_missing_category_and_null_for_all_null_values(spark):
    df = frame(
        spark, "g int, kind string, n int", (1, "a", 5), (1, None, 7), (2, "a", None)
    )
    actual_df = df.groupBy("g").agg(*fn.pivot_sums("n", "kind", ["a", "b"], "{}_n"))
    assert actual_df.columns == ["g", "a_n", "b_n"]
    assert_rows_equal(actual_df, (1, 5, 0), (2, None, 0))


def test_equals_and_cast_bool_to_text(check):
    check(
        fn.equals("a", "b"),
        "a int, b int",
        (1, 1, True),
        (None, None, True),
        (1, None, False),
    )
    check(
        fn.cast_bool_to_text("b"),
        "b boolean",
        (True, "true"),
        (False, "false"),
        (None, None),
    )


def test_safe_cast_returns_null_for_invalid_or_out_of_range_values(check):
    double_cases = [
        (-1.9, -1),
        (float("nan"), None),
        (2.0**63, None),
        (-(2.0**63), -(2**63)),
    ]
    check(fn.safe_cast("x", "int"), "x double", *double_cases)
    check(fn.safe_cast("x", "bigint"), "x bigint", (2**63 - 1, 2**63 - 1))
    check(fn.safe_cast("x", "numeric"), "x bigint", (10**13, None), (-5, Decimal(-5)))
    check(
        fn.safe_cast("x", "smallint"),
        "x string",
        ("12", 12),
        ("abc", None),
        ("70000", None),
    )


@pytest.mark.parametrize(
    "to_type, readings, refused",
    [
        ("int", {" +042 ": 42}, ["1.0", "１２", "1\n", "9223372036854775808", ""]),
        (
            "numeric",
            {"-0.1234567895": Decimal("-0.12345679")},
            ["1e3", "10000000000000", "1."],
        ),
        ("float", {"2.5E-3": 0.0025}, ["1e999", "NaN", "1d", ".5"]),
        ("boolean", {"TRUE": True, "false": False}, ["1", "yes", "t"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "0000-01-01"],
        ),
        (
            "timestamp",
            {
                "2024-03-10T02:30:00.25Z": at("2024-03-10 02:30:00.250"),
                "2024-01-02": at("2024-01-02"),
            },
            ["2024-01-02 24:00:00", "2024-01-02T03:04", "2024-01-02T03:04:05+01:00"],
        ),
    ],
)
def test_parse_text_is_strict(check, to_type, readings, refused):
    cases = [*readings.items(), *((text, None) for text in [*refused, None])]
    check(fn.parse_text("s", to_type), "s string", *cases)


def sample_timestamps():
    rng = random.Random(0)
    anchors = [
        "1970-01-01",
        "1582-10-10",
        "2020-01-06",
        "2024-01-31",
        "2024-03-10 02:30",
    ]
    return [
        at(anchor) + timedelta(microseconds=rng.randint(-max_offset, max_offset))
        for anchor in anchors
        for max_offset in (0, 1500, 10**8, 10**11, 10**14)
    ]


def truncate_timestamp(ts, unit):
    if unit in MONTHS_PER_UNIT:
        return datetime(ts.year, ts.month - (ts.month - 1) % MONTHS_PER_UNIT[unit], 1)
    return ts - (ts - datetime.min) % timedelta(microseconds=MICROS_PER_UNIT[unit])


def add_units(ts, count, unit):
    if unit in MICROS_PER_UNIT:
        return ts + timedelta(microseconds=count * MICROS_PER_UNIT[unit])
    year, month = divmod(
        ts.year * 12 + ts.month - 1 + count * MONTHS_PER_UNIT[unit], 12
    )
    return ts.replace(
        year, month + 1, min(ts.day, calendar.monthrange(year, month + 1)[1])
    )


@pytest.mark.parametrize("unit", UNITS)
def test_datediff_counts_boundaries(check, unit):
    def count_boundaries(start, end):
        start = truncate_timestamp(start, unit)
        end = truncate_timestamp(end, unit)
        if unit in MONTHS_PER_UNIT:
            return (
                (end.year - start.year) * 12 + end.month - start.month
            ) // MONTHS_PER_UNIT[unit]
        return (end - start) // timedelta(microseconds=MICROS_PER_UNIT[unit])

    cases = [
        (a, b, count_boundaries(a, b))
        for a in sample_timestamps()
        for b in sample_timestamps()
    ]
    cases.append((None, at("2024-01-01"), None))
    check(fn.datediff("a", "b", unit), "a timestamp_ntz, b timestamp_ntz", *cases)


@pytest.mark.parametrize("unit", PERIODS)
def test_date_trunc(check, unit):
    cases = [(ts, truncate_timestamp(ts, unit)) for ts in sample_timestamps()]
    check(
        fn.date_trunc(f"{unit.upper()}S", "t"), "t timestamp_ntz", *cases, (None, None)
    )


def test_dateadd_with_a_unit_per_row(check):
    start = at("2024-01-31 12:00")
    cases = [
        (unit, count, ts, add_units(ts, count, unit))
        for unit in UNITS
        for count in (-13, 0, 1)
        for ts in sample_timestamps()
    ]
    cases += [
        ("Days", None, start, start),
        ("day", 2**31, start, start),
        ("day ", 1, start, None),
    ]
    cases += [("week", 2**31 - 1, start, None), ("year", -2024, start, None)]
    cases += [("day", 1, None, None)]
    check(
        fn.dateadd(F.col("u"), F.col("n"), "t"),
        "u string, n bigint, t timestamp_ntz",
        *cases,
    )


def test_dateadd_and_timestamp_add_with_constant_intervals(check):
    check(fn.dateadd("month", 1, "d"), "d date", (date(2024, 1, 31), at("2024-02-29")))
    cases = [
        (at("2024-03-10 01:30"), at("2024-03-10 02:30")),
        (at("9999-12-31 23:30"), None),
    ]
    check(fn.timestamp_add("t"), "t timestamp_ntz", *cases)


def test_last_day(check):
    for unit, month, day in (("month", 2, 29), ("quarter", 3, 31), ("year", 12, 31)):
        cases = [(date(2024, 2, 2), date(2024, month, day)), (None, None)]
        check(fn.last_day("d", unit), "d date", *cases)


def test_current_time_is_utc_in_any_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        now, today = spark.range(1).select(fn.utc_now(), fn.utc_today()).first()
    assert abs(
        now.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)
    assert today == now.date()


@pytest.mark.parametrize(
    "call",
    [
        lambda: fn.dateadd("fortnight", 1, "t"),
        lambda: fn.datediff("a", "b", "decade"),
        lambda: fn.date_trunc("second", "t"),
        lambda: fn.last_day("t", "week"),
        lambda: fn.timestamp_add("t", 1, "month"),
        lambda: fn.string_add("s", "x", "middle"),
        lambda: fn.split_part("s", ",", 0),
        lambda: fn.length("s", "word"),
        lambda: fn.parse_text("s", "binary"),
    ],
)
def test_invalid_arguments_raise_value_error(spark, call):
    with pytest.raises(ValueError):
        call()
