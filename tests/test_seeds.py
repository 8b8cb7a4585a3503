"""All CSV data in these tests is synthetic, and some of it is intentionally malformed."""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright import Warehouse, load_seed_file
from tablewright.errors import InvalidSeedError
from tablewright.plans.seed import load_seed_catalog, load_seed_folder, table_name
from tablewright.shop.data import SCHEMAS
from tablewright.sources.records import parse_records, read_csv, write_csv
from tablewright.sources.seeds import Seed
from tests import support
from tests.csv_reader import parse_sequentially
from tests.support import (
    assert_rows_equal,
    at,
    to_multiset,
    check_cases_concurrently,
    frame,
)


def records(spark, *lines):
    return parse_records(
        frame(spark, "record_id bigint, record string", *enumerate(lines))
    )


def cells(spark, *lines):
    return [row.cells for row in records(spark, *lines).collect()]


@pytest.fixture
def load(warehouse, tmp_path):
    def load_text(text, **options):
        (tmp_path / "seed.csv").write_bytes(text.encode())
        return load_seed_file(
            warehouse, "t", str(tmp_path / "seed.csv"), **options
        ).read()

    return load_text


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\n\r\\😀', max_size=5), min_size=1, max_size=4),
        min_size=10,
    )
)
def test_cells_round_trip_through_python_csv_writer(spark, rows):
    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    assert cells(spark, *map(to_csv_line, rows)) == [
        [cell or None for cell in row] for row in rows
    ]


def test_malformed_quoting_yields_null_cells(spark):
    assert (
        cells(spark, '"open', 'a"b', '"a"b', '"a" ,b', ' "a"', '"""', "a\nb")
        == [None] * 7
    )


def test_long_cells_are_not_truncated(spark):
    long_cell = 'x,"\n' * 100_000
    assert cells(spark, '1,"' + long_cell.replace('"', '""') + '"') == [
        ["1", long_cell]
    ]


def test_load_infers_schema_and_normalizes_values(load):
    loaded_df = load(
        "id,amount,flag,day,moment,name,spare\r\n"
        '1.0,1.25,TRUE,2024-01-02,2024-01-02T06:04:05+03:00,"it""s,\nfine\\",\r\n'
        '2,3,,"",2024-01-02, padded ,\r\n'
    )
    expected_types = [
        "bigint",
        "double",
        "boolean",
        "date",
        "timestamp_ntz",
        "string",
        "bigint",
    ]
    assert [dtype for _, dtype in loaded_df.dtypes] == expected_types
    assert_rows_equal(
        loaded_df,
        (
            1,
            1.25,
            True,
            date(2024, 1, 2),
            at("2024-01-02 03:04:05"),
            'it"s,\nfine\\',
            None,
        ),
        (2, 3.0, None, None, at("2024-01-02"), " padded ", None),
    )


def test_declared_types_override_inference_and_invalid_records_are_rejected(load):
    column_types = {
        "code": "string",
        "price": "decimal(5, 2)",
        "took": "interval day to second",
    }
    text = "id,code,price,took\n1,007,1.5,1 00:00:02.000003\n2,1,1.555,\n3,1\n4,1,1,,extra\n,1,1,\n"
    assert_rows_equal(
        load(text, column_types=column_types),
        (1, "007", Decimal("1.5"), timedelta(1, 2, 3)),
    )


def test_deduplication_keeps_last_record_per_key_across_file_splits(spark, load):
    text = "a,b,n\n" + "".join(f"{n % 2},x,{3000 - n}\n" for n in range(3000))
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert_rows_equal(load(text, key="a, b"), (0, "x", 2), (1, "x", 1))


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_load_matches_sequential_parser_for_any_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        "\r",
        ",",
        '"',
        '""',
        "a",
        " ",
        '\n7,"b',
        'c"\n',
        '\n","\n',
        "\n8,é\n",
    ]
    bodies = [
        "\r\n1,a\r\n2,b\n3,c\n4,d\r\n",
        "\n1,10\r\n2,20\r\n3,30\r",
        '\n \n1,a\rb\n2,"open\n3,c\n4,"a"b\n5,"two\r\n\r\n6,lines"',
        "\n" + '"\n' * 9 + '1,"\n' + '","\n' * 5,
        "",
        "\r",
        ",other\n1,a,b\n",
        *("\n" + "".join(rng.choices(fragments, k=900)) for _ in range(3)),
    ]

    def check(header):
        csv_texts = [
            "\ufeff" * (index % 2) + header + body for index, body in enumerate(bodies)
        ]
        contents, expected = [*csv_texts, "", "\ufeff", f"\ufeff\ufeff{header}\n"], []
        (folder := tmp_path / str(len(header))).mkdir()
        for file_index, content in enumerate(contents):
            (file := folder / f"{file_index:02}.csv").write_bytes(content.encode())
            expected += [
                (str(file), *record) for record in parse_sequentially(content, header)
            ]
        last_position_by_key = {
            cells[0]: (file, line_no) for file, line_no, _, cells in expected if cells
        }

        def get_expected_outcome(file, line_no, parse_error, cells):
            if parse_error or cells[0] is None:
                return parse_error or "null_key", None
            return (
                ("stored", cells)
                if last_position_by_key[cells[0]] == (file, line_no)
                else ("superseded", None)
            )

        seed = Seed.declared(dict.fromkeys(header.split(","), "string"))
        report = load_seed_folder(Warehouse.scratch(spark), "t", str(folder), seed)
        assert to_multiset(report) == to_multiset(
            (*record[:2], *get_expected_outcome(*record)) for record in expected
        )

    split_conf = {"spark.sql.files.maxPartitionBytes": split_bytes}
    with support.settings(spark, split_conf | support.LARGE_DATA_CONF):
        check_cases_concurrently(check, ["id", "id,v"])


def test_rejected_records_are_counted_and_raise_in_strict_mode(load, caplog):
    text = 'id,v\r\n1,10\r\n2,"20\n3,30\n,40\n'
    assert_rows_equal(load(text), (1, 10), (3, 30))
    assert "1 malformed, 1 null_key" in caplog.text
    with pytest.raises(InvalidSeedError, match="1 malformed"):
        load(text, strict=True)


def test_header_names_do_not_collide_with_internal_columns(load):
    assert_rows_equal(
        load("_rows,_record_id,_winner,cells,key\n1,2,3,4,5\n1,6,7,8,9\n"),
        (1, 6, 7, 8, 9),
    )


def test_header_only_file_creates_empty_table(load):
    loaded_df = load("closed_on,reason\n")
    assert (loaded_df.columns, loaded_df.count()) == (["closed_on", "reason"], 0)


def test_keys_compare_by_typed_value_unless_fractional(load):
    assert_rows_equal(
        load("k,j\ntrue,2024-01-02\nTRUE,2024-01-02T03:00:00+03:00\n", key="k, j"),
        (True, at("2024-01-02")),
    )
    assert_rows_equal(load("k\n01\n1\n+1.0\n"), (1,))
    assert_rows_equal(load("k\n1.5\n1.50\n"), ("1.5",), ("1.50",))


@pytest.mark.parametrize(
    "text, key", [("", None), ("a,a\n", None), ("a,\n", None), ("a\n", "b")]
)
def test_rejects_invalid_headers(load, text, key):
    with pytest.raises(InvalidSeedError):
        load(text, key=key)


def test_rejected_records_report_first_applicable_reason(spark):
    seed = Seed.declared({"id": "int", "day": "date"})
    lines = ["1,", '"1,', ",soon", "01,2024-01-01", "1,soon", "2,"]
    rejected_df = seed.rejected(records(spark, *lines)).select("record_id", "reason")
    assert_rows_equal(
        rejected_df,
        (0, "superseded"),
        (1, "malformed"),
        (2, "null_key"),
        (4, "bad_value"),
    )


def test_catalog_load_is_idempotent(spark, warehouse):
    files_df = frame(
        spark, SCHEMAS["csv_files"], ("A b.csv", "id,n", None), ("a_b_csv", "x", None)
    )
    records_df = frame(
        spark, SCHEMAS["csv_records"], (1, "A b.csv", "1,2"), (2, "A b.csv", ",2.5")
    )
    for _ in range(2):
        report = load_seed_catalog(warehouse, files_df, records_df)
        assert_rows_equal(
            report, ("A b.csv", 2, 2, 0, 1, 1), ("a_b_csv", 1, 0, 0, 0, 0)
        )
    assert warehouse.names() == ["a_b_csv", table_name("A b.csv")]
    assert warehouse.read(table_name("A b.csv")).dtypes == [
        ("id", "bigint"),
        ("n", "double"),
    ]


def test_csv_export_round_trips(spark, tmp_path):
    ddl = "id bigint, name string, day date, moment timestamp_ntz"
    names = [
        None,
        "",
        " a ",
        'b,"c"',
        '"',
        "d\ne",
        "f\r\ng\r",
        "\\",
        '\\"',
        "#h",
        "\\N",
        "i\0j",
    ]
    timestamp = at("2024-03-10 02:30:00.000001")
    rows = [
        (row_id, name, date(1, 1, 1), timestamp) for row_id, name in enumerate(names)
    ]
    write_csv(frame(spark, ddl, *rows), str(tmp_path / "export"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "export"), ddl), *rows)
