"""A small synthetic shop dataset covering the edge cases that each table's keys allow."""

import hashlib
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tablewright.shop.data import PAYMENT_METHODS, SCHEMAS, STATUSES
from tests.support import make_arrow_table

LOAD_TIMESTAMPS = [
    datetime(2024, 1, 1, 2),
    datetime(2024, 2, 1, 2),
    datetime(2024, 3, 10, 2, 30, 0, 250),
]
STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "x|y",
    'say "no", twice',
    "two\nlines",
    "😀",
]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 499_500),
    datetime(1582, 10, 10, 12),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23),
    datetime(2024, 1, 1),
    datetime(2024, 1, 31, 2),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 2, 2),
    datetime(2024, 3, 10, 2, 30, 0, 500_000),
]
DATES = [
    None,
    date(1970, 1, 1),
    date(2023, 12, 1),
    date(2024, 1, 15),
    date(2024, 3, 31),
]
AMOUNTS = [None, 0, 99, 199, -199, -5000, 12_300, 5_000_000_000]

INTEGER_STRINGS = ["1", "01", "+1", "2", "3", "-4", "5.0", str(2**63 - 1), str(2**63)]
NUMERIC_STRINGS = [
    "1.5",
    "1.50",
    "-0.1234567895",
    "9" * 13 + ".9999999995",
    "1e3",
    "1e999",
    ".5",
    "7",
]
DATE_STRINGS = [
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "2024-1-2",
    "2024-03-10",
]
TIMESTAMP_STRINGS = [
    "2024-03-10T02:30:00",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00Z",
    "2024-03-10T02:30:00.25",
    "2024-03-10T02:30:00.1234567",
    "2024-03-10T24:00:00",
    "2024-01-01T00:15:00+05:30",
    "2024-01-01T00:15:00-00:30",
    "2024-01-01T00:15:00+18:00",
    "2024-01-01T00:15:00+18:01",
]
BOOLEAN_STRINGS = ["true", "FALSE", "True", "yes", "1"]
DURATION_STRINGS = [
    "1 00:00:02.000003",
    "99999 23:59:59.999999",
    "0 00:00:00.5",
    "0 24:00:00",
]
FREE_TEXT_STRINGS = [
    "plain",
    " padded ",
    "back\\slash",
    'a "b", c',
    "two\r\nlines",
    "１２",
]
TYPED_STRINGS = [
    *INTEGER_STRINGS,
    *NUMERIC_STRINGS,
    *DATE_STRINGS,
    *TIMESTAMP_STRINGS,
    *BOOLEAN_STRINGS,
]

CSV_FILES = {
    "vouchers": (
        "id,amount,flag,created_on,created_at,name",
        None,
        [
            INTEGER_STRINGS,
            NUMERIC_STRINGS,
            BOOLEAN_STRINGS,
            DATE_STRINGS,
            TIMESTAMP_STRINGS[:4],
            FREE_TEXT_STRINGS,
        ],
    ),
    "loyalty_cards": (
        "card_id,card_code,opted_in,batch_label,points,discount,pickup_day,spare",
        None,
        [
            INTEGER_STRINGS,
            ["007"],
            ["TRUE"],
            DATE_STRINGS,
            ["12.0"],
            ["1", "0.5"],
            FREE_TEXT_STRINGS,
            [""],
        ],
    ),
    "support_calls": (
        "call_id,started_at,duration,remark",
        "call_id",
        [
            [str(i) for i in range(60)],
            TIMESTAMP_STRINGS,
            DURATION_STRINGS,
            FREE_TEXT_STRINGS,
        ],
    ),
    "price_list": (
        "region,sku,price,valid_on",
        "region, sku",
        [
            ["north", "North", "north "],
            FREE_TEXT_STRINGS,
            NUMERIC_STRINGS,
            DATE_STRINGS,
        ],
    ),
    "Odd Names.csv": (
        '"a.b",A.B,"x, `y`",when',
        "a.b,A.B",
        [
            ["1", "01", "1.0", "2"],
            ["1.5", "1.50"],
            BOOLEAN_STRINGS[:3],
            ["2024-01-02", *TIMESTAMP_STRINGS[6:]],
        ],
    ),
    "closed_days": ("closed_on,reason", None, []),
    "badly_quoted": ('a,"b', None, [["1"], ["2"]]),
    "unnamed_column": ("a,,c", None, [["1"], ["2"], ["3"]]),
    "repeated_column": ("a,a", None, [["1"], ["2"]]),
    "unknown_key": ("a,b", "c", [["1"], ["2"]]),
}


def write_shop_tables(output_dir, tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed=0, only_listed_values=False):
    """Generate rows for every table. In non-unique ID columns, a hot key fills about 1/3 of rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_id(upper_bound):
        return 3 if rng.random() < 0.33 else choice([None, *range(1, upper_bound)])

    def random_timestamp():
        typical_ts = datetime(2023, 10, 1) + timedelta(days=5 * rng.randrange(36))
        return choice([choice(TIMESTAMPS), typical_ts, typical_ts])

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    def make_raw_rows(count, make_values):
        return add_duplicates(
            [(*make_values(), choice(LOAD_TIMESTAMPS), i) for i in range(count)]
        )

    def make_extract_rows(keys, make_values):
        return [
            (*key, *make_values(), load_ts)
            for key in keys
            for load_ts in LOAD_TIMESTAMPS
            if rng.random() < 0.7
        ]

    def make_product(product_id):
        return (
            product_id,
            choice(STRINGS),
            choice(STRINGS),
            choice(AMOUNTS),
            random_timestamp(),
        )

    def make_account():
        texts = [choice([None, "a", "a", "a", "A"]) for _ in range(4)]
        return (
            *texts[:3],
            choice([None, 5, 5]),
            choice([None, True, True]),
            texts[3],
            choice(TIMESTAMPS[:5]),
        )

    def make_shipment(shipment_id):
        return (
            shipment_id,
            skewed_id(30),
            skewed_id(12),
            choice(STRINGS),
            choice([*STRINGS, "AB😀123"]),
            choice([None, -1, 0, 2, 2**31 - 1]),
            choice([None, "", "a|b", "|a||", "a:::b::c", "a.b.c.d", "a→b→c"]),
            choice([None, "", "|", "::", ".", "→"]),
            choice(
                [
                    random_timestamp(),
                    random_timestamp(),
                    datetime(9999, 12, 31, 23, 30),
                    datetime(1, 1, 1),
                ]
            ),
            random_timestamp(),
            choice([None, 0, 1, 1, -1, 13, 2**31 - 1, -(2**31), 2**31]),
            choice(
                [
                    None,
                    "day ",
                    "dayss",
                    "YEARS",
                    "quarter",
                    "Month",
                    "week",
                    "weeK",
                    "second",
                ]
            ),
            choice([None, True, False]),
            choice(AMOUNTS),
            choice([*AMOUNTS, 10**13, 2**53 + 1]),
            choice([None, float("nan"), float("inf"), -1.9, 2.9, 2.0**63, -(2.0**63)]),
            choice([None, " 42 ", "42\n", "\t1", *TYPED_STRINGS]),
            choice([None, [], [None], ["checked", "x", "x"]]),
            choice([None, {"city": choice(STRINGS), "postcode": choice(STRINGS)}]),
            choice([None, "", "Fragile", "😀é fragile fragile"]),
        )

    shipments = [make_shipment(i) for i in (*range(200), -(2**63), 2**63 - 1)]
    mirrored_rows = [
        (row[0], row[1], row[3], row[9], row[14]) for row in shipments[20:]
    ]
    update_rows = [
        (skewed_id(220), skewed_id(3), choice(STRINGS), random_timestamp(), 99)
        for _ in range(60)
    ]
    products = [make_product(i) for i in range(2, 16)]
    versions = {}
    for _ in range(120):
        product_id, valid_from = skewed_id(12) or 1, random_timestamp()
        valid_from_iso = (
            f"{valid_from.isoformat(timespec='microseconds')}Z" if valid_from else ""
        )
        scd_id = hashlib.md5(f"{product_id}|{valid_from_iso}".encode()).hexdigest()
        versions[scd_id] = (
            scd_id,
            *make_product(product_id),
            valid_from,
            valid_from,
            choice([None, random_timestamp()]),
        )

    statuses = [*STATUSES, None] + ([] if only_listed_values else ["", "Placed"])
    methods = [*PAYMENT_METHODS, None] + ([] if only_listed_values else ["cash"])
    stock_keys = [(i, name) for i in range(6) for name in ("", "east", "East", "a|b")]
    return {
        "raw_customers": make_raw_rows(
            40, lambda: (skewed_id(15), choice(STRINGS), choice(STRINGS))
        ),
        "raw_orders": make_raw_rows(
            200,
            lambda: (
                skewed_id(40),
                skewed_id(20),
                choice(DATES),
                choice(statuses),
                random_timestamp(),
            ),
        ),
        "raw_payments": make_raw_rows(
            150,
            lambda: (
                skewed_id(70),
                skewed_id(45),
                choice(methods),
                choice(AMOUNTS),
                random_timestamp(),
            ),
        ),
        "account_extracts": make_extract_rows([(i,) for i in range(80)], make_account),
        "stock_extracts": add_duplicates(
            make_extract_rows(
                stock_keys, lambda: (choice([None, -1]), choice([None, ""]))
            )
        ),
        "products": products,
        "product_history": list(versions.values()),
        "shipments": shipments,
        "shipment_updates": add_duplicates(
            [(*row, choice(STRINGS[:2]), i) for i, row in enumerate(update_rows)]
        ),
        "shipment_mirror": add_duplicates(mirrored_rows + update_rows),
        "csv_files": [
            (name, header, key) for name, (header, key, _) in CSV_FILES.items()
        ],
        "csv_records": [(i, *row) for i, row in enumerate(_generate_csv_records(rng))],
        "csv_uploads": [
            (
                -(2**63),
                "questions",
                'id,body\r\n1,first\n2,"two\r\nlines"\n3,"open\n,x\n1.0,y',
            ),
            (9, "questions", "\ufeffid,body\n\n+01,second\n4,cut\r"),
            (10, "questions", "id,body\n1,third\n"),
            (11, "questions", ""),
            (2**63 - 1, "../other", "id,body\n1,a\n"),
        ],
    }


def _generate_csv_records(rng):
    def make_field(choices):
        value = "" if rng.random() < 0.15 else rng.choice(choices)
        needs_quotes = rng.random() < 0.2 or any(char in value for char in '",\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    for name, (_, _, columns) in CSV_FILES.items():
        for _ in range(120 if columns else 0):
            # Deliberately corrupt some records with an extra field or an unmatched quote.
            corruption = rng.choice([",extra", '"', *[""] * 12])
            yield name, ",".join(map(make_field, columns)) + corruption
