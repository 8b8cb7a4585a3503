"""Jobs that load and validate the shop's CSV files from a single table of raw records."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.cluster import run_in_parallel
from tablewright.functions import forms, interval_micros
from tablewright.plans.seed import load_seed, load_seed_catalog, load_seed_folder
from tablewright.shop.data import ShopData
from tablewright.sources.inference import infer_types
from tablewright.sources.records import parse_records
from tablewright.sources.seeds import Seed
from tablewright.sqltext import names
from tablewright.tables import Warehouse

VOUCHERS = Seed.declared(
    {
        "id": forms.INTEGER,
        "amount": forms.NUMBER,
        "flag": forms.BOOLEAN,
        "created_on": forms.DATE,
        "created_at": forms.DATETIME,
        "name": forms.TEXT,
    }
)
LOYALTY_CARDS = Seed(
    names(
        "card_id, card_code, opted_in, batch_label, points, discount, pickup_day, spare"
    ),
    column_types={
        "card_id": forms.INTEGER,
        "card_code": forms.TEXT,
        "opted_in": forms.TEXT,
        "batch_label": forms.TEXT,
    },
)
SUPPORT_CALLS = Seed.declared(
    {
        "call_id": forms.INTEGER,
        "started_at": forms.ZONED_DATETIME,
        "duration": forms.DURATION,
        "remark": forms.TEXT,
    }
)
PRICE_LIST = Seed.declared(
    {"region": "string", "sku": "string", "price": "numeric", "valid_on": "date"},
    key="region, sku",
)
UPLOADS = {
    "reviews": Seed.declared(
        {"id": "bigint", "stars": "bigint", "written_on": "date", "body": "string"}
    ),
    "questions": Seed.declared({"id": "bigint", "body": "string"}),
}


def load_uploads(warehouse: Warehouse, root: str) -> DataFrame:
    """Load each ``UPLOADS`` folder under ``root`` into a table and report each record's outcome.

    Stored records are reported with their values from the table. Files are ordered by name, so
    the file that sorts last is treated as the latest.
    """

    def load_folder(name: str, seed: Seed) -> DataFrame:
        report = load_seed_folder(warehouse, name, f"{root}/{name}", seed)
        return report.select(
            F.lit(name).alias("folder"), "file", "line_no", "outcome", "row.*"
        )

    reports = run_in_parallel(
        warehouse.spark, [partial(load_folder, *upload) for upload in UPLOADS.items()]
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)


def get_file_records(raw_records: DataFrame, file_name: str) -> DataFrame:
    """Filter a table or stream of raw CSV records to one file and parse them."""
    return parse_records(
        raw_records.filter(F.col("file_name") == file_name).drop("file_name")
    )


def seed_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load every file into a typed, keyed table, and count its rejected and stored records."""
    data = ShopData(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return load_seed_catalog(
        warehouse, data.table("csv_files"), data.table("csv_records")
    )


def seed_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values."""
    data = ShopData(spark, data_dir)
    headers = parse_records(data.table("csv_files"), "header")
    return infer_types(headers, parse_records(data.table("csv_records")))


def seed_typed_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load vouchers with an explicit schema, using the first column as the primary key."""
    return _load_seed_file(spark, data_dir, warehouse, "vouchers", VOUCHERS)


def seed_column_types(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load loyalty cards, keeping codes that look like numbers, booleans or dates as strings."""
    cards = _load_seed_file(spark, data_dir, warehouse, "loyalty_cards", LOYALTY_CARDS)
    return cards.select(*LOYALTY_CARDS.column_types)


def seed_normalize_values(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load support calls with UTC timestamps and interval durations, returned as microseconds."""
    calls = _load_seed_file(spark, data_dir, warehouse, "support_calls", SUPPORT_CALLS)
    duration = interval_micros("duration").alias("duration_micros")
    return calls.select("call_id", "started_at", duration, "remark")


def seed_primary_key(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the price list, keeping the last record for each composite key."""
    return _load_seed_file(spark, data_dir, warehouse, "price_list", PRICE_LIST)


def seed_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list records that a load would reject, with the reason for each."""
    raw_records = ShopData(spark, data_dir).table("csv_records")
    return PRICE_LIST.rejected(get_file_records(raw_records, "price_list"))


def _load_seed_file(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    file_name: str,
    seed: Seed,
) -> DataFrame:
    records = get_file_records(
        ShopData(spark, data_dir).table("csv_records"), file_name
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    return load_seed(warehouse, file_name, seed, records).read()
