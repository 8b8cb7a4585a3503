"""Models that apply the string, datetime, array and cast functions to entire tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import functions as fn
from tablewright.functions.times import PERIODS, UNITS
from tablewright.shop.data import ShopData


def fn_length_position_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each note's length and the position of 'fragile', and mask the tracking code."""
    return _select_shipment_columns(
        spark,
        data_dir,
        note_chars=fn.length("note"),
        note_bytes=fn.length("note", "byte"),
        fragile_at=fn.position("fragile", "note"),
        shown_code=fn.right("tracking_code", F.col("shown_chars")),
    )


def fn_replace_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize route separators, build addresses, and prefix and suffix tracking codes."""
    return _select_shipment_columns(
        spark,
        data_dir,
        route_text=fn.replace("route", F.col("route_sep"), "/"),
        address=fn.concat("destination.postcode", F.lit(" "), "destination.city"),
        prefixed_code=fn.string_add("tracking_code", "ref:", "prepend"),
        suffixed_code=fn.string_add("tracking_code", "-R", "append"),
    )


def fn_split_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each route on its separator and extract the first three hubs and the last hub."""
    positions = {"first_hub": 1, "second_hub": 2, "third_hub": 3, "last_hub": -1}
    hubs = {
        name: fn.split_part("route", F.col("route_sep"), n)
        for name, n in positions.items()
    }
    return _select_shipment_columns(spark, data_dir, **hubs)


def fn_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each customer's id and names for surrogate keys and matching."""
    customers = ShopData(spark, data_dir).current(
        "raw_customers", "first_name", "last_name"
    )
    hash_columns = (fn.digest(name).alias(f"{name}_hash") for name in customers.columns)
    return customers.select("id", *hash_columns)


def fn_dateadd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipment's due time from its promised lead time, and its one-hour cutoff."""
    return _select_shipment_columns(
        spark,
        data_dir,
        due_at=fn.dateadd(F.col("promised_unit"), F.col("promised_in"), "created_at"),
        cutoff_at=fn.timestamp_add("created_at", 1, "hour"),
    )


def fn_date_trunc_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate ``created_at`` to each period and compute its month, quarter and year end dates."""
    starts = {f"{unit}_start": fn.date_trunc(unit, "created_at") for unit in PERIODS}
    ends = {
        f"{unit}_end": fn.last_day("created_at", unit)
        for unit in ("month", "quarter", "year")
    }
    return _select_shipment_columns(spark, data_dir, **starts, **ends)


def fn_datediff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boundaries crossed between shipment creation and delivery for each time unit."""
    abbreviations = {"millisecond": "milli", "microsecond": "micro"}
    differences = {
        f"diff_{abbreviations.get(unit, unit)}s": fn.datediff(
            "created_at", "delivered_at", unit
        )
        for unit in UNITS
    }
    return _select_shipment_columns(spark, data_dir, **differences)


def fn_current_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shipments created in the past and those delivered before today, in UTC."""
    return _select_shipment_columns(
        spark,
        data_dir,
        created_in_past=F.col("created_at") < fn.utc_now(),
        delivered_before_today=F.col("delivered_at").cast("date") < fn.utc_today(),
    )


def fn_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build arrays of each shipment's charges, tags with 'checked' appended, and search labels."""
    tags = F.coalesce("tags", fn.array_construct([], "string"))
    return _select_shipment_columns(
        spark,
        data_dir,
        charges=fn.array_construct(["quoted_cents", "billed_cents"], "bigint"),
        tags_checked=fn.array_append("tags", "checked"),
        all_labels=fn.array_concat(
            tags, fn.array_construct(["carrier", "tracking_code"], "string")
        ),
    )


def fn_safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text customs field as each type, returning null where parsing fails."""
    types = ("bigint", "numeric", "double", "boolean", "date", "timestamp")
    parsed_columns = {
        f"as_{name}": fn.parse_text("customs_text", name) for name in types
    }
    return _select_shipment_columns(spark, data_dir, **parsed_columns)


def fn_type_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast shipment columns to each portable type, and a boolean to a string."""
    return _select_shipment_columns(
        spark,
        data_dir,
        order_text=fn.safe_cast("order_id", "string"),
        shown_int=fn.safe_cast("shown_chars", "int"),
        weight_whole=fn.safe_cast("weight_kg", "bigint"),
        billed_float=fn.safe_cast("billed_cents", "float"),
        billed_numeric=fn.safe_cast("billed_cents", "numeric"),
        is_billed=fn.safe_cast("billed_cents", "boolean"),
        created_midnight=fn.safe_cast(F.col("created_at").cast("date"), "timestamp"),
        signed_text=fn.cast_bool_to_text("is_signed"),
    )


def _select_shipment_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    aliased_columns = (expr.alias(name) for name, expr in columns.items())
    return (
        ShopData(spark, data_dir)
        .table("shipments")
        .select("shipment_id", *aliased_columns)
    )
