"""Single-pass estimates for sizing tables and merges, computed with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from tablewright.functions.times import epoch_micros, from_epoch_micros
from tablewright.sqltext import Names, column_list_sql, names, quote, quote_columns

# Sketch sizes for a rank error under 0.1%, and a standard error of 0.4% in distinct counts.
QUANTILE_SKETCH_SIZE = 4096
DISTINCT_SKETCH_BITS = 16


def balanced_boundaries(df: DataFrame, column: str, num_partitions: int) -> DataFrame:
    """Estimate balanced range partition boundaries for an integer, date or timestamp column.

    Returns ``boundary_no`` from 1 to ``num_partitions - 1`` and ``boundary_key``, which is always
    a value from the column. A frequent value may appear as several boundaries. The result is
    empty if the column has no non-null values.
    """
    data_type = df.schema[column].dataType
    value = F.col(quote(column))
    is_temporal = isinstance(data_type, (DateType, TimestampNTZType))
    if num_partitions < 2 or not (is_temporal or isinstance(data_type, IntegralType)):
        raise ValueError(
            "boundaries need two partitions and an integer, date or time column"
        )

    # Unlike percentile_approx, the KLL sketch never converts 64-bit values to doubles.
    long_value = epoch_micros(value) if is_temporal else value.cast("bigint")
    sketch_df = df.agg(
        F.kll_sketch_agg_bigint(long_value, QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.count(value).alias("values"),
    )
    ranks = F.expr(
        f"array({', '.join(f'{n / num_partitions!r}D' for n in range(1, num_partitions))})"
    )
    quantiles = sketch_df.filter("values > 0").select(
        F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks)).alias(
            "place", "number"
        )
    )
    boundary = from_epoch_micros("number") if is_temporal else F.col("number")
    return quantiles.select(
        (F.col("place") + 1).alias("boundary_no"),
        boundary.cast(data_type).alias("boundary_key"),
    )


def key_estimate(df: DataFrame, key: Names, per: Names = ()) -> DataFrame:
    """Return exact ``row_count`` and ``null_keys`` and approximate ``distinct_keys`` per group.

    Only one sketch per task and group is shuffled, never the keys themselves.
    """
    key = names(key)
    has_null_key = " OR ".join(f"{column} IS NULL" for column in quote_columns(key))
    key_hash = f"IF({has_null_key}, NULL, xxhash64({column_list_sql(key)}))"
    sketch = f"hll_sketch_agg({key_hash}, {DISTINCT_SKETCH_BITS})"
    return df.groupBy(*quote_columns(names(per))).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({has_null_key}) AS null_keys"),
        F.expr(f"hll_sketch_estimate({sketch}) AS distinct_keys"),
    )
