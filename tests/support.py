"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.shop.data import SCHEMAS

# Make Spark plan small inputs as it would plan large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}


def at(text):
    return datetime.fromisoformat(text)


def make_arrow_table(ddl, rows):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, ddl, *rows):
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.11g}")
    return value


def assert_rows_equal(actual, *expected):
    assert to_multiset(actual) == to_multiset(expected)


def run_sql(sql, data_dir):
    """Run a DuckDB query on the shop tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    assert actual_df.columns == columns
    actual = to_multiset(actual_df)
    expected = to_multiset(rows)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"surplus: {extra[:3]}, lacking: {missing[:3]}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(function, arguments):
    """Call ``function`` on each argument in a thread pool and return completed futures by argument.

    Small Spark jobs spend most of their time waiting, so overlapping them saves time.
    """
    with ThreadPoolExecutor(6) as pool:
        return {argument: pool.submit(function, argument) for argument in arguments}


def check_cases_concurrently(check, cases):
    """Run a check on all cases concurrently and raise the first error, annotated with its case."""
    for case, future in run_concurrently(check, cases).items():
        if error := future.exception():
            error.add_note(f"in the case {case}")
            raise error


def list_data_files(table):
    """Return the paths of a table's data files."""
    return set(table.read().inputFiles())


@contextmanager
def work_done(spark):
    """Yield metrics for the block's jobs, setting ``shuffled`` and ``written`` row counts on exit.

    A streaming query uses its own job group, so the caller must assign that ID to ``group``.
    """
    sc = spark.sparkContext
    group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(getattr(metrics, "group", group))
    )
    stage_ids = {stage for job in jobs for stage in job.stageIds}
    # Spark may already have evicted skipped stages from the status store.
    stages = [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
