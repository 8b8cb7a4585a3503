"""Stream the edge-case shop dataset from multiple files, with restarts and a replayed micro-batch."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablewright import Warehouse
from tablewright.jobs import streams
from tablewright.shop.data import SCHEMAS
from tests.expected_results import EXPECTED
from tests.odd_shop import generate_edge_case_tables
from tests.support import make_arrow_table, assert_matches_sql, check_cases_concurrently

NUM_BATCHES = 3
STREAMED_TABLES_BY_JOB = {
    streams.stream_upsert: ["raw_payments"],
    streams.stream_seed_load: ["csv_records"],
    streams.stream_snapshot: ["raw_orders"],
    streams.stream_mart_orders: ["raw_orders", "raw_payments"],
    streams.stream_checks: ["raw_payments"],
}


@pytest.fixture
def resume(spark, monkeypatch):
    """Return a function that runs a job, reusing the warehouse from its previous run.

    With ``inject_failure=True``, the job fails after writing a batch but before committing it.
    """
    failing_warehouses = set()
    original_refresh = Warehouse.refresh

    def refresh_or_fail(warehouse, name):
        if warehouse in failing_warehouses:
            raise OSError("stopped before the batch was committed")
        original_refresh(warehouse, name)

    def run_job(job, input_dir, inject_failure=False):
        (failing_warehouses.add if inject_failure else failing_warehouses.discard)(
            warehouses[job]
        )
        return job(spark, input_dir, warehouses[job])

    warehouses = {job: Warehouse.scratch(spark) for job in STREAMED_TABLES_BY_JOB}
    monkeypatch.setattr(Warehouse, "refresh", refresh_or_fail)
    return run_job


def write_input_batch(job, input_dir, tables, batch_index, row_slice):
    """Write a Parquet file containing a slice of each table that the job streams.

    Non-streamed tables are written in full with the first batch.
    """
    for name, rows in tables.items():
        if name in STREAMED_TABLES_BY_JOB[job] or batch_index == 0:
            table_dir = Path(input_dir, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            batch_rows = (
                rows[row_slice] if name in STREAMED_TABLES_BY_JOB[job] else rows
            )
            pq.write_table(
                make_arrow_table(SCHEMAS[name], batch_rows),
                table_dir / f"{batch_index}.parquet",
            )


def test_results_are_independent_of_batching_and_restarts(resume, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    for rows in tables.values():
        random.Random(0).shuffle(rows)

    def check(job):
        input_dir = f"{tmp_path}/{job.__name__}"
        for batch_index in range(NUM_BATCHES):
            write_input_batch(
                job,
                input_dir,
                tables,
                batch_index,
                slice(batch_index, None, NUM_BATCHES),
            )
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="before the batch was committed"
                ):
                    resume(job, input_dir, inject_failure=True)
            assert_matches_sql(resume(job, input_dir), EXPECTED[job], input_dir)

    check_cases_concurrently(check, STREAMED_TABLES_BY_JOB)


def test_handles_empty_and_duplicate_only_batches(resume, tmp_path):
    tables = generate_edge_case_tables()

    def check(job):
        input_dir = f"{tmp_path}/{job.__name__}"
        for batch_index, row_slice in enumerate(
            (slice(0), slice(None), slice(-5, None))
        ):
            write_input_batch(job, input_dir, tables, batch_index, row_slice)
            result = resume(job, input_dir)
        assert_matches_sql(result, EXPECTED[job], input_dir)

    check_cases_concurrently(check, STREAMED_TABLES_BY_JOB)
