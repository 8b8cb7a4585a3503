"""Cluster utilities: session setup, size estimates, shared directories and parallel jobs.

This is the only module that bypasses the DataFrame API to access the JVM directly.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from copy import copy
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MB = 1024 * 1024
UNKNOWN_SIZE = 2**63 - 1
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_PARALLEL_JOBS = 8

T = TypeVar("T")


def start_session(
    app_name: str = "tablewright", settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Capturing a Python call site for every Column dominates the runtime of small builds.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Every run of a model has the same plan, so its generated code is worth caching.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Buckets are stored sorted by key; this lets merges use that order instead of sorting.
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the inputs to ``rows`` without running a job.

    An input of unknown size counts as ``UNKNOWN_SIZE``, which exceeds any real size.
    """

    def sum_leaf_bytes(plan) -> int:
        leaves = plan.collectLeaves()
        return sum(
            int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
        )

    # A cached input's size is exact once materialized, but only a rough estimate until then.
    execution = rows._jdf.queryExecution()
    return min(
        sum_leaf_bytes(execution.analyzed()), sum_leaf_bytes(execution.withCachedData())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_min_partition_bytes(spark: SparkSession) -> int:
    """Return the size below which AQE coalesces shuffle partitions, or 0 if disabled."""
    coalesce_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if not all(spark.conf.get(key).lower() == "true" for key in coalesce_keys):
        return 0
    size = spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def run_catalog_command(spark: SparkSession, command: str) -> str:
    """Run a catalog command and return its single string result without the cost of a collect."""
    return (
        spark.sql(command)
        ._jdf.queryExecution()
        .commandExecuted()
        .rows()
        .head()
        .getString(0)
    )


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first failure, if any, is raised.
    """
    futures = []
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        for job in jobs:
            # Spark stores state in the caller's local properties, so each job needs its own copy.
            decorator = inheritable_thread_target(spark)
            futures.append(pool.submit(decorator(job) if callable(decorator) else job))
    return [future.result() for future in futures]


class Folder:
    """A directory on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_of(uri)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child.uri = f"{self.uri}/{name}"
        child._path = self._path_of(child.uri)
        return child

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Create a temporary directory shared by all executors and deleted on application exit."""
        folder = cls(
            spark, f"{_get_checkpoint_dir(spark)}/tablewright-{uuid.uuid4().hex}"
        )
        folder._files.mkdirs(folder._path)
        folder._files.deleteOnExit(folder._path)
        return folder

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def subfolders(self) -> list[str]:
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this directory."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(temp_file._path, False)) as file:
            file.write(content)
        temp_file.move_to(self / name)

    def read_text(self, name: str) -> str | None:
        """Read a small file in this directory, or return None if it does not exist."""
        if not (self / name).exists():
            return None
        with closing(self._files.open((self / name)._path)) as file:
            return file.readAllBytes().decode()

    def move_to(self, destination: Folder) -> None:
        """Rename this directory. The destination must not already exist."""
        if not self._files.exists(parent := destination._path.getParent()):
            self._files.mkdirs(parent)
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"cannot move {self.uri} to {destination.uri}")


def materialize(rows: DataFrame, parquet_options: dict | None = None) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back to avoid recomputation."""
    path = f"{Folder.scratch(rows.sparkSession).uri}/rows"
    rows.write.options(**(parquet_options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block, recomputing only if an executor is lost."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()
