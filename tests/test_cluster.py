import threading
from functools import partial
from types import SimpleNamespace

import pytest

from tablewright import KeyedTable
from tablewright.cluster import Folder, run_in_parallel
from tests.support import list_data_files


def test_scratch_tables_are_stored_in_checkpoint_dir(spark, warehouse):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    table = KeyedTable(warehouse, "t", "id").write(spark.range(3))
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in list_data_files(table)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Folder.scratch(SimpleNamespace(sparkContext=sc, conf={}))


def test_parallel_jobs_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_parallel_jobs_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = threading.Barrier(2, timeout=60)

    def append_to_label(suffix):
        sc.setLocalProperty("label", sc.getLocalProperty("label") + suffix)
        write_barrier.wait()
        return sc.getLocalProperty("label")

    sc.setLocalProperty("label", "job ")
    assert run_in_parallel(
        spark, [partial(append_to_label, name) for name in "ab"]
    ) == ["job a", "job b"]
