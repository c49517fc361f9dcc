from threading import Barrier

import pytest

from driftload.concurrency import run_concurrently
from driftload.scratch import create_scratch_folder, scratch_scope


def test_jobs_run_concurrently_and_return_results_in_input_order(spark):
    start_barrier = Barrier(3, timeout=30)

    def count_rows(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, count_rows, [30, 10, 20]) == [30, 10, 20]


def test_failure_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(60 // divisor), range(7))
    assert sorted(results) == [10, 12, 15, 20, 30, 60]


def test_jobs_inherit_scratch_scope_and_local_properties(spark):
    sc = spark.sparkContext

    def write_scratch_file(purpose):
        folder = create_scratch_folder(spark, purpose)
        (folder / "note").write_line(purpose)
        return folder, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    with scratch_scope():
        results = run_concurrently(spark, write_scratch_file, ["one", "other"])
    sc.setLocalProperty("owner", None)
    assert [(folder.exists(), owner) for folder, owner in results] == [
        (False, "caller")
    ] * 2
