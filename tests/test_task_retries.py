"""Tests for tasks that fail partway through and are retried, as happens after executor loss."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from driftload.scratch import materialize
from driftload.sinks.export import export_result, read_export
from tests.faults import INJECTED_FAULT_MESSAGE
from tests.feed import jan

TASKS = 2
ROWS_PER_TASK = 50_000


def make_rows_failing_once(spark):
    """Return a DataFrame of sequential IDs where each task's first attempt fails on its last row."""

    @F.udf("bigint")
    def get_attempt_or_fail(row_id):
        attempt_no = TaskContext.get().attemptNumber()
        if attempt_no == 0 and (row_id + 1) % ROWS_PER_TASK == 0:
            raise OSError(INJECTED_FAULT_MESSAGE)
        return attempt_no

    df = spark.range(0, TASKS * ROWS_PER_TASK, 1, TASKS)
    return df.withColumns(
        {"attempt": get_attempt_or_fail("id"), "partition_date": F.lit(jan(1))}
    )


def assert_only_retry_output_committed(df):
    stats = df.agg(F.count("*"), F.count_distinct("id"), F.min("attempt")).first()
    assert stats == (TASKS * ROWS_PER_TASK, TASKS * ROWS_PER_TASK, 1)


def test_table_writes_each_row_once_and_reports_correct_row_count(spark, warehouse):
    table = warehouse.table()
    staged = table.replace(table.stage(make_rows_failing_once(spark), rebalance=False))
    assert staged.row_count == TASKS * ROWS_PER_TASK
    assert_only_retry_output_committed(table.read())


def test_export_writes_each_row_once(spark, tmp_path):
    export_result(make_rows_failing_once(spark), str(tmp_path))
    assert_only_retry_output_committed(read_export(spark, str(tmp_path)))


def test_materialize_writes_each_row_once(spark):
    assert_only_retry_output_committed(materialize(make_rows_failing_once(spark)))
