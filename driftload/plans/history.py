"""Jobs that store the load history, restore a table from it, and expire old runs."""

import logging
from collections import defaultdict
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.concurrency import run_concurrently
from driftload.control import is_in, create_local_df, cache_small_table
from driftload.functions.aggregates import row_count
from driftload.functions.dates import utc, to_ver_date
from driftload.operators.history import (
    REMOVABLE_VERDICTS,
    SUCCEEDED,
    LoadHistory,
    classify_runs_for_retention,
)
from driftload.scratch import materialize
from driftload.sinks.table import PartitionValue, PublishedTable, StagedRows
from driftload.sinks.warehouse import Warehouse
from driftload.sources.datasets import dataset_schema

log = logging.getLogger(__name__)

HISTORY_TABLE = "load_history"
RUN_LOG_TABLE = "load_history_runs"


def store_history(history: LoadHistory, warehouse: Warehouse) -> None:
    """Publish the run log and rows, partitioning rows so each run can be read or dropped alone."""
    history_table = warehouse.table(HISTORY_TABLE, partition_by="run_id")
    history_table.replace_partitions(
        history_table.stage(history.rows, rebalance=not history.is_clustered)
    )
    run_log = warehouse.table(RUN_LOG_TABLE, partition_by=None)
    run_log.replace(run_log.stage(history.runs, rebalance=False))


def record_load(
    warehouse: Warehouse, df: DataFrame, day: date, loaded_at: datetime
) -> None:
    """Append the source columns of a completed load to the stored history as the next run.

    The history keeps the union of all runs' columns. The run log is written last, so if this fails
    partway, the run's rows are never read and later expire as orphans.
    """
    run_log = warehouse.table(RUN_LOG_TABLE, partition_by=None)
    run_log.create_if_absent(dataset_schema("job_runs"))
    history_table = warehouse.table(HISTORY_TABLE, partition_by="run_id")
    last_logged_id = run_log.read().agg(F.max("run_id")).first()[0] or 0
    run_id = max([last_logged_id, *history_table.partitions()]) + 1
    run_rows_df = df.select(F.lit(run_id).cast("bigint").alias("run_id"), "*")
    history_table.append(history_table.stage(run_rows_df, rebalance=False))
    entry = (run_id, to_ver_date(day), utc(loaded_at), SUCCEEDED, df.columns)
    run_log.append(create_local_df(warehouse.spark, [entry], run_log.schema()))


def read_history(warehouse: Warehouse) -> LoadHistory:
    runs_df = warehouse.table(RUN_LOG_TABLE).read()
    return LoadHistory(
        runs_df, warehouse.table(HISTORY_TABLE).read(), is_clustered=True
    )


def restore_table(
    history: LoadHistory, table: PublishedTable, as_of: datetime | None = None
) -> set[PartitionValue]:
    """Restore each date partition to its latest successful run up to `as_of` (default: now).

    Only partitions whose stored run differs are rewritten or removed, and their dates are returned.
    The history is not modified, so restoring to the present undoes a rollback.
    """
    runs_df = cache_small_table(
        history.latest_runs(as_of).select("partition_date", "run_id")
    )
    target_run_ids = dict(runs_df.collect())
    current_run_ids = _get_run_ids_by_partition(table)
    changed_days = {day for day, _ in target_run_ids.items() ^ current_run_ids.items()}
    runs_to_restore_df = runs_df.where(is_in("partition_date", changed_days))
    staged = table.stage(
        history.rows_of(runs_to_restore_df), rebalance=not history.is_clustered
    )
    table.replace_partitions(staged, cleared=changed_days)
    return changed_days & {*current_run_ids, *table.partitions()}


def write_with_run_schemas(history: LoadHistory, table: PublishedTable) -> None:
    """Write each date's latest successful run with only that run's source columns.

    The table declares all columns. Parquet resolves them by name, so older files return null for
    missing columns and are never rewritten. There is one write per schema version, not per date.
    """
    runs_df = cache_small_table(history.latest_runs())
    columns = history.value_columns
    table.create_if_absent(history.rows_of(runs_df).schema)
    schema_versions = defaultdict(dict)
    for run in runs_df.collect():
        missing_columns = tuple(
            name for name in columns if name not in run.source_columns
        )
        schema_versions[missing_columns][run.partition_date] = run.run_id

    def stage_version(missing_columns: tuple[str, ...]) -> StagedRows:
        df = history.rows_of(
            runs_df.where(is_in("run_id", schema_versions[missing_columns].values()))
        )
        return table.stage(
            df.drop(*missing_columns), rebalance=not history.is_clustered
        )

    for missing_columns, staged in zip(
        schema_versions,
        run_concurrently(table.spark, stage_version, schema_versions),
        strict=True,
    ):
        table.replace_partitions(staged, cleared=schema_versions[missing_columns])


def expire_loads(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Drop runs from the stored history that are not needed for reads as of `cutoff` or later.

    Whole partitions are dropped, so no rows are rewritten. Their files are deleted if the current
    run wrote them; files from earlier runs are listed as unused and left for storage cleanup.
    Returns each run's retention verdict and row counts.
    """
    history = read_history(warehouse)
    table = warehouse.table(HISTORY_TABLE)
    retention_df = materialize(
        classify_runs_for_retention(
            history, _count_rows_per_run(table, "rows_before"), cutoff
        )
    )
    removable_df = retention_df.where(
        F.col("verdict").isin(*REMOVABLE_VERDICTS) & (F.col("rows_before") > 0)
    )
    table.drop_partitions(
        [run_id for (run_id,) in removable_df.select("run_id").collect()]
    )
    if unused_folders := table.remove_own_unused():
        log.info(
            "%d folders of %s await the storage's clean-up",
            len(unused_folders),
            table.full_name,
        )
    report_df = retention_df.join(
        _count_rows_per_run(table, "rows_after"), "run_id", "left"
    )
    return materialize(report_df.fillna(0))


def _get_run_ids_by_partition(
    table: PublishedTable,
) -> dict[PartitionValue, int | None]:
    """Map each partition date to its run ID, or to None if it has mixed or null run IDs."""
    if not table.exists():
        return {}
    is_single_run = (F.min("run_id") == F.max("run_id")) & (
        F.count("run_id") == row_count()
    )
    run_ids_df = (
        table.read()
        .groupBy("partition_date")
        .agg(F.when(is_single_run, F.min("run_id")))
    )
    return dict(run_ids_df.collect())


def _count_rows_per_run(table: PublishedTable, count_column: str) -> DataFrame:
    return table.read().groupBy("run_id").agg(row_count().alias(count_column))
