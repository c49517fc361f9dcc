"""Log one run per upload, so every stored row can be traced to the upload that triggered its load.

An upload triggers a load for its date, which reads the highest-priority daily file received so far.
A backlog is not processed sequentially: the manifest alone determines each run's source file, and
each date ends up with the rows of its latest successful run. A single job writes those rows, and
the files of superseded runs are only counted. Every file is read once.
"""

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftload.control import distinct_days, is_in, collect_ids, cache_small_table
from driftload.errors import SYSTEM_FAILURES
from driftload.functions.aggregates import max_row_per_group, all_not_null, row_count
from driftload.functions.dates import format_ver_date, name_digits, parse_ver_date
from driftload.operators.binding import BindingMode, read_rows
from driftload.operators.conform import stamp_processed_at, stamp_run_lineage
from driftload.operators.manifests import with_record_counts
from driftload.plans.evolution import sync_table_schema
from driftload.plans.staging import stage_parsed
from driftload.scratch import materialize
from driftload.sinks.table import PublishedTable, StagedRows
from driftload.sinks.warehouse import Warehouse
from driftload.sources.raw_files import RawFiles

log = logging.getLogger(__name__)

RUNS_TABLE = "upload_runs"


def process_new_uploads(
    bucket: RawFiles,
    warehouse: Warehouse,
    binding: BindingMode = BindingMode.NAME,
    now: datetime | None = None,
) -> DataFrame:
    """Start a run for each unprocessed upload in a bucket, and return the new ledger entries.

    A run overwrites its date partition in the feed table and stamps the rows with its `job_run_id`.
    A failed run leaves the table unchanged, and its `failure` is 'bad_date', 'no_file' or
    'unreadable'. The ledger is updated after the table, so a job that fails between the two writes
    can safely be rerun.
    """
    table = sync_table_schema(warehouse)
    schema = warehouse.declared_schema()
    ledger = warehouse.table(RUNS_TABLE, partition_by=None)
    bucket = bucket.settled()
    runs_df = materialize(_plan_runs(bucket, ledger))
    try:
        staged, counts_df = _execute_runs(runs_df, bucket, table, schema, binding, now)
    except SYSTEM_FAILURES:
        runs_df = _mark_runs_failed(
            runs_df,
            _find_unreadable_files(bucket, collect_ids(runs_df, "source_file_id")),
        )
        staged, counts_df = _execute_runs(runs_df, bucket, table, schema, binding, now)
    succeeded = all_not_null("source_file_id")
    run_state = F.when(succeeded, "SUCCEEDED").otherwise("FAILED").alias("run_state")
    entries_df = runs_df.join(counts_df, "source_file_id", "left").select(
        "file_id",
        "job_run_id",
        "ver_date",
        run_state,
        "failure",
        "source_file_id",
        "record_count",
    )
    staged_entries = ledger.stage(entries_df)
    table.replace_partitions(staged, distinct_days(runs_df.where(succeeded)))
    ledger.append(staged_entries)
    log.info(
        "%d runs left %d rows in %s",
        staged_entries.row_count,
        staged.row_count,
        table.full_name,
    )
    return staged_entries.read()


def get_run_lineage(warehouse: Warehouse) -> DataFrame:
    """Return every logged run with `stored_count`, the number of feed table rows with its ID."""
    runs_df = warehouse.table(RUNS_TABLE, partition_by=None).read()
    feed_df = warehouse.table().read()
    # A full load without lineage drops `job_run_id`, along with all rows that had a run ID.
    run_id = F.col("job_run_id") if "job_run_id" in feed_df.columns else F.lit("")
    counts_df = feed_df.groupBy(run_id.alias("job_run_id")).agg(
        row_count().alias("stored_count")
    )
    lineage_df = runs_df.join(counts_df, "job_run_id", "left").fillna(0, "stored_count")
    return lineage_df.select(*runs_df.columns, "stored_count")


def _plan_runs(bucket: RawFiles, ledger: PublishedTable) -> DataFrame:
    """Plan one run per new upload, with either a `source_file_id` to read or a `failure` reason.

    Logged uploads are ordered before new ones, so a late-arriving upload with an old timestamp
    cannot restore a superseded file.
    """
    new_files = bucket.without(ledger.read()) if ledger.exists() else bucket
    priority = F.struct("is_primary", "uploaded_at", "file_id").alias("standing")
    ver_date = F.coalesce(
        name_digits(F.col("object_key")), format_ver_date(F.col("uploaded_at"))
    )
    run_order = F.asc_nulls_first("is_new"), "uploaded_at", "file_id"
    top_priority_file = F.max("standing").over(
        Window.partitionBy("ver_date").orderBy(*run_order)
    )
    failure_reason = F.when(all_not_null("partition_date"), "no_file").otherwise(
        "bad_date"
    )
    return (
        bucket.manifest.select("file_id", "uploaded_at", ver_date.alias("ver_date"))
        .join(
            bucket.named_for_a_day().manifest.select("file_id", priority),
            "file_id",
            "left",
        )
        .join(
            new_files.manifest.select("file_id", F.lit(True).alias("is_new")),
            "file_id",
            "left",
        )
        .withColumn("source_file_id", top_priority_file["file_id"])
        .where("is_new")
        .drop("is_new", "standing")
        .withColumn("job_run_id", F.format_string(f"run-{uuid4().hex}-%d", "file_id"))
        .withColumn("partition_date", parse_ver_date(F.col("ver_date")))
        .withColumn("failure", F.when(~all_not_null("source_file_id"), failure_reason))
    )


def _execute_runs(
    runs_df: DataFrame,
    bucket: RawFiles,
    table: PublishedTable,
    schema: StructType,
    binding: BindingMode,
    now: datetime | None,
) -> tuple[StagedRows, DataFrame]:
    """Stage the rows of each date's latest run, and count the records per `source_file_id`."""
    run_sources_df = runs_df.where(all_not_null("source_file_id")).select(
        "partition_date",
        F.struct("uploaded_at", "file_id").alias("turn"),
        F.col("source_file_id").alias("file_id"),
        F.col("job_run_id").alias("_run_id"),
    )
    latest_runs_df = cache_small_table(
        max_row_per_group(run_sources_df, ["partition_date"], ["turn"]).drop("turn")
    )
    files_to_load = bucket.with_manifest(
        bucket.manifest.join(latest_runs_df, "file_id")
    )
    superseded_files = (
        bucket.among(bucket.with_manifest(run_sources_df))
        .without(latest_runs_df)
        .settled()
    )
    superseded_counts_df = materialize(
        with_record_counts(superseded_files).select("file_id", "record_count")
    )
    metadata_columns = ["partition_date", "_run_id"]
    parsed_df = read_rows(
        files_to_load.clustered(), schema, binding, metadata_columns
    ).select(*schema.names, *metadata_columns)
    stamped_df = stamp_run_lineage(stamp_processed_at(parsed_df, now), F.col("_run_id"))
    staged = stage_parsed(stamped_df.drop("_run_id"), table)
    daily_counts_df = (
        staged.read().groupBy("partition_date").agg(row_count().alias("rows"))
    )
    staged_counts_df = latest_runs_df.join(
        daily_counts_df, "partition_date", "left"
    ).select("file_id", F.zeroifnull("rows"))
    return staged, superseded_counts_df.union(staged_counts_df).toDF(
        "source_file_id", "record_count"
    )


def _find_unreadable_files(bucket: RawFiles, file_ids: list[int]) -> list[int]:
    """Bisect `file_ids` to find the files that cannot be read."""
    try:
        bucket.where(is_in("file_id", file_ids)).records().count()
    except SYSTEM_FAILURES as error:
        if middle := len(file_ids) // 2:
            return _find_unreadable_files(
                bucket, file_ids[:middle]
            ) + _find_unreadable_files(bucket, file_ids[middle:])
        log.warning("upload %s cannot be read: %.500s", file_ids, error)
        return file_ids
    return []


def _mark_runs_failed(runs_df: DataFrame, unreadable_file_ids: list[int]) -> DataFrame:
    is_unreadable = is_in("source_file_id", unreadable_file_ids)
    failure_reason = F.when(is_unreadable, "unreadable").otherwise(F.col("failure"))
    source_file_id = F.when(~is_unreadable, F.col("source_file_id"))
    return runs_df.withColumns(
        {"failure": failure_reason, "source_file_id": source_file_id}
    )
