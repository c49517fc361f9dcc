"""Jobs that overwrite multiple date partitions of a table from one bucket's daily files.

Fields are mapped by header name to the table's own source schema. Other partitions are untouched.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.control import distinct_days, is_in, cache_small_table
from driftload.functions.aggregates import all_not_null, row_count
from driftload.operators.binding import typed_columns, with_header_positions
from driftload.operators.conform import stamp_processed_at
from driftload.operators.raw_audits import validate_records
from driftload.plans.staging import stage_files, stage_parsed
from driftload.schema import get_source_schema
from driftload.sinks.table import CommitMetadata, PublishedTable
from driftload.sources.raw_files import RawFiles

log = logging.getLogger(__name__)

# A file without these columns is not a valid video listing.
REQUIRED_COLUMNS = ("video_title", "views", "channel_name")


def reload_days(
    daily_files: RawFiles,
    table: PublishedTable,
    now: datetime | None = None,
    metadata: CommitMetadata = None,
) -> list[date]:
    """Overwrite each file's date partition in one commit. An empty file clears its partition."""
    daily_files = daily_files.settled()
    days = daily_files.days()
    if days:
        staged = stage_files(
            daily_files, table, get_source_schema(table.schema()), now=now
        )
        table.replace_partitions(staged, days, metadata)
        log.info(
            "read %d records of %d days into %s",
            staged.row_count,
            len(days),
            table.full_name,
        )
    return days


def catch_up(
    daily_files: RawFiles, table: PublishedTable, now: datetime | None = None
) -> DataFrame:
    """Reload the days that are 'new' to the table or 'stale', and skip the 'fresh' ones.

    A day is stale if its file was uploaded after its last load. Returns the decision for each day.
    """
    daily_files = daily_files.settled()
    load_stats_df = (
        table.read()
        .where(is_in("partition_date", daily_files.days()))
        .groupBy("partition_date")
        .agg(row_count().alias("rows_before"), F.max("processed_at").alias("loaded_at"))
    )
    truncated_timestamp = F.col("uploaded_at").cast("string").substr(1, 19)
    uploaded_at = F.replace(truncated_timestamp, F.lit(" "), F.lit("T"))
    decision = (
        F.when(F.col("rows_before") == 0, "new")
        .when(uploaded_at > F.col("loaded_at"), "stale")
        .otherwise("fresh")
    )
    days_df = daily_files.manifest.join(load_stats_df, "partition_date", "left").fillna(
        0, "rows_before"
    )
    days_df = cache_small_table(days_df.withColumn("decision", decision))
    days_to_reload = distinct_days(days_df.where(F.col("decision") != "fresh"))
    reload_days(daily_files.where(is_in("partition_date", days_to_reload)), table, now)
    return _with_stored_counts(days_df, table, "rows_after").select(
        "partition_date", "file_id", "decision", "rows_before", "rows_after"
    )


def publish_audited(
    daily_files: RawFiles,
    table: PublishedTable,
    now: datetime | None = None,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    max_malformed_percent: int = 10,
) -> DataFrame:
    """Stage every file, audit the staged rows, and publish only the days that pass.

    Each line is parsed once: the staged files flag malformed records in a column that is not part
    of the table schema. Returns the audit verdict for each day.
    """
    schema = get_source_schema(table.schema())
    daily_files = daily_files.settled()
    flagged_df = validate_records(daily_files.clustered(), schema).select(
        *typed_columns(schema),
        "partition_date",
        all_not_null("reason").alias("_is_malformed")
    )
    staged = stage_parsed(stamp_processed_at(flagged_df, now), table)
    staged_df = staged.read()
    counts_df = staged_df.groupBy("partition_date").agg(
        row_count().alias("record_count"),
        F.count_if("_is_malformed").alias("malformed_count"),
    )
    record_count = F.col("record_count")
    malformed_count = F.col("malformed_count")
    missing_columns = F.array_except(F.lit(list(required_columns)), "header_names")
    verdict = (
        F.when(record_count == 0, "empty")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .when(malformed_count * 100 > record_count * max_malformed_percent, "damaged")
        .otherwise("published")
    )
    audit_df = cache_small_table(
        with_header_positions(daily_files, schema)
        .manifest.join(counts_df, "partition_date", "left")
        .fillna(0, ["record_count", "malformed_count"])
        .withColumn("verdict", verdict)
    )
    passed_days = distinct_days(audit_df.where(F.col("verdict") == "published"))
    table.replace_partitions(staged.only(passed_days))
    return _with_stored_counts(audit_df, table, "stored_count").select(
        "partition_date", "record_count", "malformed_count", "verdict", "stored_count"
    )


def backfill(
    daily_files: RawFiles,
    table: PublishedTable,
    now: datetime | None = None,
    days_per_step: int = 90,
    stop_after_days: int | None = None,
) -> list[date]:
    """Load every day not already backfilled from the same file, oldest first.

    Each batch commits its rows together with checkpoint metadata marking its days complete, so an
    interruption loses at most one batch. Returns the days loaded by this run.
    """
    daily_files = daily_files.settled()
    loaded_days = []
    checkpoint = table.notes().get("backfilled_files", {})
    files = sorted(daily_files.manifest.select("partition_date", "file_id").collect())
    pending = [
        (day, file_id) for day, file_id in files if checkpoint.get(str(day)) != file_id
    ]
    pending = pending[:stop_after_days]
    for start in range(0, len(pending), days_per_step):
        batch = {
            str(day): file_id for day, file_id in pending[start : start + days_per_step]
        }
        checkpoint = checkpoint | batch
        batch_files = daily_files.where(is_in("file_id", batch.values()))
        loaded_days += reload_days(
            batch_files, table, now, {"backfilled_files": checkpoint}
        )
    return loaded_days


def _with_stored_counts(
    days_df: DataFrame, table: PublishedTable, count_column: str
) -> DataFrame:
    """Add the table's current row count for each day as `count_column`."""
    stored_df = table.read().where(is_in("partition_date", distinct_days(days_df)))
    counts_df = stored_df.groupBy("partition_date").agg(row_count().alias(count_column))
    return cache_small_table(
        days_df.join(counts_df, "partition_date", "left").fillna(0, count_column)
    )
