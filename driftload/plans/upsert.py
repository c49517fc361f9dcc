"""Upsert redelivered files into the table, preserving rows that are absent from the source."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftload.control import distinct_days, is_in, cache_small_table
from driftload.functions.aggregates import all_not_null
from driftload.operators.binding import BindingMode, parse_records, typed_columns
from driftload.operators.conform import stamp_processed_at
from driftload.operators.merging import KEPT, LISTING_KEY, upsert
from driftload.schema import VIDEO_KEY, get_source_schema
from driftload.scratch import materialize, scratch_scope
from driftload.session import session_settings, use_parsing_settings
from driftload.sinks.table import PublishedTable
from driftload.sources.raw_files import RawFiles

# Each task writes valid and rejected records concurrently. Fewer writers would force a sort.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class MergeReport:
    """Result of an upsert. `rows` is the full merged table, with each row's `merge_action`."""

    rows: DataFrame
    rejected_count: int


def upsert_daily_files(
    daily_files: RawFiles,
    table: PublishedTable,
    quarantine: PublishedTable,
    now: datetime | None = None,
) -> MergeReport:
    """Upsert one bucket's daily files by date and video, keeping the last line for each key.

    Records with a null in the video key go to `quarantine`. Only date partitions that receive a
    record are rewritten.
    """
    schema = get_source_schema(table.schema())
    daily_files = daily_files.settled()
    with scratch_scope():
        valid_df, rejected_df, affected_dates = _parse_daily_files(daily_files, schema)
        quarantine_result = quarantine.replace_partitions(
            rejected_df, cleared=daily_files.days()
        )
        # Spark propagates this filter to the source keys, so keys for new dates skip the join.
        target_df = table.read().where(
            is_in("partition_date", {*affected_dates} & {*table.partitions()})
        )
        source_df = stamp_processed_at(valid_df, now)
        upserted_df = upsert(target_df, source_df, LISTING_KEY, ["line_no"])
        merge_result = table.replace_partitions(
            upserted_df.withColumnRenamed("merge_action", "_action")
        )
    is_affected = is_in("partition_date", affected_dates)
    unaffected_df = table.read().where(~is_affected).withColumn("_action", F.lit(KEPT))
    result_df = unaffected_df.unionByName(merge_result.read()).withColumnRenamed(
        "_action", "merge_action"
    )
    return MergeReport(result_df, quarantine_result.row_count)


def _parse_daily_files(
    daily_files: RawFiles, schema: StructType
) -> tuple[DataFrame, DataFrame, list[date]]:
    """Return valid records, rejected records and the valid records' dates, parsing in one pass.

    Valid and rejected records are partitioned separately, so reading one does not scan the other.
    """
    has_video_key = all_not_null(*VIDEO_KEY)
    lineage_columns = ["partition_date", "file_id", "line_no", "line_text"]
    observation = Observation()
    parsed_df = (
        parse_records(daily_files, schema, BindingMode.NAME, numbered=True)
        .select(*typed_columns(schema), *lineage_columns)
        .withColumn("line_text", F.when(~has_video_key, F.col("line_text")))
        .withColumn("_accepted", has_video_key)
        .observe(
            observation,
            F.collect_set(F.when(has_video_key, F.col("file_id"))).alias("files"),
        )
    )
    spark = parsed_df.sparkSession
    with use_parsing_settings(spark), session_settings(spark, CONCURRENT_WRITERS_CONF):
        records_df = materialize(parsed_df, partition_by="_accepted")
    valid_df = records_df.where("_accepted").drop("file_id", "line_text", "_accepted")
    rejected_df = records_df.where("NOT _accepted").select(*lineage_columns)
    files_with_valid_records = daily_files.where(
        is_in("file_id", observation.get["files"])
    )
    return (
        valid_df,
        rejected_df,
        distinct_days(cache_small_table(files_with_valid_records.manifest)),
    )
