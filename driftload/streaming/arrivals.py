"""Count uploads per hour and bucket from an event stream with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftload.control import distinct_days, is_in
from driftload.functions.aggregates import row_count
from driftload.functions.dates import name_digits, parse_ver_date
from driftload.operators.events import parse_object_notifications
from driftload.scratch import materialize
from driftload.sinks.table import CommitMetadata, PublishedTable
from driftload.streaming.runner import stream_into

# Partition column of the hourly counts table.
MONTH_COLUMN = "month_start"
WINDOW_KEY = ("window_start", "bucket_name")
WINDOW_COUNT_COLUMNS = ("notice_count", "undated_count", "bad_date_count")

# Duplicates can arrive arbitrarily late, so deduplication state can never be evicted. RocksDB keeps
# the state off-heap, and changelog checkpointing persists only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if its only batch timestamp is the current one.
    """
    grouped = df.withColumn("batch_time", F.current_timestamp()).groupBy(*df.columns)
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return grouped.agg(is_new).where("is_new").drop("is_new")


def count_arrivals(
    events: DataFrame, table: PublishedTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly notification counts in a table partitioned by `MONTH_COLUMN`.

    Object keys with a missing or invalid date are also counted separately. Events are windowed by
    event time (`sent_at`), however late they arrive.
    """
    parsed_df = parse_object_notifications(events).withColumn(
        "digits", name_digits(F.col("object_key"))
    )
    deduped_df = deduplicate_stream(parsed_df.drop("object_key"))
    table.create_if_absent(_count_by_hour(deduped_df).schema)

    def merge_counts(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        counts_df = materialize(_count_by_hour(batch_df))
        stored_df = table.read().where(
            is_in(MONTH_COLUMN, distinct_days(counts_df, MONTH_COLUMN))
        )
        sum_exprs = [F.sum(name).alias(name) for name in WINDOW_COUNT_COLUMNS]
        totals_df = (
            stored_df.unionByName(counts_df)
            .groupBy(*WINDOW_KEY, MONTH_COLUMN)
            .agg(*sum_exprs)
        )
        table.replace_partitions(totals_df, notes=commit_metadata)

    return stream_into(
        deduped_df, table, merge_counts, interval, "update", LARGE_STATE_SETTINGS
    )


def _count_by_hour(notifications_df: DataFrame) -> DataFrame:
    digits = F.col("digits")
    window_start = F.window("sent_at", "1 hour").start.alias("window_start")
    counts_df = notifications_df.groupBy(window_start, "bucket_name").agg(
        row_count().alias("notice_count"),
        F.count_if(digits.isNull()).alias("undated_count"),
        F.count_if(digits.isNotNull() & parse_ver_date(digits).isNull()).alias(
            "bad_date_count"
        ),
    )
    return counts_df.withColumn(MONTH_COLUMN, F.trunc("window_start", "month"))
