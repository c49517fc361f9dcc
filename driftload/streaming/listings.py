"""Streaming queries over listings. No watermark is set, so late data is never dropped."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from driftload.functions.aggregates import row_count
from driftload.operators.merging import prepare_merge_rows, latest_figures
from driftload.operators.saved_queries import TOP_COUNT, top_videos
from driftload.schema import VIDEO_KEY
from driftload.sinks.table import CommitMetadata, PublishedTable
from driftload.streaming.runner import stream_into

TOP_VIDEOS_COLUMNS = (
    "rank_no int, video_title string, channel_name string, views bigint"
)
# Compact the latest-metrics table after this many pending batches, regardless of their size.
MAX_PENDING_BATCHES = 256
# Each state partition writes checkpoint files every batch, and one row per date needs only a few.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


def count_rows_by_date(
    listings: DataFrame, table: PublishedTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain the row count and the first and last processing times for each partition date."""
    counts_df = listings.groupBy("partition_date").agg(
        row_count().alias("record_count"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
    )
    table.create_if_absent(counts_df.schema)
    return stream_into(
        counts_df, table, table.replace, interval, "complete", SMALL_STATE_SETTINGS
    )


def keep_top_videos(
    listings: DataFrame,
    table: PublishedTable,
    count: int = TOP_COUNT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top `count` videos by peak view count.

    Peak views never decrease, so an evicted video can only re-enter through a new row. The stored
    ranking is therefore the only state needed. Once it is full, rows below its lowest view count
    are filtered out before the shuffle.
    """
    table.create_if_absent(StructType.fromDDL(TOP_VIDEOS_COLUMNS))

    def merge_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        top_df = table.read().drop("rank_no")
        if cutoff_row := table.read().where(F.col("rank_no") == count).first():
            batch_df = batch_df.where(F.col("views") >= cutoff_row.views)
        staged = table.stage(
            top_videos(top_df.unionByName(batch_df), count), rebalance=False
        )
        table.replace(staged, metadata)

    return stream_into(
        listings.select(*VIDEO_KEY, "views"), table, merge_batch, interval
    )


def keep_latest_figures(
    listings: DataFrame, table: PublishedTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert each video's latest row into an unpartitioned table, read by `read_latest_metrics`.

    The table is merge-on-read: each batch appends its latest row per video without rewriting
    existing files. Compaction runs once pending rows catch up with the compacted row count, which
    bounds write amplification.
    """
    updates_df = prepare_merge_rows(listings)
    table.create_if_absent(updates_df.schema)

    def upsert_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        state = Counter(table.notes())
        if (
            state["pending_rows"] < state["merged_rows"]
            and state["pending"] < MAX_PENDING_BATCHES
        ):
            staged = table.stage(latest_figures(batch_df), rebalance=False)
            state.update(pending=1, pending_rows=staged.row_count)
            table.append(staged, {**state, **metadata})
        else:
            staged = table.stage(
                latest_figures(table.read().unionByName(batch_df)), rebalance=False
            )
            table.replace(staged, {"merged_rows": staged.row_count, **metadata})

    return stream_into(updates_df, table, upsert_batch, interval)


def read_latest_metrics(table: PublishedTable) -> DataFrame:
    """Return the latest row for each video, including updates that are not yet compacted."""
    return latest_figures(table.read())
