"""The queries that analysts run against the published table every day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.functions.aggregates import all_not_null, row_count
from driftload.functions.dates import format_ver_date
from driftload.schema import VIDEO_KEY
from driftload.scratch import materialize

TOP_COUNT = 10
PREVIEW_COUNT = 10
BUCKETS_PER_RANK = 3


def top_views_ordering() -> list[Column]:
    """Return the sort order for top-N queries. Title and channel break ties deterministically."""
    return [
        F.desc_nulls_last("views"),
        F.asc_nulls_last("video_title"),
        F.asc_nulls_last("channel_name"),
    ]


def preview(rows: DataFrame, count: int = PREVIEW_COUNT) -> DataFrame:
    """Return up to `count` arbitrary rows. Spark stops scanning once it reaches the limit."""
    return rows.limit(count)


def count_by_date(rows: DataFrame) -> DataFrame:
    """Count rows per batch date, newest first."""
    counts_df = rows.groupBy("partition_date").agg(row_count().alias("record_count"))
    ver_date = format_ver_date(F.col("partition_date")).alias("ver_date")
    return counts_df.select(ver_date, "record_count").orderBy(
        F.desc_nulls_last("ver_date")
    )


def top_by_views(rows: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top rows by views. A video listed on several days can appear more than once."""
    listings_df = rows.select("video_title", "views", "channel_name")
    return listings_df.orderBy(*top_views_ordering()).limit(count)


def max_views_per_video(rows: DataFrame, *group_columns: str) -> DataFrame:
    """Return each video's maximum views, also grouped by `group_columns` if given."""
    grouped = rows.where(all_not_null(*VIDEO_KEY, "views")).groupBy(
        *group_columns, *VIDEO_KEY
    )
    return grouped.agg(F.max("views").alias("views"))


def top_videos(rows: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top distinct videos by views. Ranks are assigned only after the limit."""
    top_df = max_views_per_video(rows).orderBy(*top_views_ordering()).limit(count)
    # Bitwise NOT reverses the sort order of views and, unlike negation, cannot overflow.
    entry = F.struct(
        F.bitwise_not("views").alias("order"), "video_title", "channel_name", "views"
    )
    return (
        top_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("place", "entry"))
        .select((F.col("place") + 1).alias("rank_no"), "entry.*")
        .drop("order")
    )


def top_videos_per_date_category(rows: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top distinct videos by views for each date and category.

    Only top-N candidates are shuffled. Spark applies the rank filter before and after the window's
    shuffle, so each task shuffles at most `count` rows per group, regardless of ties.
    """
    group_columns = ["partition_date", "video_category"]
    rank = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(*top_views_ordering())
    )
    max_views_df = max_views_per_video(
        _filter_top_n_candidates(rows, group_columns, count), *group_columns
    )
    ranked_df = max_views_df.withColumn("rank_no", rank).where(
        F.col("rank_no") <= count
    )
    return ranked_df.select(
        *group_columns, "rank_no", "video_title", "channel_name", "views"
    )


def _filter_top_n_candidates(
    rows: DataFrame, group_columns: list[str], count: int
) -> DataFrame:
    """Prune rows known to have fewer views than at least `count` videos in their group.

    A first pass hashes each group's videos into buckets and takes the maximum views per bucket.
    Buckets hold disjoint videos, so the `count`-th highest maximum is a lower bound for the top N.
    """
    valid_df = rows.where(all_not_null(*VIDEO_KEY, "views")).withColumn(
        "group", F.struct(*group_columns)
    )
    bucket = F.pmod(F.xxhash64(*VIDEO_KEY), F.lit(BUCKETS_PER_RANK * count))
    threshold = F.get(F.sort_array(F.collect_list("views"), asc=False), count - 1)
    thresholds_df = materialize(
        valid_df.groupBy(*group_columns, bucket)
        .agg(F.max("views").alias("views"))
        .groupBy(F.struct(*group_columns).alias("group"))
        .agg(threshold.alias("bar"))
        .where(all_not_null("bar"))
    )
    return valid_df.join(thresholds_df, "group", "left").where(
        F.col("views") >= F.coalesce("bar", "views")
    )
