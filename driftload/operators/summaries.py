"""Totals by channel, month and category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.functions.aggregates import checked_sum, all_not_null, row_count
from driftload.operators.medians import exact_medians
from driftload.operators.skew import ROWS_PER_SALT, find_hot_keys
from driftload.schema import COUNT_COLUMNS, VIDEO_KEY
from driftload.scratch import materialize

# The grains of the monthly report, mapped to their grouping columns.
GRAINS = {
    "month_category": ("month_start", "video_category"),
    "month": ("month_start",),
    "category": ("video_category",),
    "all": (),
}
GROUP = ("grain", "month_start", "video_category")

CHANNEL_DAY = ("partition_date", "channel_name")
# A single task handles a channel-day of up to about this many rows (roughly 15 MB).
HOT_CHANNEL_MIN_ROWS = 100_000
# Lets Spark use sort aggregation instead of hash tables on input sorted by the grouping key.
SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


def channel_daily_summary(df: DataFrame) -> DataFrame:
    """Compute each channel's daily totals and like rate. Negative counts are treated as unknown.

    Videos are deduplicated per day, keeping the maximum of each metric. Deduplication and
    aggregation share one shuffle by day and channel; only hot channel-days are first shuffled by
    video to avoid skew. Memory usage is lowest when run with `SORT_AGGREGATE_CONF`.
    """
    key_columns = [*CHANNEL_DAY, "video_title"]
    metrics = [
        F.when(F.col(name) >= 0, F.col(name)).alias(name) for name in COUNT_COLUMNS
    ]
    valid_df = df.where(all_not_null(*key_columns)).select(*key_columns, *metrics)
    is_hot = _is_hot_channel(df)
    video_window = Window.partitionBy(*key_columns).orderBy(F.lit(0))
    unbounded_window = video_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_hot_df = (
        valid_df.where(~is_hot)
        .repartition(*CHANNEL_DAY)
        .select(
            *CHANNEL_DAY,
            *[F.max(name).over(unbounded_window).alias(name) for name in COUNT_COLUMNS],
            F.row_number().over(video_window).alias("copy_no"),
        )
        .where(F.col("copy_no") == 1)
    )
    max_metrics = [F.max(name).alias(name) for name in COUNT_COLUMNS]
    hot_df = valid_df.where(is_hot).groupBy(*key_columns).agg(*max_metrics)
    return _channel_totals(non_hot_df).unionByName(_channel_totals(hot_df))


def category_month_totals(df: DataFrame) -> DataFrame:
    """Compute exact counts and median views by month and category, with subtotals.

    `grain` identifies the aggregation level, distinguishing subtotals from null-category groups.
    Each video and channel is flagged once per group, so distinct counts become sums and titles
    and names are not replicated across the four grains.
    """
    dated_df = df.where(all_not_null("partition_date")).withColumn(
        "month_start", F.trunc("partition_date", "month")
    )
    base_grain = GRAINS["month_category"]
    videos_df = dated_df.groupBy(*base_grain, *VIDEO_KEY).agg(
        row_count().alias("records")
    )
    video_counts = [
        F.count_if(f"is_first_{grain}").alias(f"videos_{grain}") for grain in GRAINS
    ]
    channels_df = (
        _flag_first_per_grain(videos_df, VIDEO_KEY)
        .groupBy(*base_grain, "channel_name")
        .agg(F.sum("records").alias("records"), *video_counts)
    )
    counts_df = (
        _flag_first_per_grain(channels_df, ["channel_name"])
        .select(_explode_grains("videos", "is_first"), "records")
        .groupBy(*GROUP)
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("videos").alias("video_count"),
            F.count_if("is_first").alias("channel_count"),
        )
    )
    view_counts_df = materialize(
        dated_df.where(F.col("views") >= 0)
        .groupBy(*base_grain, F.col("views").alias("value"))
        .agg(row_count().alias("weight"))
    )
    medians_df = exact_medians(
        view_counts_df.select(_explode_grains(), "value", "weight"), GROUP
    )
    medians_df = medians_df.select(
        F.struct(*GROUP).alias("group"), F.col("median").alias("median_views")
    )
    return counts_df.join(medians_df, F.struct(*GROUP) == F.col("group"), "left").drop(
        "group"
    )


def _is_hot_channel(df: DataFrame) -> Column:
    """Build a predicate for channel-days estimated to have at least `HOT_CHANNEL_MIN_ROWS` rows."""
    hot_keys = find_hot_keys(df.where(all_not_null(*CHANNEL_DAY)), CHANNEL_DAY)
    hot_hashes = [
        key.hash
        for key in hot_keys
        if key.salts * ROWS_PER_SALT >= HOT_CHANNEL_MIN_ROWS
    ]
    return F.xxhash64(*CHANNEL_DAY).isin(hot_hashes)


def _channel_totals(videos_df: DataFrame) -> DataFrame:
    views = F.col("views")
    likes = F.col("likes")
    likes_with_views = F.sum(F.when(views.isNotNull(), likes))
    views_with_likes = F.sum(F.when(likes.isNotNull(), views))
    return videos_df.groupBy(*CHANNEL_DAY).agg(
        row_count().alias("video_count"),
        checked_sum(views).alias("total_views"),
        checked_sum(likes).alias("total_likes"),
        F.max("channel_subscribers").alias("channel_subscribers"),
        F.try_divide(likes_with_views, views_with_likes).alias("like_rate"),
    )


def _flag_first_per_grain(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add `is_first_<grain>` flags, true for one row per key in each group of that grain.

    `df` must have one row per key, month and category. Keys containing a null are never flagged.
    """
    flagged_df = df.repartition(*key_columns)
    for grain, columns in GRAINS.items():
        is_first = all_not_null(*key_columns)
        if rolled_up := [name for name in GROUP[1:] if name not in columns]:
            is_first &= (
                F.row_number().over(
                    Window.partitionBy(*key_columns, *columns).orderBy(*rolled_up)
                )
                == 1
            )
        flagged_df = flagged_df.withColumn(f"is_first_{grain}", is_first)
    return flagged_df


def _explode_grains(*metric_names: str) -> Column:
    """Build a generator expression that expands a month-category row into its four grains.

    For each name in `metric_names`, an output row also gets its grain's `<name>_<grain>` value.
    """
    grain_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            *[
                F.when(F.lit(name in columns), F.col(name)).alias(name)
                for name in GROUP[1:]
            ],
            *[F.col(f"{name}_{grain}").alias(name) for name in metric_names],
        )
        for grain, columns in GRAINS.items()
    ]
    return F.inline(F.array(*grain_structs))
