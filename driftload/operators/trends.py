"""Changes in videos and channels between consecutive listings.

Rows are aggregated to one per key and day before any window is applied. Window partition size is
therefore bounded by the number of dates, regardless of how many rows a video or channel has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.functions.aggregates import all_not_null, row_count
from driftload.operators.days import get_previous_dates
from driftload.schema import VIDEO_KEY
from driftload.scratch import materialize

VIDEO_DAY_KEY = [*VIDEO_KEY, "partition_date"]


def daily_view_growth(df: DataFrame) -> DataFrame:
    """Convert cumulative view counts into the views gained since each video's previous listing."""
    daily_views_df = (
        df.where(all_not_null(*VIDEO_DAY_KEY))
        .where(F.col("views") >= 0)
        .groupBy(*VIDEO_DAY_KEY)
        .agg(F.max("views").alias("views"))
    )
    video_window = Window.partitionBy(*VIDEO_KEY).orderBy("partition_date")
    growth_df = daily_views_df.select(
        "*",
        F.lag("partition_date").over(video_window).alias("previous_date"),
        (F.col("views") - F.lag("views").over(video_window)).alias("views_gained"),
    )
    days_between = F.datediff("partition_date", "previous_date")
    return growth_df.withColumn("views_per_day", F.col("views_gained") / days_between)


def daily_video_churn(df: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned videos per date, relative to the previous load."""
    transitions_df = materialize(
        get_previous_dates(df.where(all_not_null(*VIDEO_DAY_KEY)), *VIDEO_KEY)
        .withColumnRenamed("previous_date", "last_seen")
        .groupBy("partition_date", "last_seen")
        .agg(row_count().alias("videos"))
    )
    last_seen = F.col("last_seen")
    previous_date = F.col("previous_date")
    video_count = F.col("videos")
    daily_counts_df = (
        transitions_df.join(get_previous_dates(transitions_df), "partition_date")
        .groupBy("partition_date", "previous_date")
        .agg(
            F.sum(F.when(last_seen.isNull(), video_count).otherwise(0)).alias(
                "new_count"
            ),
            F.sum(F.when(last_seen == previous_date, video_count).otherwise(0)).alias(
                "stayed_count"
            ),
            F.sum(F.when(last_seen < previous_date, video_count).otherwise(0)).alias(
                "returned_count"
            ),
        )
    )
    previous_totals_df = transitions_df.groupBy(
        F.col("partition_date").alias("previous_date")
    ).agg(F.sum("videos").alias("listed_before"))
    left_count = (F.zeroifnull("listed_before") - F.col("stayed_count")).alias(
        "left_count"
    )
    return daily_counts_df.join(previous_totals_df, "previous_date", "left").select(
        "partition_date", "new_count", "stayed_count", "returned_count", left_count
    )


def build_subscriber_history(df: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension (SCD) of each channel's subscriber count."""
    subscribers = F.col("channel_subscribers")
    daily_df = (
        df.where(all_not_null("channel_name", "partition_date"))
        .where(subscribers >= 0)
        .groupBy("channel_name", F.col("partition_date").alias("valid_from"))
        .agg(F.max(subscribers).alias("channel_subscribers"))
    )
    channel_window = Window.partitionBy("channel_name").orderBy("valid_from")
    changes_df = daily_df.withColumn(
        "before", F.lag(subscribers).over(channel_window)
    ).where(~subscribers.eqNullSafe(F.col("before")))
    valid_to = F.lead("valid_from").over(channel_window).alias("valid_to")
    return changes_df.select(
        "channel_name", "valid_from", valid_to, "channel_subscribers"
    )
