"""Entity resolution for renamed channels and videos, since the feed has no ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions.aggregates import all_not_null, row_count
from driftload.operators.components import find_connected_components
from driftload.operators.skew import salted_join
from driftload.schema import VIDEO_KEY
from driftload.scratch import materialize


def channel_rename_groups(df: DataFrame) -> DataFrame:
    """Group each channel's historical names, using the name that sorts first as the group name.

    Two names are linked if a clip (a title and duration) appears under exactly those two. A clip
    under three or more names is treated as a re-upload or a generic title and is ignored.
    """
    clip_key = ["video_title", "video_duration_minutes"]
    edges = (
        df.where(all_not_null(*clip_key, "channel_name"))
        .select(*clip_key, "channel_name")
        .distinct()
        .groupBy(*clip_key)
        .agg(
            F.min("channel_name").alias("one"),
            F.max("channel_name").alias("other"),
            row_count().alias("names"),
        )
        .where(F.col("names") == 2)
    )
    aliases = find_connected_components(edges.select("one", "other")).toDF(
        "channel_name", "group_name"
    )
    group_sizes = aliases.groupBy("group_name").agg(
        (row_count() + 1).alias("group_size")
    )
    canonical_names = group_sizes.withColumn("channel_name", F.col("group_name"))
    group_members = salted_join(
        aliases, group_sizes, ["group_name"], "inner"
    ).unionByName(canonical_names)
    channel_names = (
        df.where(all_not_null("channel_name")).select("channel_name").distinct()
    )
    return channel_names.join(group_members, "channel_name", "left").select(
        "channel_name",
        F.coalesce("group_name", "channel_name").alias("group_name"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def retitle_chains(df: DataFrame) -> DataFrame:
    """Return each video's original title and the number of title changes since.

    A title change is inferred when, for a given channel and duration, exactly one video is first
    seen on a day and exactly one was last seen the day before.
    """
    videos = materialize(
        df.where(all_not_null(*VIDEO_KEY, "partition_date"))
        .groupBy(*VIDEO_KEY)
        .agg(
            F.min("partition_date").alias("first_date"),
            F.max("partition_date").alias("last_date"),
            F.max("video_duration_minutes").alias("duration"),
        )
    )
    # Each channel and duration has at most one change per day, which bounds the array size.
    changes = F.sort_array(F.collect_list(F.struct("day", "old_title", "new_title")))
    title_lineage = (
        _title_changes(videos)
        .groupBy("channel_name", "duration")
        .agg(changes.alias("changes"))
        .select("channel_name", F.inline(_resolve_original_titles(F.col("changes"))))
    )
    return videos.join(title_lineage, list(VIDEO_KEY), "left").select(
        *VIDEO_KEY,
        F.coalesce("original_title", "video_title").alias("original_title"),
        F.zeroifnull("rename_count").alias("rename_count"),
    )


def _title_changes(videos: DataFrame) -> DataFrame:
    """Match removed titles to new titles by counting both per day, avoiding a pairwise join."""
    title_events = F.expr(
        "stack(2, date_add(last_date, 1), video_title, null, first_date, null, video_title)"
    )
    return (
        videos.where(F.col("duration").isNotNull())
        .select(
            "channel_name", "duration", title_events.alias("day", "leaving", "arriving")
        )
        .groupBy("channel_name", "duration", "day")
        .agg(
            F.min("leaving").alias("old_title"),
            F.min("arriving").alias("new_title"),
            ((F.count("leaving") == 1) & (F.count("arriving") == 1)).alias(
                "is_certain"
            ),
        )
        .where("is_certain")
    )


def _resolve_original_titles(changes: Column) -> Column:
    """Fold over changes in date order, propagating the original title to each new title."""

    def apply_change(acc: Column, change: Column) -> Column:
        position = F.array_position(acc["video_title"], change["old_title"]).cast("int")
        prev_entry = F.get(acc, position - 1)
        new_entry = F.struct(
            change["new_title"].alias("video_title"),
            F.coalesce(prev_entry["original_title"], change["old_title"]).alias(
                "original_title"
            ),
            F.coalesce(prev_entry["rename_count"] + 1, F.lit(1)).alias("rename_count"),
        )
        return F.concat(F.array(new_entry), acc)

    entry_type = (
        "struct<video_title: string, original_title: string, rename_count: int>"
    )
    return F.aggregate(changes, F.array().cast(f"array<{entry_type}>"), apply_change)
