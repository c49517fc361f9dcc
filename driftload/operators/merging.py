"""Deduplication, merge and upsert rules for video records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.functions.aggregates import max_row_per_group, all_not_null, row_count
from driftload.operators.skew import salted_join
from driftload.schema import VIDEO_KEY

LISTING_KEY = ("partition_date", *VIDEO_KEY)
# Among duplicates of a listing, prefer the latest load, then the highest values within that load.
PRECEDENCE_COLUMNS = (
    "processed_at",
    "views",
    "likes",
    "channel_subscribers",
    "video_duration_minutes",
    "video_category",
)
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def deduplicate(df: DataFrame) -> DataFrame:
    """Return one row per video and date, with the original row count in `copies`.

    Rows with a null date, channel or title cannot be identified as duplicates and are always kept.
    """
    has_key = all_not_null(*LISTING_KEY)
    copy_count = row_count().alias("copies")
    deduped_df = max_row_per_group(
        df.where(has_key), LISTING_KEY, _get_precedence_columns(df), copy_count
    )
    return deduped_df.unionByName(df.where(~has_key).withColumn("copies", F.lit(1)))


def prepare_merge_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null video key and date, and add `first_date` for `latest_figures`."""
    return df.where(all_not_null(*LISTING_KEY)).withColumn(
        "first_date", F.col("partition_date")
    )


def latest_figures(df: DataFrame) -> DataFrame:
    """Return the latest row for each video, with its earliest `first_date`.

    The output is valid input for another merge, and merging the same row again is idempotent.
    """
    order_by = ["partition_date", *_get_precedence_columns(df)]
    merged_df = max_row_per_group(
        df, VIDEO_KEY, order_by, F.min("first_date").alias("earliest")
    )
    return merged_df.withColumn("first_date", F.col("earliest")).drop("earliest")


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert each key's last source row by `order_by`, replacing all target rows with that key.

    `merge_action` records the outcome. The target's keys are included in the aggregation that
    selects the last source rows, so distinguishing updates from inserts needs no join.
    """
    unmatched_df = salted_join(
        target, source.select(*keys).distinct(), keys, "left_anti"
    )
    target_keys = target.select(*keys, F.lit(False).alias("_is_source"))
    combined_df = source.withColumn("_is_source", F.lit(True)).unionByName(
        target_keys, allowMissingColumns=True
    )
    action = (
        F.when(F.every("_is_source"), INSERTED).otherwise(UPDATED).alias("merge_action")
    )
    upserted_df = max_row_per_group(
        combined_df, keys, ["_is_source", *order_by], action
    ).where("_is_source")
    return upserted_df.select(*target.columns, "merge_action").unionByName(
        unmatched_df.withColumn("merge_action", F.lit(KEPT))
    )


def _get_precedence_columns(df: DataFrame) -> list[str]:
    """Return `PRECEDENCE_COLUMNS`, excluding any columns deleted by a changeset."""
    return [name for name in PRECEDENCE_COLUMNS if name in df.columns]
