"""Saved queries and reports on the published listings."""

from pyspark.sql import DataFrame, SparkSession

from driftload.operators import identity, saved_queries, summaries, trends
from driftload.queries.workspace import (
    create_external_feed_table,
    read_listings,
    publish_and_read,
)
from driftload.scratch import create_scratch_folder
from driftload.session import session_settings
from driftload.sinks.export import export_query, read_export

_LISTING_KEY_NOT_NULL = "channel_name IS NOT NULL AND video_title IS NOT NULL AND partition_date IS NOT NULL"


def preview_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ten arbitrary rows with all columns."""
    return saved_queries.preview(read_listings(spark, sf_dir))


def count_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per batch date, newest first."""
    return saved_queries.count_by_date(read_listings(spark, sf_dir))


COUNT_BY_DATE_SQL = """
SELECT strftime(partition_date, '%Y%m%d') AS ver_date, count(*) AS record_count
FROM video_stats GROUP BY ALL ORDER BY ver_date DESC NULLS LAST"""


def top_by_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten rows by views."""
    return saved_queries.top_by_views(read_listings(spark, sf_dir))


TOP_BY_VIEWS_SQL = """
SELECT video_title, views, channel_name FROM video_stats
ORDER BY views DESC NULLS LAST, video_title NULLS LAST, channel_name NULLS LAST LIMIT 10"""


def top_videos_per_date_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten videos by views for each date and category."""
    return saved_queries.top_videos_per_date_category(read_listings(spark, sf_dir))


TOP_VIDEOS_PER_DATE_CATEGORY_SQL = """
WITH videos AS (
    SELECT partition_date, video_category, video_title, channel_name, max(views) AS views
    FROM video_stats WHERE video_title IS NOT NULL AND channel_name IS NOT NULL GROUP BY ALL
)
SELECT partition_date, video_category, row_number() OVER (
    PARTITION BY partition_date, video_category ORDER BY views DESC, video_title, channel_name
)::INT AS rank_no, video_title, channel_name, views
FROM videos WHERE views IS NOT NULL QUALIFY rank_no <= 10"""


def query_result_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a query of all listings to CSV and read the exported files back."""
    output_dir = str(create_scratch_folder(spark, "results"))
    export_query(
        spark,
        f"SELECT * FROM {create_external_feed_table(spark, sf_dir).full_name}",
        output_dir,
    )
    return read_export(spark, output_dir)


QUERY_RESULT_EXPORT_SQL = """
SELECT * REPLACE (
    nullif(video_title, '') AS video_title, nullif(channel_name, '') AS channel_name,
    nullif(video_category, '') AS video_category, nullif(processed_at, '') AS processed_at
) FROM video_stats"""


def channel_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each channel's daily totals and like rate, and return them."""
    summary_df = summaries.channel_daily_summary(read_listings(spark, sf_dir))
    with session_settings(spark, summaries.SORT_AGGREGATE_CONF):
        return publish_and_read(summary_df, "channel_daily_summary")


CHANNEL_DAILY_SUMMARY_SQL = f"""
WITH videos AS (
    SELECT partition_date, channel_name, video_title, max(views) FILTER (views >= 0) AS v,
        max(likes) FILTER (likes >= 0) AS l,
        max(channel_subscribers) FILTER (channel_subscribers >= 0) AS s
    FROM video_stats WHERE {_LISTING_KEY_NOT_NULL} GROUP BY ALL
)
SELECT partition_date, channel_name, count(*) AS video_count, sum(v)::BIGINT AS total_views,
    sum(l)::BIGINT AS total_likes, max(s) AS channel_subscribers,
    sum(l) FILTER (v IS NOT NULL) / nullif(sum(v) FILTER (l IS NOT NULL), 0) AS like_rate
FROM videos GROUP BY ALL"""


def category_month_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact counts and median views by month and category, with subtotals."""
    return summaries.category_month_totals(read_listings(spark, sf_dir))


CATEGORY_MONTH_TOTALS_SQL = """
SELECT ['month_category', 'month', 'category', 'all'][grouping(month_start, video_category) + 1]
        AS grain,
    month_start, video_category, count(*) AS record_count,
    count(DISTINCT (channel_name, video_title))
        FILTER (channel_name IS NOT NULL AND video_title IS NOT NULL) AS video_count,
    count(DISTINCT channel_name) AS channel_count,
    median(views::DOUBLE) FILTER (views >= 0) AS median_views
FROM (SELECT *, date_trunc('month', partition_date)::DATE AS month_start FROM video_stats)
WHERE partition_date IS NOT NULL GROUP BY CUBE (month_start, video_category) HAVING count(*) > 0"""


def daily_view_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the views each video gained since its previous listing."""
    return trends.daily_view_growth(read_listings(spark, sf_dir))


DAILY_VIEW_GROWTH_SQL = f"""
WITH listed AS (
    SELECT channel_name, video_title, partition_date, max(views) AS views
    FROM video_stats WHERE {_LISTING_KEY_NOT_NULL} AND views >= 0 GROUP BY ALL
)
SELECT n.*, o.partition_date AS previous_date, n.views - o.views AS views_gained,
    views_gained / (n.partition_date - previous_date) AS views_per_day
FROM listed n ASOF LEFT JOIN listed o ON n.channel_name = o.channel_name
    AND n.video_title = o.video_title AND n.partition_date > o.partition_date"""


def daily_video_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, retained, returning and churned videos for each date."""
    return trends.daily_video_churn(read_listings(spark, sf_dir))


DAILY_VIDEO_CHURN_SQL = f"""
WITH listed AS (
    SELECT DISTINCT channel_name, video_title, partition_date,
        dense_rank() OVER (ORDER BY partition_date) AS turn
    FROM video_stats WHERE {_LISTING_KEY_NOT_NULL}
), gaps AS (
    SELECT partition_date,
        turn - lag(turn) OVER (PARTITION BY channel_name, video_title ORDER BY turn) AS gap
    FROM listed
)
SELECT partition_date, count(*) FILTER (gap IS NULL) AS new_count,
    count(*) FILTER (gap = 1) AS stayed_count, count(*) FILTER (gap > 1) AS returned_count,
    lag(count(*), 1, 0) OVER (ORDER BY partition_date) - stayed_count AS left_count
FROM gaps GROUP BY partition_date"""


def channel_subscriber_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history of each channel's subscriber count."""
    history_df = trends.build_subscriber_history(read_listings(spark, sf_dir))
    return publish_and_read(history_df, "channel_subscriber_history", partition_by=None)


CHANNEL_SUBSCRIBER_HISTORY_SQL = """
WITH changes AS (
    SELECT channel_name, partition_date AS valid_from, max(channel_subscribers) AS subscribers
    FROM video_stats
    WHERE channel_name IS NOT NULL AND partition_date IS NOT NULL AND channel_subscribers >= 0
    GROUP BY channel_name, partition_date
    QUALIFY subscribers IS DISTINCT FROM
        lag(subscribers) OVER (PARTITION BY channel_name ORDER BY valid_from)
)
SELECT channel_name, valid_from,
    lead(valid_from) OVER (PARTITION BY channel_name ORDER BY valid_from) AS valid_to,
    subscribers AS channel_subscribers
FROM changes"""


def channel_rename_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve all names a channel has used to one canonical name."""
    return identity.channel_rename_groups(read_listings(spark, sf_dir))


CHANNEL_RENAME_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT min(channel_name) AS a, max(channel_name) AS b FROM video_stats
    WHERE video_title IS NOT NULL AND video_duration_minutes IS NOT NULL
    GROUP BY video_title, video_duration_minutes HAVING count(DISTINCT channel_name) = 2
), links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reach(channel_name, reached) AS (
    SELECT DISTINCT channel_name, channel_name FROM video_stats WHERE channel_name IS NOT NULL
    UNION SELECT channel_name, b FROM reach JOIN links ON a = reached
)
SELECT channel_name, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL"""


def video_retitle_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each video's original title and the number of title changes since."""
    return identity.retitle_chains(read_listings(spark, sf_dir))


VIDEO_RETITLE_CHAINS_SQL = f"""
WITH RECURSIVE videos AS (
    SELECT channel_name, video_title, min(partition_date) AS first_date,
        max(partition_date) AS last_date, max(video_duration_minutes) AS duration
    FROM video_stats WHERE {_LISTING_KEY_NOT_NULL} GROUP BY ALL
), links AS (
    SELECT a.channel_name, a.video_title AS old_title, b.video_title AS new_title
    FROM videos a JOIN videos b ON a.channel_name = b.channel_name AND a.duration = b.duration
        AND b.first_date = a.last_date + 1
    QUALIFY count(*) OVER (PARTITION BY a.channel_name, old_title) = 1
        AND count(*) OVER (PARTITION BY a.channel_name, new_title) = 1
), chains(channel_name, video_title, original_title, rename_count) AS (
    SELECT channel_name, video_title, video_title, 0 FROM videos v
    ANTI JOIN links l ON l.channel_name = v.channel_name AND new_title = video_title
    UNION ALL
    SELECT c.channel_name, new_title, original_title, rename_count + 1
    FROM chains c JOIN links l ON l.channel_name = c.channel_name AND old_title = video_title
)
FROM chains"""
