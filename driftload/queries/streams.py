"""Queries that run each streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.operators.binding import BindingMode
from driftload.operators.monitoring import column_inventory
from driftload.queries import sql_terms as sql
from driftload.queries.workspace import (
    FIXED_NOW,
    RAW_BUCKET,
    production_days,
    create_scratch_warehouse,
)
from driftload.schema import FEED_COLUMNS
from driftload.sources.archive import open_archive, stream_archive
from driftload.sources.datasets import stream_dataset
from driftload.sources.locations import stream_bucket
from driftload.streaming.arrivals import MONTH_COLUMN, count_arrivals
from driftload.streaming.listings import (
    count_rows_by_date,
    keep_latest_figures,
    keep_top_videos,
    read_latest_metrics,
)
from driftload.streaming.uploads import (
    ingest_corrections,
    ingest_files,
    ingest_with_schema_evolution,
)


def stream_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each current production upload on arrival, partitioned by its file name's date."""
    warehouse = create_scratch_warehouse(spark)
    table = warehouse.table()
    rejects_table = warehouse.table("rejected_files", partition_by=None)
    current_files = (
        open_archive(spark, sf_dir).in_bucket(RAW_BUCKET).current().ids_only().settled()
    )
    uploads = stream_archive(spark, sf_dir).narrowed(
        lambda files: files.among(current_files)
    )
    ingest_files(
        uploads, table, rejects_table, binding=BindingMode.POSITION, now=FIXED_NOW
    )
    return table.read()


STREAM_FILE_INGEST_SQL = f"""
WITH {sql.RAW_CTES}, dated AS (
    SELECT *, coalesce({sql.extract_date_digits("object_key")}, '20240201') AS ver_date
    FROM records WHERE is_current AND bucket_name = 'ads-raw'
)
SELECT object_key, {sql.columns_by_position()}, {sql.parse_date("ver_date")} AS partition_date, {sql.PROCESSED_AT_EXPR}
FROM dated WHERE partition_date IS NOT NULL"""


def stream_corrected_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all production uploads, keeping each date partition in sync with its latest file."""
    warehouse = create_scratch_warehouse(spark)
    table = warehouse.table()
    source_files_table = warehouse.table("source_files", partition_by=None)
    ingest_corrections(
        stream_bucket(spark, f"{sf_dir}/{RAW_BUCKET}"), table, source_files_table
    )
    return table.read().drop("processed_at")


STREAM_CORRECTED_FILES_SQL = f"""
WITH {sql.RAW_CTES} SELECT file_id, {sql.columns_by_name()}, partition_date FROM production_records"""


def stream_new_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the daily files with schema evolution, and return the final column inventory."""
    table = create_scratch_warehouse(spark).feed_table()
    daily_files = production_days(spark, sf_dir)
    uploads = stream_archive(spark, sf_dir).narrowed(
        lambda files: files.among(daily_files)
    )
    ingest_with_schema_evolution(uploads, table, FIXED_NOW)
    is_new = (~F.col("column_name").isin(*FEED_COLUMNS)).alias("is_new")
    return column_inventory(table.read()).select(
        "column_name", "type_name", is_new, "value_count", "null_count", "first_date"
    )


_FEED_VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', count({name}), min(partition_date) FILTER ({name} IS NOT NULL) FROM typed"
    for name in sql.FEED_TYPES
)
STREAM_NEW_COLUMNS_SQL = f"""
WITH {sql.RAW_CTES}, typed AS (SELECT {sql.columns_by_name()}, partition_date FROM production_records),
carried AS (
    SELECT DISTINCT file_id, partition_date, names, unnest(names) AS column_name
    FROM production_days
), cells AS (
    SELECT column_name, partition_date, fields[list_position(names, column_name)] AS cell
    FROM carried LEFT JOIN split_lines USING (file_id)
    WHERE regexp_full_match(column_name, '[a-z][a-z0-9_]*')
        AND NOT list_contains({sql.FEED_COLUMNS_ARRAY} || ['partition_date', 'processed_at'], column_name)
), counts(column_name, value_count, first_date) AS (
    SELECT column_name, count(cell), min(partition_date) FILTER (cell IS NOT NULL)
    FROM cells GROUP BY ALL UNION ALL {_FEED_VALUE_COUNTS}
)
SELECT column_name, {sql.FEED_TYPE_NAME} AS type_name, column_name NOT IN {sql.FEED_COLUMNS_ARRAY} AS is_new,
    value_count, (SELECT count(*) FROM typed) - value_count AS null_count, first_date
FROM counts"""


def stream_count_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a running row count per date from the listings stream."""
    table = create_scratch_warehouse(spark).table("rows_by_date", partition_by=None)
    count_rows_by_date(stream_dataset(spark, sf_dir, "video_stats"), table)
    return table.read()


STREAM_COUNT_BY_DATE_SQL = """
SELECT partition_date, count(*) AS record_count, min(processed_at) AS first_processed_at,
    max(processed_at) AS last_processed_at
FROM video_stats GROUP BY ALL"""


def stream_top_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the top ten videos by views from the listings stream."""
    table = create_scratch_warehouse(spark).table("top_videos", partition_by=None)
    keep_top_videos(stream_dataset(spark, sf_dir, "video_stats"), table)
    return table.read()


STREAM_TOP_VIDEOS_SQL = """
SELECT row_number() OVER (ORDER BY views DESC, video_title, channel_name)::INT AS rank_no, *
FROM (SELECT video_title, channel_name, max(views) AS views FROM video_stats GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL QUALIFY rank_no <= 10"""


def stream_latest_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each video's latest metrics from the listings stream."""
    table = create_scratch_warehouse(spark).table("latest_figures", partition_by=None)
    keep_latest_figures(stream_dataset(spark, sf_dir, "video_stats"), table)
    return read_latest_metrics(table)


STREAM_LATEST_UPSERT_SQL = """
SELECT *, min(partition_date) OVER video AS first_date FROM video_stats
WHERE partition_date IS NOT NULL AND channel_name IS NOT NULL AND video_title IS NOT NULL
WINDOW video AS (PARTITION BY channel_name, video_title)
QUALIFY row_number() OVER (
    video ORDER BY partition_date DESC, processed_at DESC, views DESC, likes DESC,
        channel_subscribers DESC, video_duration_minutes DESC, video_category DESC
) = 1"""


def stream_arrival_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly upload counts per bucket from the deduplicated event stream."""
    table = create_scratch_warehouse(spark).table(
        "hourly_arrivals", partition_by=MONTH_COLUMN
    )
    count_arrivals(stream_dataset(spark, sf_dir, "trigger_events"), table)
    return table.read().drop(MONTH_COLUMN)


STREAM_ARRIVAL_WINDOWS_SQL = f"""
WITH {sql.EVENT_CTES}
SELECT date_trunc('hour', sent_at) AS window_start, bucket_name, count(*) AS notice_count,
    count(*) - count(digits) AS undated_count,
    count(digits) - count({sql.parse_date("digits")}) AS bad_date_count
FROM notices GROUP BY ALL"""
