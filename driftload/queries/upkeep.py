"""Load, backfill and maintenance jobs for the cumulative feed table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from driftload.control import is_in
from driftload.operators.binding import BindingMode
from driftload.operators.merging import deduplicate
from driftload.plans.incremental import load_new_uploads
from driftload.plans.migration import migrate_legacy
from driftload.plans.reloads import backfill, catch_up, publish_audited, reload_days
from driftload.plans.upsert import upsert_daily_files
from driftload.queries import sql_terms as sql
from driftload.queries.workspace import (
    FIXED_NOW,
    RAW_BUCKET,
    read_listings,
    production_days,
    publish_and_read,
    create_scratch_warehouse,
    create_feed_table,
)
from driftload.sinks.warehouse import FEED_TABLE
from driftload.sources.archive import open_archive
from driftload.sources.datasets import read_dataset


def partition_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload every date partition that has a production file and return the full table."""
    table = create_feed_table(create_scratch_warehouse(spark), sf_dir)
    reload_days(production_days(spark, sf_dir), table, FIXED_NOW)
    return table.read()


PARTITION_RELOAD_SQL = f"""
WITH {sql.RAW_CTES}
FROM video_stats ANTI JOIN production_days USING (partition_date)
UNION ALL SELECT {sql.columns_by_name()}, partition_date, {sql.PROCESSED_AT_EXPR} FROM production_records"""


def late_file_catchup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload dates whose file arrived after their last load and return each date's decision."""
    table = create_feed_table(create_scratch_warehouse(spark), sf_dir)
    return catch_up(production_days(spark, sf_dir), table, FIXED_NOW)


LATE_FILE_CATCHUP_SQL = f"""
WITH {sql.RAW_CTES}, days AS (
    SELECT partition_date, file_id, count(processed_at) AS rows_before,
        CASE WHEN rows_before = 0 THEN 'new'
            WHEN strftime(uploaded_at, '%Y-%m-%dT%H:%M:%S') > max(processed_at) THEN 'stale'
            ELSE 'fresh' END AS decision
    FROM production_days LEFT JOIN video_stats USING (partition_date)
    GROUP BY partition_date, file_id, uploaded_at
)
SELECT partition_date, file_id, decision, rows_before,
    if(decision = 'fresh', rows_before, count(line_no)) AS rows_after
FROM days LEFT JOIN split_lines USING (file_id)
GROUP BY partition_date, file_id, decision, rows_before"""


def gated_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish only the production files that pass their audit and return the audit results."""
    table = create_feed_table(create_scratch_warehouse(spark), sf_dir)
    return publish_audited(production_days(spark, sf_dir), table, FIXED_NOW)


GATED_PUBLISH_SQL = f"""
WITH {sql.RAW_CTES}, audits AS (
    SELECT partition_date, count(line_no) AS record_count,
        count(line_no) FILTER (len(fields) <> len(names) OR {sql.FIRST_UNPARSABLE_COLUMN} IS NOT NULL)
            AS malformed_count,
        CASE WHEN record_count = 0 THEN 'empty'
            WHEN NOT list_has_all(names, ['video_title', 'views', 'channel_name'])
                THEN 'missing_columns'
            WHEN 10 * malformed_count > record_count THEN 'damaged' ELSE 'published' END AS verdict
    FROM production_days LEFT JOIN split_lines USING (file_id) GROUP BY partition_date, names
)
SELECT *, if(
    verdict = 'published', record_count,
    (SELECT count(*) FROM video_stats v WHERE v.partition_date = a.partition_date)
) AS stored_count
FROM audits a"""


def backfill_all_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the table from all production files, stopping halfway and then resuming."""
    daily_files = production_days(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    backfill(
        daily_files,
        warehouse.feed_table(),
        FIXED_NOW,
        stop_after_days=len(daily_files.days()) // 2,
    )
    table = warehouse.feed_table()
    backfill(daily_files, table, FIXED_NOW)
    return table.read()


BACKFILL_ALL_DATES_SQL = f"""
WITH {sql.RAW_CTES} SELECT {sql.columns_by_name()}, partition_date, {sql.PROCESSED_AT_EXPR} FROM production_records"""


def incremental_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the table after four incremental loads with one bookmark and an advancing cutoff."""
    files = open_archive(spark, sf_dir).in_bucket(RAW_BUCKET)
    warehouse = create_scratch_warehouse(spark)
    for cutoff in (datetime(2024, 1, 5), datetime(2024, 1, 16), None, None):
        run = load_new_uploads(
            files, warehouse, BindingMode.POSITION, uploaded_before=cutoff
        )
    return run.table.read()


INCREMENTAL_RESUME_SQL = f"""
WITH {sql.RAW_CTES}
SELECT CASE WHEN uploaded_at < '2024-01-05' THEN 1 WHEN uploaded_at < '2024-01-16' THEN 2 ELSE 3 END
    AS run_no, file_id, {sql.columns_by_position()}
FROM records WHERE bucket_name = 'ads-raw'"""


def daily_upsert_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all production files by date and video key and return the merged rows."""
    warehouse = create_scratch_warehouse(spark)
    table = create_feed_table(warehouse, sf_dir)
    quarantine = warehouse.table("rejected_records")
    return upsert_daily_files(
        production_days(spark, sf_dir), table, quarantine, FIXED_NOW
    ).rows


DAILY_UPSERT_MERGE_SQL = f"""
WITH {sql.RAW_CTES}, winners AS (
    SELECT * EXCLUDE line_no
    FROM (SELECT {sql.columns_by_name()}, partition_date, {sql.PROCESSED_AT_EXPR}, line_no FROM production_records)
    WHERE channel_name IS NOT NULL AND video_title IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY partition_date, channel_name, video_title)
)
SELECT *, 'kept' AS merge_action
FROM video_stats ANTI JOIN winners USING (partition_date, channel_name, video_title)
UNION ALL SELECT *, 'updated'
FROM winners SEMI JOIN video_stats USING (partition_date, channel_name, video_title)
UNION ALL SELECT *, 'inserted'
FROM winners ANTI JOIN video_stats USING (partition_date, channel_name, video_title)"""


def legacy_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate legacy data into the live table and read back the migrated partitions."""
    warehouse = create_scratch_warehouse(spark)
    live_table = create_feed_table(warehouse, sf_dir)
    quarantine = warehouse.table("undated_legacy_rows", partition_by=None)
    report = migrate_legacy(
        read_dataset(spark, sf_dir, "legacy_videos"), live_table, quarantine
    )
    return live_table.read().where(is_in("partition_date", report.migrated_days))


LEGACY_MIGRATION_SQL = f"""
SELECT * REPLACE (video_duration_minutes::DOUBLE AS video_duration_minutes)
FROM (
    SELECT {sql.FEED_COLUMNS}, {sql.parse_date("ver_date")} AS partition_date, processed_at
    FROM legacy_videos WHERE partition_date IS NOT NULL
) ANTI JOIN video_stats USING (partition_date)"""


def table_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the listings by video and date, then publish and return them."""
    return publish_and_read(deduplicate(read_listings(spark, sf_dir)), FEED_TABLE)


TABLE_DEDUPLICATE_SQL = """
SELECT *, count(*) OVER listing AS copies FROM video_stats
WHERE partition_date IS NOT NULL AND channel_name IS NOT NULL AND video_title IS NOT NULL
WINDOW listing AS (PARTITION BY partition_date, channel_name, video_title)
QUALIFY row_number() OVER (
    listing ORDER BY processed_at DESC, views DESC, likes DESC, channel_subscribers DESC,
        video_duration_minutes DESC, video_category DESC
) = 1
UNION ALL
SELECT *, 1 FROM video_stats
WHERE partition_date IS NULL OR channel_name IS NULL OR video_title IS NULL"""
