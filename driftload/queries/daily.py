"""Daily load queries, covering triggers, ingestion, reporting and the acceptance check."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from driftload.functions.routing import ENVIRONMENT_BUCKETS, PRODUCTION
from driftload.operators.binding import BindingMode
from driftload.operators.saved_queries import top_by_views
from driftload.plans.acceptance import run_acceptance_check
from driftload.plans.daily_load import run_daily_load
from driftload.plans.evolution import release_change
from driftload.plans.routing import load_by_environment, union_environment_tables
from driftload.plans.run_ledger import process_new_uploads, get_run_lineage
from driftload.plans.triggers import handle_event, load_requested_runs
from driftload.queries import sql_terms as sql
from driftload.queries.workspace import (
    FIXED_NOW,
    FULL_LISTING_DATE,
    POSITIONAL_LOAD_OPTIONS,
    RAW_BUCKET,
    TEST_BUCKET,
    create_scratch_warehouse,
    create_feed_table,
)
from driftload.schema import add_column
from driftload.sinks.export import export_result, read_export
from driftload.sinks.table import PublishedTable
from driftload.sinks.warehouse import Warehouse
from driftload.sources.archive import open_archive
from driftload.sources.datasets import read_dataset

SCHEDULED_RUN_TIMES = (
    datetime(2024, 1, 29, 6),
    datetime(2024, 1, 30, 6),
    datetime(2024, 1, 31, 6),
)


def daily_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the 2024-01-15 file, binding columns by position, and return the resulting table."""
    return _load(create_scratch_warehouse(spark), sf_dir, FULL_LISTING_DATE).read()


DAILY_INGEST_SQL = f"""
WITH {sql.RAW_CTES}
SELECT {sql.columns_by_position()}, partition_date, {sql.PROCESSED_AT_EXPR}
FROM production_records WHERE partition_date = '2024-01-15'"""


def daily_ingest_top_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load 2024-01-15, export the top ten rows by views to CSV, and return the exported report."""
    warehouse = create_scratch_warehouse(spark)
    results_path = f"{warehouse.location}/results"
    export_result(
        top_by_views(_load(warehouse, sf_dir, FULL_LISTING_DATE).read()), results_path
    )
    return read_export(spark, results_path)


DAILY_INGEST_TOP_REPORT_SQL = f"""
SELECT video_title, views, channel_name FROM ({DAILY_INGEST_SQL})
ORDER BY views DESC NULLS LAST, video_title NULLS LAST, channel_name NULLS LAST LIMIT 10"""


def table_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load one day, then overwrite the entire table with all listings."""
    warehouse = create_scratch_warehouse(spark)
    _load(warehouse, sf_dir, FULL_LISTING_DATE)
    return create_feed_table(warehouse, sf_dir).read()


TABLE_REPLACE_SQL = "SELECT * FROM video_stats"


def scheduled_daily_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trigger three scheduled daily runs and return the table from the last successful one."""
    scratch_warehouse = create_scratch_warehouse(spark)
    output_root = scratch_warehouse.location
    database = scratch_warehouse.database
    for run_time in SCHEDULED_RUN_TIMES:
        handle_event(
            spark,
            {},
            sf_dir,
            output_root,
            POSITIONAL_LOAD_OPTIONS,
            now=run_time,
            database=database,
        )
    processed_path = f"{output_root}/{ENVIRONMENT_BUCKETS[PRODUCTION].processed}"
    return Warehouse(spark, processed_path, database).feed_table().read()


SCHEDULED_DAILY_REPLACE_SQL = f"""
WITH {sql.RAW_CTES}
SELECT {sql.columns_by_position()}, partition_date, partition_date || 'T06:00:00.000000' AS processed_at
FROM production_records
WHERE partition_date = (
    SELECT max(partition_date) FROM production_days
    WHERE partition_date BETWEEN '2024-01-29' AND '2024-01-31'
)"""


def schema_change_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load one day, add `comment_count` to the schema, then load a later day with the same job."""
    warehouse = create_scratch_warehouse(spark)
    _load(warehouse, sf_dir, FULL_LISTING_DATE)
    release_change(warehouse, [add_column("comment_count", "LongType", after="likes")])
    return _load(warehouse, sf_dir, "20240121").read()


_FEED_TYPES = list(sql.FEED_TYPES.items())
_RELEASED_TYPES = dict(
    [*_FEED_TYPES[:5], ("comment_count", "BIGINT"), *_FEED_TYPES[5:]]
)
SCHEMA_CHANGE_RELEASE_SQL = f"""
WITH {sql.RAW_CTES}
SELECT {sql.columns_by_position(_RELEASED_TYPES)}, partition_date, {sql.PROCESSED_AT_EXPR}
FROM production_records WHERE partition_date = '2024-01-21'"""


def acceptance_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the test bucket's file and return the diff between the loaded and expected rows."""
    warehouse = create_scratch_warehouse(spark)
    report = run_acceptance_check(
        spark,
        f"{sf_dir}/{TEST_BUCKET}",
        warehouse.location,
        FULL_LISTING_DATE,
        read_dataset(spark, sf_dir, "check_rows"),
        BindingMode.POSITION,
        warehouse.database,
    )
    return report.differences


ACCEPTANCE_CHECK_SQL = f"""
WITH {sql.RAW_CTES}, {sql.CHECK_ROWS_CTE}, loaded AS (
    SELECT {sql.columns_by_position()}, partition_date FROM daily_records
    WHERE bucket_name = 'ads-test-raw' AND partition_date = '2024-01-15'
) {sql.multiset_difference("typed_check_rows", "loaded")}"""


def routed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each bucket's daily files into its environment and return the union of both tables."""
    daily_files = open_archive(spark, sf_dir).daily()
    warehouse = create_scratch_warehouse(spark)
    tables = load_by_environment(
        daily_files, warehouse, BindingMode.POSITION, FIXED_NOW, keep=["bucket_name"]
    )
    return union_environment_tables(tables).drop("processed_at")


ROUTED_LOAD_SQL = f"""
WITH {sql.RAW_CTES}
SELECT environment, bucket_name, {sql.columns_by_position()}, partition_date FROM daily_records"""


def event_driven_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every load requested by the trigger events and return the request ledger."""
    events_df = read_dataset(spark, sf_dir, "trigger_events")
    files = open_archive(spark, sf_dir)
    ledger = load_requested_runs(
        events_df,
        files,
        create_scratch_warehouse(spark),
        BindingMode.POSITION,
        FIXED_NOW,
    )
    return ledger.read()


EVENT_DRIVEN_LOAD_SQL = f"""
WITH {sql.RAW_CTES}, {sql.EVENT_CTES}, asked AS (
    SELECT environment, ver_date, {sql.parse_date("ver_date")} AS partition_date,
        count(*) AS event_count
    FROM requests GROUP BY ALL
), loads AS (
    SELECT environment, partition_date, count(line_no) AS record_count,
        max({sql.parse_as("fields[2]", "BIGINT")}) AS max_views
    FROM daily LEFT JOIN split_lines USING (file_id)
    WHERE bucket_name IN ('ads-raw', 'ads-test-raw') GROUP BY ALL
)
SELECT environment, ver_date, event_count,
    CASE WHEN partition_date IS NULL THEN 'bad_date' WHEN record_count IS NULL THEN 'no_file'
        ELSE 'loaded' END AS outcome,
    record_count, max_views
FROM asked LEFT JOIN loads USING (environment, partition_date)"""


def load_run_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trigger a run for each production upload and return the run lineage of the table's rows."""
    warehouse = create_scratch_warehouse(spark)
    uploads = open_archive(spark, sf_dir).in_bucket(RAW_BUCKET)
    process_new_uploads(uploads, warehouse, BindingMode.POSITION, FIXED_NOW)
    return get_run_lineage(warehouse).drop("failure")


# Expected ledger contents. Run IDs are excluded because they differ on every execution.
RUN_OUTCOMES = f"""
WITH {sql.RAW_CTES}, uploads AS (
    SELECT *, coalesce({sql.extract_date_digits("object_key")}, strftime(uploaded_at, '%Y%m%d')) AS ver_date,
        row_number() OVER (ORDER BY uploaded_at, file_id) AS turn
    FROM feed_files WHERE bucket_name = 'ads-raw'
), runs AS (
    SELECT file_id, ver_date, turn, (
        SELECT f.file_id FROM uploads f
        WHERE f.turn <= r.turn AND {sql.parse_date("r.ver_date")} IS NOT NULL AND f.object_key
            IN ('sns_advertisement_' || r.ver_date || '.csv', '_' || r.ver_date || '.csv')
        ORDER BY length(f.object_key) DESC, f.turn DESC LIMIT 1
    ) AS source_file_id
    FROM uploads r
), sizes AS (
    SELECT file_id AS source_file_id, count(line_no) AS record_count
    FROM uploads LEFT JOIN split_lines USING (file_id) GROUP BY ALL
)
SELECT file_id, ver_date, if(record_count IS NULL, 'FAILED', 'SUCCEEDED') AS run_state,
    source_file_id, record_count,
    if(turn = max(turn) OVER (PARTITION BY ver_date), coalesce(record_count, 0), 0) AS stored_count
FROM runs LEFT JOIN sizes USING (source_file_id)"""


def _load(warehouse: Warehouse, sf_dir: str, ver_date: str) -> PublishedTable:
    report = run_daily_load(
        warehouse.spark,
        f"{sf_dir}/{RAW_BUCKET}",
        warehouse.location,
        ver_date,
        POSITIONAL_LOAD_OPTIONS,
        now=FIXED_NOW,
        database=warehouse.database,
    )
    return report.table
