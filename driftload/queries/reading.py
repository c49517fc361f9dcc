"""Individual load steps: scan raw and legacy data, conform it and add metadata columns."""

from pyspark.sql import DataFrame, SparkSession

from driftload.functions.dates import parse_batch_date
from driftload.operators import conform
from driftload.operators.binding import (
    BindingMode,
    read_rows,
    read_with_corrupt_records,
)
from driftload.operators.legacy import batch_date_report, union_legacy_and_live
from driftload.queries import sql_terms as sql
from driftload.queries.evolution import ADD_COMMENT_COUNT
from driftload.queries.workspace import (
    FIXED_NOW,
    FULL_LISTING_DATE,
    read_listings,
    create_scratch_warehouse,
)
from driftload.schema import FEED_SCHEMA, plan_change, add_metadata_columns
from driftload.sources.archive import open_archive
from driftload.sources.datasets import dataset_path, dataset_schema, read_dataset
from driftload.sources.external import register_external_table


def csv_scan_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all uploads with the declared schema, binding columns by position."""
    return read_rows(
        open_archive(spark, sf_dir), FEED_SCHEMA, BindingMode.POSITION, ["file_id"]
    )


CSV_SCAN_TYPED_SQL = (
    f"WITH {sql.RAW_CTES} SELECT file_id, {sql.columns_by_position()} FROM records"
)


def csv_scan_permissive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all uploads by position, keeping the raw line of records that violate the schema."""
    return read_with_corrupt_records(open_archive(spark, sf_dir), FEED_SCHEMA)


_ANY_UNPARSABLE = " OR ".join(
    sql.is_unparsable(f"fields[{position}]", sql_type)
    for position, sql_type in enumerate(sql.FEED_TYPES.values(), start=1)
)
CSV_SCAN_PERMISSIVE_SQL = f"""
WITH {sql.RAW_CTES}
SELECT file_id, {sql.columns_by_position()},
    if(len(fields) <> 7 OR {_ANY_UNPARSABLE}, line_text, NULL) AS corrupt_record
FROM records"""


def csv_scan_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all uploads, binding columns by the names in each file's header."""
    return read_rows(
        open_archive(spark, sf_dir), FEED_SCHEMA, BindingMode.NAME, ["file_id"]
    )


CSV_SCAN_BY_NAME_SQL = (
    f"WITH {sql.RAW_CTES} SELECT file_id, {sql.columns_by_name()} FROM records"
)


def external_parquet_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the legacy data as an external table and read it through the catalog."""
    warehouse = create_scratch_warehouse(spark)
    table_name = "legacy_videos"
    warehouse.create_database()
    location = dataset_path(sf_dir, table_name)
    schema = dataset_schema(table_name)
    return register_external_table(
        spark, warehouse.database, table_name, location, schema
    )


EXTERNAL_PARQUET_SCAN_SQL = "SELECT * FROM legacy_videos"


def fill_missing_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null-fill the columns that legacy rows lack after adding `comment_count` to the schema."""
    target_schema = add_metadata_columns(
        plan_change(FEED_SCHEMA, [ADD_COMMENT_COUNT]).schema
    )
    return conform.fill_missing_columns(
        read_dataset(spark, sf_dir, "legacy_videos"), target_schema
    )


FILL_MISSING_COLUMNS_SQL = """
SELECT *, NULL::BIGINT AS comment_count, NULL::DATE AS partition_date FROM legacy_videos"""


def project_canonical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the legacy rows onto the declared schema, matching its column order and types."""
    return conform.project_canonical(
        read_dataset(spark, sf_dir, "legacy_videos"), FEED_SCHEMA
    )


PROJECT_CANONICAL_SQL = f"""
SELECT * REPLACE (video_duration_minutes::DOUBLE AS video_duration_minutes)
FROM (SELECT {sql.FEED_COLUMNS} FROM legacy_videos)"""


def stamp_partition_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a fixed batch date to `load_rows` as `partition_date`."""
    df = read_dataset(spark, sf_dir, "load_rows")
    return conform.stamp_partition_date(df, parse_batch_date(FULL_LISTING_DATE))


STAMP_PARTITION_DATE_SQL = (
    "SELECT *, DATE '2024-01-15' AS partition_date FROM load_rows"
)


def stamp_processed_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a fixed processing timestamp to `load_rows` as `processed_at`."""
    return conform.stamp_processed_at(
        read_dataset(spark, sf_dir, "load_rows"), FIXED_NOW
    )


STAMP_PROCESSED_AT_SQL = f"SELECT *, {sql.PROCESSED_AT_EXPR} FROM load_rows"


def stamp_run_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add lineage columns to the listings: a run ID and the batch date as a string."""
    return conform.stamp_run_lineage(read_listings(spark, sf_dir), "run-0001")


STAMP_RUN_LINEAGE_SQL = """
SELECT *, 'run-0001' AS job_run_id, strftime(partition_date, '%Y%m%d') AS ver_date
FROM video_stats"""


def parse_ver_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each batch date in the legacy table, reporting the reason for any failure."""
    return batch_date_report(read_dataset(spark, sf_dir, "legacy_videos"))


PARSE_VER_DATE_SQL = f"""
SELECT ver_date, {sql.parse_date("ver_date")} AS partition_date,
    CASE WHEN coalesce(ver_date, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(ver_date, '[0-9]{{8}}') THEN 'malformed'
        WHEN partition_date IS NULL THEN 'impossible' END AS error,
    count(*) AS row_count
FROM legacy_videos GROUP BY ver_date"""


def read_across_type_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the legacy and live tables, reconciling their types and metadata columns."""
    return union_legacy_and_live(
        read_dataset(spark, sf_dir, "legacy_videos"), read_listings(spark, sf_dir)
    )


READ_ACROSS_TYPE_CHANGE_SQL = f"""
SELECT 'live' AS origin, *, NULL::VARCHAR AS job_run_id FROM video_stats
UNION ALL
SELECT 'legacy', {sql.FEED_COLUMNS}, {sql.parse_date("ver_date")}, processed_at, job_run_id
FROM legacy_videos"""
