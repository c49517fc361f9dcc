"""Schema drift queries: propose, dry-run and backfill schema changes found in the raw files."""

from pyspark.sql import DataFrame, SparkSession

from driftload.operators.evolution import promote_rescued_columns
from driftload.operators.proposals import propose_changesets
from driftload.plans.quarantine import quarantine_malformed, rescue_unknown_columns
from driftload.plans.rehearsal import dry_run_schema_change
from driftload.queries import sql_terms as sql
from driftload.queries.evolution import ADD_COMMENT_COUNT, DELETE_DURATION
from driftload.queries.raw_audits import NEW_COLUMN_TYPE_INFERENCE_SQL
from driftload.queries.workspace import (
    FULL_LISTING_DATE,
    TEST_BUCKET,
    create_scratch_warehouse,
)
from driftload.schema import FEED_SCHEMA, add_column
from driftload.sources.archive import open_archive
from driftload.sources.datasets import read_dataset


def changeset_proposal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each upload with header drift, propose a changeset that aligns the schema with it."""
    return propose_changesets(open_archive(spark, sf_dir), FEED_SCHEMA)


CHANGESET_PROPOSAL_SQL = f"""
WITH {sql.RAW_CTES}, headers AS (
    SELECT file_id, {sql.FEED_COLUMNS_ARRAY} AS feed, [
        n FOR n, i IN names IF list_position(names, n) = i
            AND regexp_full_match(n, '[a-z][a-z0-9_]*')
            AND n NOT IN ('partition_date', 'processed_at')
    ] AS usable
    FROM files WHERE list_has_any(names, {sql.FEED_COLUMNS_ARRAY})
), steps AS (
    SELECT file_id, 'add' AS change_kind, column_name, list_position(usable, column_name) AS place,
        if(place > 1, usable[place - 1], NULL) AS after_column
    FROM (SELECT *, unnest(usable) AS column_name FROM headers) WHERE column_name NOT IN feed
    UNION ALL
    SELECT file_id, 'delete', column_name, list_position(feed, column_name), NULL
    FROM (SELECT *, unnest(feed) AS column_name FROM headers) WHERE column_name NOT IN usable
)
SELECT file_id AS changeset_id,
    row_number() OVER (PARTITION BY file_id ORDER BY change_kind, place) AS step_no,
    change_kind, column_name, type_name, after_column
FROM steps LEFT JOIN ({NEW_COLUMN_TYPE_INFERENCE_SQL}) USING (column_name)"""


def schema_change_rehearsal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run replacing duration with `comment_count` in the test file and validate the load."""
    warehouse = create_scratch_warehouse(spark)
    dry_run = dry_run_schema_change(
        open_archive(spark, sf_dir).in_bucket(TEST_BUCKET),
        FULL_LISTING_DATE,
        read_dataset(spark, sf_dir, "check_rows"),
        [ADD_COMMENT_COUNT, DELETE_DURATION],
        {"comment_count": "120"},
        warehouse,
        f"{warehouse.location}/{TEST_BUCKET}",
    )
    return dry_run.check.differences


_DRY_RUN_COLUMNS = """video_title, views, channel_name, channel_subscribers, likes,
    120::BIGINT AS comment_count, video_category, partition_date"""
SCHEMA_CHANGE_REHEARSAL_SQL = f"""
WITH {sql.RAW_CTES}, {sql.CHECK_ROWS_CTE}, test_rows AS (
    SELECT {sql.columns_by_name()}, partition_date FROM daily_records
    WHERE bucket_name = 'ads-test-raw' AND partition_date = '2024-01-15'
), loaded AS (SELECT {_DRY_RUN_COLUMNS} FROM test_rows
), expected AS (SELECT {_DRY_RUN_COLUMNS} FROM typed_check_rows
) {sql.multiset_difference("expected", "loaded")}"""


def rescued_column_promotion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store clean records and rescued values, then backfill two columns from only those tables."""
    files = open_archive(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    clean_df = quarantine_malformed(files, warehouse).clean.read()
    rescued_df = rescue_unknown_columns(files, warehouse).read()
    steps = [ADD_COMMENT_COUNT, add_column("first_aired", "DateType")]
    return promote_rescued_columns(clean_df, rescued_df, steps)


RESCUED_COLUMN_PROMOTION_SQL = f"""
WITH {sql.RAW_CTES}, clean AS (
    SELECT file_id, line_no, {sql.columns_by_name()},
        [f FOR f, i IN fields IF names[i] = 'comment_count' AND f IS NOT NULL][1] AS comments,
        [f FOR f, i IN fields IF names[i] = 'first_aired' AND f IS NOT NULL][1] AS aired
    FROM records WHERE len(fields) = len(names) AND {sql.FIRST_UNPARSABLE_COLUMN} IS NULL
)
SELECT file_id, line_no, video_title, views, channel_name, channel_subscribers, likes,
    {sql.parse_as("comments", "BIGINT")} AS comment_count, video_duration_minutes, video_category,
    {sql.parse_as("aired", "DATE")} AS first_aired
FROM clean"""
