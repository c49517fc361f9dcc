"""Schema changes in a live feed: release gating and daily loads across releases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.plans.evolution import sync_table_schema, release_change
from driftload.plans.release_gate import (
    run_release_gate,
    release_decisions,
    read_expected_rows_by_name,
)
from driftload.plans.reloads import backfill
from driftload.queries import sql_terms as sql
from driftload.queries.evolution import ADD_COMMENT_COUNT, DELETE_DURATION
from driftload.queries.workspace import (
    FIXED_NOW,
    register_listings,
    production_days,
    create_scratch_warehouse,
)
from driftload.schema import FEED_COLUMNS, add_column
from driftload.scratch import materialize
from driftload.sources.archive import open_archive

# Bucket and date of the supplier's preview file, which uses the upcoming column layout.
PREVIEW_BUCKET = "ads-latest-raw"
PREVIEW_DAY = date(2024, 1, 31)
ADD_REGION_CODE = add_column("region_code", "StringType")
PROPOSED_STEPS = (
    add_column("video_category", "StringType"),
    add_column("comment_count", "LongType"),
    add_column("region_code", "LongType"),
    DELETE_DURATION,
    ADD_REGION_CODE,
)


def gated_schema_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gate five schema changes in order; return each decision and the resulting production state.

    The test file's header is the source of truth: binding by position must match binding by name.
    """
    warehouse = create_scratch_warehouse(spark)
    register_listings(warehouse, sf_dir)
    test_file = (
        open_archive(spark, sf_dir).in_bucket(PREVIEW_BUCKET).of_day(PREVIEW_DAY)
    )
    column_names = [*FEED_COLUMNS, *(step.column_name for step in PROPOSED_STEPS)]
    expected_df = materialize(read_expected_rows_by_name(test_file, column_names))
    for step in PROPOSED_STEPS:
        run_release_gate([step], test_file, PREVIEW_DAY, expected_df, warehouse)
    return release_decisions(warehouse).drop("reason")


def _normalized_text_sql(expr: str) -> str:
    """Build SQL that parses a field as the type of column `c` and yields a canonical string."""
    return f"""CASE c.kind WHEN 'BIGINT' THEN ({sql.parse_as(expr, "BIGINT")})::VARCHAR
        WHEN 'DOUBLE' THEN ({sql.parse_as(expr, "DOUBLE")} + 0.0)::VARCHAR ELSE {expr} END"""


# Evaluate each change against every possible prior schema; `turns` applies the decisions in order.
_FEED_COLUMNS = str(
    [{"name": name, "kind": sql_type} for name, sql_type in sql.FEED_TYPES.items()]
)
GATED_SCHEMA_RELEASE_SQL = f"""
WITH RECURSIVE {sql.RAW_CTES}, changes(change_no, changed, added_kind) AS (
    VALUES (1, 'video_category', 'VARCHAR'), (2, 'comment_count', 'BIGINT'),
        (3, 'region_code', 'BIGINT'), (4, 'video_duration_minutes', NULL),
        (5, 'region_code', 'VARCHAR')
), proposals(change_no, met, proposed) AS (
    SELECT 0, {_FEED_COLUMNS}, {_FEED_COLUMNS}
    UNION
    SELECT change_no, met, CASE
        WHEN added_kind IS NULL THEN [c FOR c IN met IF c.name <> changed]
        WHEN changed IN [c.name FOR c IN met] THEN met
        ELSE list_append(met, {{'name': changed, 'kind': added_kind}}) END
    FROM (SELECT change_no + 1, unnest([met, proposed]) FROM proposals) AS outcomes(change_no, met)
    JOIN changes USING (change_no)
), readings AS (
    SELECT change_no, met, unnest([1, -1]) AS sign, unnest([
            [{_normalized_text_sql("fields[list_position(names, c.name)]")} FOR c IN proposed],
            [{_normalized_text_sql("fields[i]")} FOR c, i IN proposed]
        ]) AS reading,
        added_kind = 'BIGINT'
            AND {sql.is_unparsable("fields[list_position(names, changed)]", "BIGINT")} AS misfit
    FROM proposals JOIN changes USING (change_no), daily_records
    WHERE bucket_name = 'ads-latest-raw' AND partition_date = '2024-01-31'
), balances AS (
    SELECT change_no, met, greatest(sum(sign), 0) AS missing,
        count(*) FILTER (misfit AND sign = 1) AS misfits
    FROM readings GROUP BY change_no, met, reading
), trials AS (
    SELECT change_no, met, proposed,
        if(met = proposed, NULL, coalesce(sum(missing), 0))::BIGINT AS missing_count,
        if(met = proposed, NULL, coalesce(sum(misfits), 0))::BIGINT AS unparsable_count
    FROM proposals LEFT JOIN balances USING (change_no, met) GROUP BY change_no, met, proposed
), turns(change_no, held, missing_count, unparsable_count) AS (
    SELECT 0, {_FEED_COLUMNS}, NULL::BIGINT, NULL::BIGINT
    UNION ALL
    SELECT t.change_no, if(t.missing_count + t.unparsable_count = 0, proposed, met),
        t.missing_count, t.unparsable_count
    FROM turns JOIN trials t ON t.change_no = turns.change_no + 1 AND met = held
)
SELECT change_no,
    CASE WHEN missing_count IS NULL THEN 'invalid'
        WHEN missing_count + unparsable_count > 0 THEN 'blocked' ELSE 'released' END AS verdict,
    missing_count, unparsable_count, array_to_string([c.name FOR c IN held], ',') AS column_list,
    (SELECT count(*) FROM video_stats) AS stored_count
FROM turns WHERE change_no > 0"""


def load_across_releases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the daily files in three runs of one job, with a schema release between runs.

    Added columns stay null in previously loaded partitions, whose files are never rewritten.
    """
    warehouse = create_scratch_warehouse(spark)
    daily_files = production_days(spark, sf_dir)

    def load_until(end_date: date) -> None:
        eligible_files = daily_files.where(
            F.col("partition_date") <= end_date.isoformat()
        )
        backfill(eligible_files, sync_table_schema(warehouse), FIXED_NOW)

    load_until(date(2024, 1, 20))
    release_change(warehouse, [ADD_COMMENT_COUNT])
    load_until(date(2024, 1, 27))
    release_change(warehouse, [ADD_REGION_CODE, DELETE_DURATION])
    load_until(date.max)
    return warehouse.table().read().drop("processed_at")


LOAD_ACROSS_RELEASES_SQL = f"""
WITH {sql.RAW_CTES}, delivered AS (
    SELECT {sql.columns_by_name(sql.FEED_TYPES | {"comment_count": "BIGINT", "region_code": "VARCHAR"})},
        partition_date
    FROM production_records
)
SELECT video_title, views, channel_name, channel_subscribers, likes,
    if(partition_date >= '2024-01-21', comment_count, NULL) AS comment_count, video_category,
    if(partition_date >= '2024-01-28', region_code, NULL) AS region_code, partition_date
FROM delivered"""
