"""Schema evolution queries: plan and apply changesets, and backfill new columns."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.errors import ChangesetError
from driftload.operators.evolution import backfill_column, assess_changeset_impact
from driftload.operators.monitoring import column_inventory
from driftload.plans.evolution import (
    read_changeset_log,
    evolve_table,
    rebuild_from_raw,
    replay_changesets,
)
from driftload.queries import sql_terms as sql
from driftload.queries.workspace import (
    FIXED_NOW,
    create_external_feed_table,
    read_listings,
    production_days,
    publish_and_read,
    create_scratch_warehouse,
)
from driftload.schema import add_column, delete_column
from driftload.sinks.warehouse import FEED_TABLE
from driftload.sources.datasets import read_dataset

log = logging.getLogger(__name__)

ADD_COMMENT_COUNT = add_column("comment_count", "LongType", after="likes")
DELETE_DURATION = delete_column("video_duration_minutes")


def evolve_add_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add `comment_count` after `likes` in the stored table and return the result."""
    table = create_external_feed_table(spark, sf_dir)
    evolve_table(table, [ADD_COMMENT_COUNT])
    return table.read()


EVOLVE_ADD_COLUMN_SQL = """
SELECT video_title, views, channel_name, channel_subscribers, likes, NULL::BIGINT AS comment_count,
    video_duration_minutes, video_category, partition_date, processed_at
FROM video_stats"""


def evolve_drop_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the duration column from the middle of the table's schema and return the result."""
    table = create_external_feed_table(spark, sf_dir)
    evolve_table(table, [DELETE_DURATION])
    return table.read()


EVOLVE_DROP_COLUMN_SQL = "SELECT * EXCLUDE video_duration_minutes FROM video_stats"


def evolve_changeset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Submit a changeset that fails at its second step, then a valid one, and return the table."""
    table = create_external_feed_table(spark, sf_dir)
    for steps in (
        [delete_column("likes"), add_column("video_category", "StringType")],
        [
            add_column("region_code", "StringType", after="channel_name"),
            DELETE_DURATION,
        ],
    ):
        try:
            evolve_table(table, steps)
        except ChangesetError as exc:
            log.warning("a changeset was refused at %s", exc)
    return table.read()


EVOLVE_CHANGESET_SQL = """
SELECT video_title, views, channel_name, NULL::VARCHAR AS region_code, channel_subscribers, likes,
    video_category, partition_date, processed_at
FROM video_stats"""


def evolve_backfill_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing categories from other rows for the same video and publish the result."""
    backfilled_df = backfill_column(
        read_listings(spark, sf_dir), "video_category", flag="category_filled"
    )
    return publish_and_read(backfilled_df, FEED_TABLE)


EVOLVE_BACKFILL_COLUMN_SQL = """
WITH known AS (
    SELECT channel_name, video_title,
        first(video_category ORDER BY partition_date, video_category) AS category
    FROM video_stats WHERE video_category IS NOT NULL AND partition_date IS NOT NULL GROUP BY ALL
)
SELECT v.* REPLACE (coalesce(video_category, category) AS video_category),
    v.video_category IS NULL AND category IS NOT NULL AS category_filled
FROM video_stats v LEFT JOIN known USING (channel_name, video_title)"""


def rebuild_under_new_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply four schema changes, rebuild all partitions from raw files, and return the table."""
    steps = [
        ADD_COMMENT_COUNT,
        DELETE_DURATION,
        add_column("region_code", "StringType"),
        add_column("ad_spend", "DoubleType"),
    ]
    daily_files = production_days(spark, sf_dir)
    return rebuild_from_raw(
        daily_files, create_scratch_warehouse(spark), steps, FIXED_NOW
    ).read()


_REBUILT_TYPES = dict(list(sql.FEED_TYPES.items())[:5]) | {
    "comment_count": "BIGINT",
    "video_category": "VARCHAR",
    "region_code": "VARCHAR",
    "ad_spend": "DOUBLE",
}
REBUILD_UNDER_NEW_SCHEMA_SQL = f"""
WITH {sql.RAW_CTES}
SELECT {sql.columns_by_name(_REBUILT_TYPES)}, partition_date, {sql.PROCESSED_AT_EXPR} FROM production_records"""


def changeset_impact_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the validity, resulting columns and data loss of each changeset in isolation."""
    return assess_changeset_impact(
        read_dataset(spark, sf_dir, "schema_changes"), read_listings(spark, sf_dir)
    )


# SQL fragments that validate step `s` against the column list `cols` and compute the updated list.
_STEP_IS_VALID = """coalesce(CASE s.change_kind
    WHEN 'delete' THEN list_contains(cols, s.column_name)
    WHEN 'add' THEN regexp_full_match(s.column_name, '[a-z][a-z0-9_]*')
        AND NOT list_contains(cols || ['partition_date', 'processed_at'], s.column_name)
        AND s.type_name IN ('StringType', 'LongType', 'DoubleType', 'DateType')
        AND (s.after_column IS NULL OR list_contains(cols, s.after_column))
    END, false)"""
_COLUMNS_AFTER_STEP = """CASE
    WHEN s.change_kind = 'delete' THEN [c FOR c IN cols IF c <> s.column_name]
    WHEN s.after_column IS NULL THEN cols || [s.column_name]
    ELSE flatten([if(c = s.after_column, [c, s.column_name], [c]) FOR c IN cols]) END"""
_NON_NULL_COLUMNS = "[{}]".format(
    ", ".join(f"if({c} IS NULL, NULL, '{c}')" for c in sql.FEED_TYPES)
)

CHANGESET_IMPACT_PLAN_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY changeset_id ORDER BY step_no) AS turn
    FROM schema_changes
), walk(changeset_id, turn, cols, deleted, bad_step) AS (
    SELECT DISTINCT changeset_id, 0::BIGINT, {sql.FEED_COLUMNS_ARRAY}, []::VARCHAR[], NULL::BIGINT FROM steps
    UNION ALL
    SELECT s.changeset_id, s.turn, {_COLUMNS_AFTER_STEP},
        if(s.change_kind = 'delete', deleted || [s.column_name], deleted),
        if({_STEP_IS_VALID}, NULL, s.step_no)
    FROM walk w JOIN steps s ON s.changeset_id = w.changeset_id AND s.turn = w.turn + 1
    WHERE bad_step IS NULL
), ends AS (FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY changeset_id)
), filled AS (SELECT {_NON_NULL_COLUMNS} AS held FROM video_stats)
SELECT changeset_id, true AS accepted, bad_step,
    coalesce(array_to_string(cols, ','), '') AS column_list,
    (SELECT count(*) FROM (SELECT unnest(held) AS c FROM filled) WHERE list_contains(deleted, c))
        AS values_lost,
    (SELECT count(*) FROM filled WHERE list_has_any(held, deleted)) AS rows_affected
FROM ends WHERE bad_step IS NULL
UNION ALL
SELECT changeset_id, false, bad_step, NULL, NULL, NULL FROM ends WHERE bad_step IS NOT NULL"""


def changeset_queue_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all queued changesets against the stored table and list its final columns."""
    table = create_external_feed_table(spark, sf_dir)
    replay_changesets(read_dataset(spark, sf_dir, "schema_changes"), table)
    added_by_df = (
        read_changeset_log(table)
        .select("changeset_id", F.explode("added").alias("column_name"))
        .groupBy("column_name")
        .agg(F.max("changeset_id").alias("added_by"))
    )
    columns_df = column_inventory(table.read()).join(added_by_df, "column_name", "left")
    return columns_df.select(
        "column_name", "column_no", "type_name", "added_by", "value_count"
    )


CHANGESET_QUEUE_REPLAY_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (ORDER BY changeset_id, step_no) AS turn,
        step_no = max(step_no) OVER (PARTITION BY changeset_id) AS is_last
    FROM schema_changes
), walk(turn, cols, settled, valid_so_far, applied) AS (
    SELECT 0::BIGINT, {sql.FEED_COLUMNS_ARRAY}, {sql.FEED_COLUMNS_ARRAY}, true, NULL::BIGINT
    UNION ALL
    SELECT turn, if(ok, changed, settled), if(ok AND is_last, changed, settled), ok OR is_last,
        if(ok AND is_last, changeset_id, NULL)
    FROM (
        SELECT s.*, settled, valid_so_far AND {_STEP_IS_VALID} AS ok,
            {_COLUMNS_AFTER_STEP} AS changed
        FROM walk w JOIN steps s ON s.turn = w.turn + 1
    )
), final_columns AS (
    SELECT unnest(settled) AS column_name, generate_subscripts(settled, 1)::INT AS column_no
    FROM (FROM walk ORDER BY turn DESC LIMIT 1)
), additions AS (
    SELECT column_name, max(changeset_id) AS added_by, arg_max(type_name, turn) AS added_type
    FROM steps WHERE change_kind = 'add' AND changeset_id IN (SELECT applied FROM walk) GROUP BY ALL
), filled AS (SELECT unnest({_NON_NULL_COLUMNS}) AS held FROM video_stats)
SELECT column_name, column_no, coalesce(added_type, {sql.FEED_TYPE_NAME}) AS type_name, added_by,
    (SELECT count(*) FROM filled WHERE held = column_name AND added_by IS NULL) AS value_count
FROM final_columns LEFT JOIN additions USING (column_name)"""
