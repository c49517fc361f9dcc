"""Load history queries: time travel, diffs, rollback and retention."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from driftload.concurrency import run_concurrently
from driftload.functions.dates import parse_batch_date, utc_literal
from driftload.operators.history import (
    LoadHistory,
    build_change_feed,
    column_lifetimes,
    diff_against_history,
    replaced_table_as_of,
    mask_deleted_column_values,
)
from driftload.plans.daily_load import load_day
from driftload.plans.history import (
    expire_loads,
    restore_table,
    store_history,
    read_history,
    write_with_run_schemas,
)
from driftload.queries import sql_terms as sql
from driftload.queries.workspace import (
    FIXED_NOW,
    FULL_LISTING_DATE,
    POSITIONAL_LOAD_OPTIONS,
    RAW_BUCKET,
    read_listings,
    create_scratch_warehouse,
)
from driftload.sources.archive import open_archive
from driftload.sources.datasets import read_dataset

AS_OF_TIMES = (
    datetime(2023, 11, 24),
    datetime(2023, 12, 6, 18),
    datetime(2023, 12, 10, 12),
    datetime(2023, 12, 15, 12),
)
ROLLBACK_TIME = datetime(2023, 12, 10, 12)
EXPIRY_CUTOFF = datetime(2023, 12, 16)


def read_as_of_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the load history and return snapshots of the full-refresh table at four timestamps."""
    warehouse = create_scratch_warehouse(spark)
    store_history(_read_history(spark, sf_dir), warehouse)
    history = read_history(warehouse)

    def read_snapshot(as_of: datetime) -> DataFrame:
        return replaced_table_as_of(history, as_of).select(
            utc_literal(as_of).alias("as_of"),
            "run_id",
            *history.value_columns,
            "partition_date",
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, read_snapshot, AS_OF_TIMES)
    )


READ_AS_OF_LOAD_SQL = f"""
WITH {sql.RUNS_CTE}, chosen AS (
    FROM (SELECT unnest({[str(as_of) for as_of in AS_OF_TIMES]})::TIMESTAMP AS as_of)
    JOIN good_runs ON run_at <= as_of QUALIFY turn = max(turn) OVER (PARTITION BY as_of)
)
SELECT as_of, run_id, {sql.FEED_COLUMNS}, partition_date FROM chosen JOIN load_rows USING (run_id)"""


def recorded_load_time_travel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the full listing, overwrite it with a later day, then time travel to the first load."""
    warehouse = create_scratch_warehouse(spark)
    raw_files = open_archive(spark, sf_dir).in_bucket(RAW_BUCKET)
    options = replace(POSITIONAL_LOAD_OPTIONS, keep_history=True)
    load_day(
        raw_files, warehouse, parse_batch_date(FULL_LISTING_DATE), options, FIXED_NOW
    )
    load_day(
        raw_files,
        warehouse,
        raw_files.daily().days()[-1],
        options,
        FIXED_NOW + timedelta(days=1),
    )
    return replaced_table_as_of(
        read_history(warehouse), FIXED_NOW + timedelta(hours=12)
    )


RECORDED_LOAD_TIME_TRAVEL_SQL = f"""
WITH {sql.RAW_CTES}
SELECT {sql.columns_by_position()}, partition_date, 1::BIGINT AS run_id
FROM production_records WHERE partition_date = '2024-01-15'"""


def rollback_to_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the incremental table, roll it back to noon on 2023-12-10, and return the result."""
    history = _read_history(spark, sf_dir)
    table = create_scratch_warehouse(spark).table()
    restore_table(history, table)
    restore_table(history, table, ROLLBACK_TIME)
    return table.read()


ROLLBACK_TO_TIME_SQL = f"""
WITH {sql.RUNS_CTE}, chosen AS (
    FROM good_runs WHERE run_at <= '{ROLLBACK_TIME}'
    QUALIFY turn = max(turn) OVER (PARTITION BY partition_date)
)
SELECT {sql.FEED_COLUMNS}, partition_date, run_id FROM chosen JOIN load_rows USING (run_id)"""


def read_across_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each date partition with its run's schema, then read all partitions as one table."""
    table = create_scratch_warehouse(spark).table()
    write_with_run_schemas(_read_history(spark, sf_dir), table)
    return table.read()


_RUN_SCHEMA_COLUMNS = ", ".join(
    f"if(list_contains(source_columns, '{name}'), {name}, NULL) AS {name}"
    for name in sql.FEED_TYPES
)
READ_ACROSS_VERSIONS_SQL = f"""
WITH {sql.RUNS_CTE}
SELECT {_RUN_SCHEMA_COLUMNS}, partition_date, run_id FROM last_runs JOIN load_rows USING (run_id)"""


def evolve_readd_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows from all successful runs, nulling values whose column was later dropped."""
    return mask_deleted_column_values(_read_history(spark, sf_dir))


_MASKED_COLUMNS = ", ".join(f"""if(turn > (
        SELECT coalesce(max(turn), 0) FROM good_runs
        WHERE NOT list_contains(source_columns, '{name}')
    ), {name}, NULL) AS {name}""" for name in sql.FEED_TYPES)
EVOLVE_READD_COLUMN_SQL = f"""
WITH {sql.RUNS_CTE}
SELECT run_id, {_MASKED_COLUMNS}, partition_date FROM good_runs JOIN load_rows USING (run_id)"""


def column_lifetime_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report when each column was added and dropped, and its non-null count over that period."""
    return column_lifetimes(_read_history(spark, sf_dir))


_VALUES_PER_RUN = " UNION ALL ".join(
    f"SELECT run_id, '{name}', count({name}) FROM load_rows GROUP BY run_id"
    for name in sql.FEED_TYPES
)
COLUMN_LIFETIME_REPORT_SQL = f"""
WITH {sql.RUNS_CTE}, counts(run_id, column_name, n) AS ({_VALUES_PER_RUN}), declared AS (
    SELECT *, turn - row_number() OVER (PARTITION BY column_name ORDER BY turn) AS stretch
    FROM (SELECT *, unnest({sql.FEED_COLUMNS_ARRAY}) AS column_name FROM good_runs)
    WHERE list_contains(source_columns, column_name)
), stretches AS (
    SELECT column_name, arg_min(run_id, turn) AS first_run_id, min(run_at) AS added_at,
        max(turn) + 1 AS turn, count(*) AS run_count, coalesce(sum(n), 0)::BIGINT AS value_count
    FROM declared LEFT JOIN counts USING (run_id, column_name) GROUP BY column_name, stretch
)
SELECT column_name, first_run_id, added_at, run_at AS deleted_at, run_count, value_count
FROM stretches LEFT JOIN good_runs USING (turn)"""


def table_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row-level diff between the published table and the load history."""
    return diff_against_history(
        _read_history(spark, sf_dir), read_listings(spark, sf_dir)
    )


TABLE_DIFF_SQL = f"""
WITH {sql.RUNS_CTE},
written AS (SELECT {sql.FEED_COLUMNS}, partition_date FROM last_runs JOIN load_rows USING (run_id)),
published AS (
    SELECT {sql.FEED_COLUMNS}, partition_date FROM video_stats SEMI JOIN last_runs USING (partition_date)
) {sql.multiset_difference("written", "published")}"""


def load_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the videos inserted, deleted or updated by each rerun."""
    return build_change_feed(_read_history(spark, sf_dir))


LOAD_CHANGE_FEED_SQL = f"""
WITH {sql.RUNS_CTE}, reruns AS (
    SELECT run_id, partition_date,
        lag(run_id) OVER (PARTITION BY partition_date ORDER BY turn) AS previous_id
    FROM good_runs QUALIFY previous_id IS NOT NULL
), videos AS (
    SELECT run_id AS writer, channel_name, video_title, max(views) AS views, max(likes) AS likes
    FROM load_rows WHERE channel_name IS NOT NULL AND video_title IS NOT NULL GROUP BY ALL
)
SELECT run_id, partition_date, channel_name, video_title,
    CASE WHEN o.writer IS NULL THEN 'insert' WHEN n.writer IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind,
    o.views AS old_views, n.views AS new_views, o.likes AS old_likes, n.likes AS new_likes
FROM (FROM reruns JOIN videos ON writer = previous_id) o
FULL JOIN (FROM reruns JOIN videos ON writer = run_id) n
    USING (run_id, partition_date, channel_name, video_title)
WHERE change_kind <> 'update' OR o.views IS DISTINCT FROM n.views
    OR o.likes IS DISTINCT FROM n.likes"""


def expire_old_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the load history, expire old loads, and return each run's retention status.

    Loads needed for reads as of 2023-12-16 or later are retained.
    """
    warehouse = create_scratch_warehouse(spark)
    store_history(_read_history(spark, sf_dir), warehouse)
    return expire_loads(warehouse, EXPIRY_CUTOFF)


EXPIRE_OLD_LOADS_SQL = f"""
WITH {sql.RUNS_CTE}, replaced AS (
    SELECT g.run_id FROM good_runs g SEMI JOIN good_runs later
    ON later.partition_date = g.partition_date AND later.turn > g.turn
        AND later.run_at <= '{EXPIRY_CUTOFF}'
), verdicts AS (
    SELECT run_id,
        CASE WHEN run_state IS NULL THEN 'orphan' WHEN run_state = 'RUNNING' THEN 'running'
            WHEN run_id NOT IN (SELECT run_id FROM good_runs) THEN 'failed'
            WHEN run_id IN (FROM replaced) THEN 'expired' ELSE 'kept' END AS verdict,
        coalesce(n, 0) AS rows_before
    FROM job_runs
    FULL JOIN (SELECT run_id, count(*) AS n FROM load_rows GROUP BY ALL) USING (run_id)
)
SELECT *, if(verdict IN ('kept', 'running'), rows_before, 0) AS rows_after FROM verdicts"""


def _read_history(spark: SparkSession, sf_dir: str) -> LoadHistory:
    load_rows_df = read_dataset(spark, sf_dir, "load_rows")
    return LoadHistory(read_dataset(spark, sf_dir, "job_runs"), load_rows_df)
