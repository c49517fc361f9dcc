"""Data quality checks for the published listings."""

from pyspark.sql import DataFrame, SparkSession

from driftload.operators.monitoring import (
    profile_columns,
    reconcile_daily_totals,
    value_drift,
    volume_anomalies,
)
from driftload.operators.sketches import (
    estimate_column_quantiles,
    estimate_distinct_counts,
)
from driftload.plans.summaries import refresh_daily_sketches
from driftload.queries import sql_terms as sql
from driftload.queries.workspace import (
    read_listings,
    production_days,
    create_scratch_warehouse,
)


def raw_table_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile daily row counts and total views between the production files and the table."""
    return reconcile_daily_totals(
        production_days(spark, sf_dir), read_listings(spark, sf_dir)
    )


RAW_TABLE_RECONCILIATION_SQL = f"""
WITH {sql.RAW_CTES}, delivered AS (
    SELECT partition_date, count(line_no) AS file_rows,
        coalesce(sum({sql.parse_as(sql.field_by_name("views"), "BIGINT")}), 0)::BIGINT AS file_views
    FROM production_days LEFT JOIN split_lines USING (file_id) GROUP BY ALL
), published AS (
    SELECT partition_date, count(*) AS table_rows, coalesce(sum(views), 0)::BIGINT AS table_views
    FROM video_stats WHERE partition_date IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN file_rows IS NULL THEN 'no_file' WHEN table_rows IS NULL THEN 'not_loaded'
    WHEN file_rows = table_rows AND file_views = table_views THEN 'match' ELSE 'mismatch' END
    AS outcome
FROM delivered FULL JOIN published USING (partition_date)"""


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the null count, distinct count and range of each feed column per date."""
    return profile_columns(read_listings(spark, sf_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT partition_date, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
    min(extent)::DOUBLE AS min_value, max(extent)::DOUBLE AS max_value
FROM (SELECT *, {f"length({name})" if sql_type == "VARCHAR" else name} AS extent FROM video_stats)
GROUP BY partition_date""" for name, sql_type in sql.FEED_TYPES.items())


def load_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag dates whose row counts suggest a missing, partial or duplicate load."""
    return volume_anomalies(read_listings(spark, sf_dir))


LOAD_VOLUME_ANOMALIES_SQL = """
WITH counts AS (SELECT partition_date AS loaded, count(*) AS n FROM video_stats GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(loaded), max(loaded), INTERVAL 1 DAY))::DATE AS partition_date
    FROM counts
), days AS (
    SELECT partition_date, coalesce(n, 0) AS record_count, (
        SELECT median(n) FROM counts WHERE loaded BETWEEN partition_date - 7 AND partition_date - 1
    ) AS baseline
    FROM calendar LEFT JOIN counts ON loaded = partition_date
)
SELECT *, CASE WHEN record_count = 0 THEN 'missing' WHEN baseline IS NULL THEN 'unknown'
    WHEN record_count < 0.5 * baseline THEN 'low' WHEN record_count > 1.5 * baseline THEN 'high'
    ELSE 'ok' END AS verdict
FROM days"""


def value_drift_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each count column's distribution drift since the previous load."""
    return value_drift(read_listings(spark, sf_dir))


VALUE_DRIFT_BY_DATE_SQL = """
WITH cells AS (
    SELECT partition_date, unnest(['views', 'likes', 'channel_subscribers']) AS column_name,
        unnest([views, likes, channel_subscribers]) AS cell
    FROM video_stats WHERE partition_date IS NOT NULL
), shares AS (
    SELECT partition_date, column_name,
        CASE WHEN cell IS NULL THEN -1 WHEN cell < 0 THEN 0 ELSE length(cell::VARCHAR) END
            AS digits,
        count(*) / sum(count(*)) OVER (PARTITION BY partition_date, column_name) AS part
    FROM cells GROUP BY partition_date, column_name, digits
), days AS (
    SELECT *, lag(partition_date) OVER (PARTITION BY column_name ORDER BY partition_date)
        AS previous_date
    FROM (SELECT DISTINCT partition_date, column_name FROM shares)
), moves AS (
    SELECT d.*, digits, sum(if(s.partition_date = d.partition_date, part, -part)) AS moved
    FROM days d JOIN shares s ON s.column_name = d.column_name
        AND s.partition_date IN (d.partition_date, previous_date)
    GROUP BY ALL
)
SELECT partition_date, column_name, previous_date,
    sum(abs(moved)) FILTER (previous_date IS NOT NULL) / 2 AS distance
FROM moves GROUP BY ALL"""


def approx_distinct_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct videos and channels from the sketches alone."""
    table = create_scratch_warehouse(spark).table("daily_sketches", partition_by=None)
    refresh_daily_sketches(read_listings(spark, sf_dir), table)
    return estimate_distinct_counts(table.read())


def approx_column_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each count column per date."""
    return estimate_column_quantiles(read_listings(spark, sf_dir))
