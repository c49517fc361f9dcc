"""Reports on trigger events."""

from pyspark.sql import DataFrame, SparkSession

from driftload.operators.events import (
    resolve_object_dates,
    dispatch_events,
    find_late_arrivals,
    find_missed_triggers,
)
from driftload.queries import sql_terms as sql
from driftload.sources.datasets import read_dataset


def trigger_dispatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the load date, environment and buckets for each event, or an error status."""
    return dispatch_events(read_dataset(spark, sf_dir, "trigger_events"))


TRIGGER_DISPATCH_SQL = f"""
WITH {sql.EVENT_CTES}
SELECT event_id, if(environment IS NULL, 500, 200) AS status_code, environment, ver_date,
    input_bucket, output_bucket
FROM parsed_events LEFT JOIN requests USING (event_id) LEFT JOIN (
    VALUES ('test', 'ads-test-raw', 'ads-test-processed'),
        ('production', 'ads-raw', 'ads-processed')
) buckets(environment, input_bucket, output_bucket) USING (environment)"""


def date_from_filename(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each object's date from its file name, falling back to the event date."""
    return resolve_object_dates(read_dataset(spark, sf_dir, "trigger_events"))


DATE_FROM_FILENAME_SQL = f"""
WITH {sql.EVENT_CTES}
SELECT event_id, record_no, string_split(object_key, '/')[-1] AS file_name,
    coalesce(digits, today) AS ver_date, if(digits IS NULL, 'today', 'name') AS dated_by,
    {sql.parse_date("ver_date")} AS partition_date
FROM notices"""


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count objects that arrived too late for the 06:00 run, per bucket and business date."""
    return find_late_arrivals(read_dataset(spark, sf_dir, "trigger_events"))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {sql.EVENT_CTES}, objects AS (
    SELECT bucket_name, object_key, {sql.parse_date("digits")} AS partition_date,
        min(sent_at) AS arrival, count(DISTINCT event_id) AS announcements
    FROM notices GROUP BY ALL
)
SELECT bucket_name, partition_date, count(*) AS object_count,
    count(*) FILTER (arrival > partition_date + INTERVAL 6 HOUR) AS late_count,
    count(*) FILTER (announcements > 1) AS resent_count,
    min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM objects WHERE partition_date IS NOT NULL GROUP BY ALL"""


def missed_trigger_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dates left missing or stale because the trigger reads only an event's first record."""
    return find_missed_triggers(read_dataset(spark, sf_dir, "trigger_events"))


MISSED_TRIGGER_REPORT_SQL = f"""
WITH {sql.EVENT_CTES}, ignored AS (
    SELECT if(bucket_name ILIKE '%test%', 'test', 'production') AS environment,
        coalesce(digits, today) AS ver_date, max(sent_at) AS last_announced_at
    FROM notices WHERE record_no > 1 GROUP BY ALL
), started AS (
    SELECT environment, ver_date, max(sent_at) AS last_requested_at
    FROM requests JOIN parsed_events USING (event_id) GROUP BY ALL
)
FROM ignored LEFT JOIN started USING (environment, ver_date)
WHERE last_requested_at IS NULL OR last_requested_at < last_announced_at"""
