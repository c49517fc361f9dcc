"""Audits of the raw buckets: upload inventory, schema drift and potential data loss on load."""

from pyspark.sql import DataFrame, SparkSession

from driftload.operators.duplicate_files import find_duplicate_files
from driftload.operators.manifests import (
    daily_file_calendar,
    header_drift,
    build_upload_manifest,
)
from driftload.operators.raw_audits import (
    binding_mismatches,
    infer_new_column_types,
    null_causes,
)
from driftload.plans.quarantine import quarantine_malformed, rescue_unknown_columns
from driftload.plans.sampling import sample_into_bucket
from driftload.queries import sql_terms as sql
from driftload.queries.workspace import (
    TEST_BUCKET,
    production_days,
    create_scratch_warehouse,
)
from driftload.schema import FEED_SCHEMA
from driftload.scratch import create_scratch_folder
from driftload.sources.archive import open_archive


def record_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a manifest of all uploads with their record and blank line counts."""
    return build_upload_manifest(open_archive(spark, sf_dir))


RECORD_COUNT_SQL = f"""
WITH {sql.RAW_CTES}
SELECT file_id, bucket_name, object_key, is_current,
    (SELECT count(*) FROM split_lines l WHERE l.file_id = f.file_id) AS record_count,
    (SELECT count(*) FROM feed_lines l ANTI JOIN split_lines USING (file_id, line_no)
        WHERE l.file_id = f.file_id) AS blank_count
FROM files f"""


def dated_file_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the file a load would read per bucket and date, including dates with no file."""
    return daily_file_calendar(open_archive(spark, sf_dir))


DATED_FILE_SCAN_SQL = f"""
WITH {sql.RAW_CTES}, calendar AS (
    SELECT bucket_name,
        unnest(generate_series(min(partition_date), max(partition_date), INTERVAL 1 DAY))::DATE
            AS partition_date
    FROM daily GROUP BY bucket_name
), counted AS (
    SELECT bucket_name, partition_date, file_id, object_key, count(line_no) AS record_count
    FROM daily LEFT JOIN split_lines USING (file_id) GROUP BY ALL
)
SELECT bucket_name, partition_date,
    CASE object_key[1] WHEN 's' THEN 'primary' WHEN '_' THEN 'fallback' ELSE 'missing' END
        AS outcome,
    file_id, record_count
FROM calendar LEFT JOIN counted USING (bucket_name, partition_date)"""


def header_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how each upload's header differs from the declared schema."""
    return header_drift(open_archive(spark, sf_dir), FEED_SCHEMA)


HEADER_DRIFT_REPORT_SQL = f"""
WITH {sql.RAW_CTES}, headers AS (
    SELECT file_id, names, {sql.FEED_COLUMNS_ARRAY} AS feed,
        [n FOR n, i IN names IF n IS NOT NULL AND list_position(names, n) = i] AS firsts
    FROM files
)
SELECT file_id,
    coalesce(array_to_string([c FOR c IN feed IF c NOT IN firsts], ','), '') AS missing_columns,
    coalesce(array_to_string([n FOR n IN firsts IF n NOT IN feed], ','), '') AS extra_columns,
    [n FOR n IN firsts IF n IN feed] <> [c FOR c IN feed IF c IN firsts] AS reordered,
    len(names) > 0 AND len([i FOR n, i IN names[1:7] IF n IS DISTINCT FROM feed[i]]) = 0
        AS safe_by_position,
    (SELECT count(*) FROM split_lines l WHERE l.file_id = h.file_id) AS record_count
FROM headers h"""


def malformed_record_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split all records into clean and quarantine tables, and return the quarantined records."""
    tables = quarantine_malformed(
        open_archive(spark, sf_dir), create_scratch_warehouse(spark)
    )
    return tables.quarantine.read()


MALFORMED_RECORD_QUARANTINE_SQL = f"""
WITH {sql.RAW_CTES}, judged AS (
    SELECT *, len(fields) - len(names) AS surplus, {sql.FIRST_UNPARSABLE_COLUMN} AS bad_column FROM records
)
SELECT file_id, line_no, line_text,
    CASE sign(surplus) WHEN -1 THEN 'too_few_fields' WHEN 1 THEN 'too_many_fields'
        ELSE 'bad_number' END AS reason,
    if(surplus = 0, bad_column, NULL) AS column_name
FROM judged WHERE surplus <> 0 OR bad_column IS NOT NULL"""


def unknown_column_rescue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write values the declared schema would drop to a rescued data table, and return it."""
    return rescue_unknown_columns(
        open_archive(spark, sf_dir), create_scratch_warehouse(spark)
    ).read()


UNKNOWN_COLUMN_RESCUE_SQL = f"""
WITH {sql.RAW_CTES}, cells AS (
    SELECT file_id, line_no, names, generate_subscripts(fields, 1)::INT AS field_no,
        unnest(fields) AS field_text
    FROM records
)
SELECT file_id, line_no, field_no, names[field_no] AS column_name, field_text FROM cells
WHERE field_text IS NOT NULL AND (
    column_name IN {sql.FEED_COLUMNS_ARRAY} AND list_position(names, column_name) = field_no
) IS NOT TRUE"""


def new_column_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer a type for each undeclared column from all of its values."""
    return infer_new_column_types(open_archive(spark, sf_dir), FEED_SCHEMA)


NEW_COLUMN_TYPE_INFERENCE_SQL = f"""
WITH {sql.RAW_CTES}, carried AS (
    SELECT DISTINCT file_id, names, unnest(names) AS column_name FROM files
    WHERE list_has_any(names, {sql.FEED_COLUMNS_ARRAY})
), cells AS (
    SELECT file_id, column_name, fields[list_position(names, column_name)] AS cell
    FROM carried LEFT JOIN split_lines USING (file_id) WHERE column_name NOT IN {sql.FEED_COLUMNS_ARRAY}
)
SELECT column_name, count(DISTINCT file_id) AS file_count, count(cell) AS value_count,
    count({sql.parse_as("cell", "BIGINT")}) AS long_count,
    count({sql.parse_as("cell", "DOUBLE")}) AS double_count,
    count({sql.parse_as("cell", "DATE")}) AS date_count,
    CASE value_count WHEN 0 THEN 'StringType' WHEN long_count THEN 'LongType'
        WHEN double_count THEN 'DoubleType' WHEN date_count THEN 'DateType'
        ELSE 'StringType' END AS type_name
FROM cells GROUP BY column_name"""


def binding_mismatch_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values that binding by position would lose or misplace, per upload and column."""
    return binding_mismatches(open_archive(spark, sf_dir), FEED_SCHEMA)


BINDING_MISMATCH_AUDIT_SQL = f"WITH {sql.RAW_CTES}" + " UNION ALL ".join(
    f"""
SELECT file_id, '{name}' AS column_name,
    count(line_no) FILTER (placed IS NOT DISTINCT FROM named) AS same_count,
    count(named) FILTER (placed IS NULL) AS lost_count,
    count(placed) FILTER (placed IS DISTINCT FROM named) AS wrong_count
FROM (
    SELECT file_id, line_no, {sql.parse_as(f"fields[{position}]", sql_type)} AS placed,
        {sql.parse_as(sql.field_by_name(name), sql_type)} AS named
    FROM files LEFT JOIN split_lines USING (file_id)
) GROUP BY file_id"""
    for position, (name, sql_type) in enumerate(sql.FEED_TYPES.items(), start=1)
)


def parse_failure_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null values by cause for each daily file and column."""
    return null_causes(open_archive(spark, sf_dir).daily(), FEED_SCHEMA)


PARSE_FAILURE_PROFILE_SQL = f"WITH {sql.RAW_CTES}" + " UNION ALL ".join(
    f"""
SELECT bucket_name, partition_date, '{name}' AS column_name,
    count(line_no) FILTER (place IS NULL) AS absent_count,
    count(line_no) FILTER (place > len(fields)) AS short_count,
    count(line_no) FILTER (place <= len(fields) AND fields[place] IS NULL) AS empty_count,
    count(line_no) FILTER {sql.is_unparsable("fields[place]", sql_type)} AS unparsable_count,
    count({sql.parse_as("fields[place]", sql_type)}) AS value_count
FROM (SELECT *, list_position(names, '{name}') AS place FROM daily)
LEFT JOIN split_lines USING (file_id) GROUP BY bucket_name, partition_date"""
    for name, sql_type in sql.FEED_TYPES.items()
)


def duplicate_file_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each upload to the earliest upload with the same records."""
    return find_duplicate_files(open_archive(spark, sf_dir))


DUPLICATE_FILE_DETECTION_SQL = f"""
WITH {sql.RAW_CTES}, contents AS (
    SELECT file_id, uploaded_at, list(line_text ORDER BY line_text) AS content
    FROM records GROUP BY ALL
)
SELECT file_id, len(content) AS record_count,
    first(file_id) OVER (PARTITION BY content ORDER BY uploaded_at, file_id) AS original_file_id,
    count(*) OVER (PARTITION BY content) AS copies
FROM contents"""


def sample_feed_for_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a deterministic 5% sample of each production file to a test bucket, and return it."""
    location = create_scratch_folder(spark, "buckets") / TEST_BUCKET
    return sample_into_bucket(
        production_days(spark, sf_dir), str(location), fraction=0.05, seed=42
    )
