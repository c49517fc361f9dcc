"""Schemas and readers for the feed's datasets, each stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftload.schema import FEED_SCHEMA

_FEED_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in FEED_SCHEMA
)
_FEED_STRING_DDL = ", ".join(f"{field.name} string" for field in FEED_SCHEMA)

# Explicit schemas avoid a schema inference job on every read and are required for streaming.
DATASET_COLUMNS = {
    # One row per upload to a raw bucket, and one row per line after each upload's header.
    "feed_files": (
        "file_id bigint, bucket_name string, object_key string, uploaded_at timestamp_ntz,"
        " header_line string"
    ),
    "feed_lines": "file_id bigint, line_no bigint, line_text string",
    # Storage and schedule events received by the trigger.
    "trigger_events": "event_id bigint, sent_at timestamp_ntz, payload string",
    # Published video listings and the legacy table that preceded them.
    "video_stats": f"{_FEED_DDL}, partition_date date, processed_at string",
    "legacy_videos": (
        "video_title string, views bigint, channel_name string, channel_subscribers bigint,"
        " likes bigint, video_duration_minutes bigint, video_category string,"
        " processed_at string, job_run_id string, ver_date string"
    ),
    # The load job's run history and the rows written by each run.
    "job_runs": (
        "run_id bigint, ver_date string, run_at timestamp_ntz, run_state string,"
        " source_columns array<string>"
    ),
    "load_rows": f"run_id bigint, {_FEED_DDL}",
    # One row per step of each requested schema changeset.
    "schema_changes": (
        "changeset_id bigint, step_no bigint, change_kind string, column_name string,"
        " type_name string, after_column string"
    ),
    # Manually maintained expected output for the test load.
    "check_rows": f"{_FEED_STRING_DDL}, partition_date string, processed_at string",
}

MAX_BYTES_PER_BATCH = 64 * 1024**3


def dataset_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def dataset_schema(name: str) -> StructType:
    return StructType.fromDDL(DATASET_COLUMNS[name])


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(DATASET_COLUMNS[name]).parquet(dataset_path(folder, name))


def stream_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset as a file stream."""
    reader = spark.readStream.schema(DATASET_COLUMNS[name])
    reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(dataset_path(folder, f"{{{name}}}"))
