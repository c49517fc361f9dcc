"""Per-upload and per-day reports on the contents of the raw buckets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftload.functions.aggregates import row_count
from driftload.functions.dates import explode_date_range
from driftload.functions.fields import is_record
from driftload.operators.binding import with_header_positions
from driftload.sources.raw_files import RawFiles


def with_record_counts(files: RawFiles) -> DataFrame:
    """Add each file's `record_count` to the manifest, including malformed and duplicate records."""
    counts = (
        files.ids_only()
        .records()
        .groupBy("file_id")
        .agg(row_count().alias("record_count"))
    )
    return files.manifest.join(counts, "file_id", "left").fillna(0, "record_count")


def build_upload_manifest(files: RawFiles) -> DataFrame:
    """List every upload with its record and blank line counts, flagging each key's current one."""
    lines = (
        files.ids_only().lines().withColumn("is_record", is_record(F.col("line_text")))
    )
    counts = lines.groupBy("file_id").agg(
        F.count_if("is_record").alias("record_count"),
        F.count_if(~F.col("is_record")).alias("blank_count"),
    )
    current_uploads = files.current().manifest.select(
        "file_id", F.lit(True).alias("is_current")
    )
    return (
        files.manifest.select("file_id", "bucket_name", "object_key")
        .join(current_uploads, "file_id", "left")
        .join(counts, "file_id", "left")
        .fillna({"is_current": False, "record_count": 0, "blank_count": 0})
    )


def daily_file_calendar(files: RawFiles) -> DataFrame:
    """Return the file a load would read, if any, for each bucket and each day in its date range."""
    daily_files = files.daily()
    calendar = (
        daily_files.manifest.groupBy("bucket_name")
        .agg(
            F.min("partition_date").alias("first"),
            F.max("partition_date").alias("last"),
        )
        .select(
            "bucket_name",
            explode_date_range(F.col("first"), F.col("last")).alias("partition_date"),
        )
    )
    outcome = (
        F.when(F.col("file_id").isNull(), "missing")
        .when(F.col("is_primary"), "primary")
        .otherwise("fallback")
    )
    joined_df = calendar.join(
        with_record_counts(daily_files), ["bucket_name", "partition_date"], "left"
    )
    return joined_df.select(
        "bucket_name",
        "partition_date",
        outcome.alias("outcome"),
        "file_id",
        "record_count",
    )


def header_drift(files: RawFiles, schema: StructType) -> DataFrame:
    """Compare each header with the declared schema and report whether a positional load is safe.

    A positional load is safe if the header's leading columns match the schema: missing or extra
    trailing columns do not shift any positions.
    """
    declared_names = F.array(*map(F.lit, schema.names))
    header_names = F.col("header_names")
    positions = F.col("slots")
    matched_positions = F.array_remove(positions, 0)
    prefix_matches = F.slice(header_names, 1, len(schema)) == F.slice(
        declared_names, 1, F.size(header_names)
    )
    return with_record_counts(with_header_positions(files, schema)).select(
        "file_id",
        F.array_join(F.array_except(declared_names, header_names), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.array_except(header_names, declared_names), ",").alias(
            "extra_columns"
        ),
        (matched_positions != F.sort_array(matched_positions)).alias("reordered"),
        ((F.size(header_names) > 0) & prefix_matches).alias("safe_by_position"),
        "record_count",
    )
