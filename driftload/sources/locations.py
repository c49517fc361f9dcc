"""Open a job's input location, which may be a CSV directory or an archived bucket."""

import re
from collections.abc import Collection

from pyspark.sql import SparkSession

from driftload.errors import DriftloadError
from driftload.filesystem import StoragePath
from driftload.sources.archive import is_archive, open_archive, stream_archive
from driftload.sources.csv_folder import open_csv_folder, stream_csv_folder
from driftload.sources.raw_files import DAILY_KEY_PATTERN, RawFiles, UploadStream


def open_bucket(
    spark: SparkSession, location: str, keys: Collection[str] | None = None
) -> RawFiles:
    """Open a bucket's uploads from a CSV directory or from `<archive folder>/<bucket name>`.

    Pass the required object keys as `keys` to avoid listing a CSV directory.
    """
    if StoragePath(spark, location).exists():
        return open_csv_folder(spark, location, keys)
    archive_path, bucket_name = _resolve_archived_bucket(spark, location)
    return open_archive(spark, archive_path).in_bucket(bucket_name)


def open_daily_files(spark: SparkSession, location: str) -> RawFiles:
    """Open a bucket's daily files without opening any other files in the directory."""
    keys = [
        name
        for name in StoragePath(spark, location).names()
        if re.fullmatch(DAILY_KEY_PATTERN, name)
    ]
    return open_bucket(spark, location, keys).daily()


def stream_bucket(spark: SparkSession, location: str) -> UploadStream:
    """Stream a bucket's uploads as they arrive. `location` is resolved as in `open_bucket`."""
    if StoragePath(spark, location).exists():
        return stream_csv_folder(spark, location)
    archive_path, bucket_name = _resolve_archived_bucket(spark, location)
    return stream_archive(spark, archive_path).narrowed(
        lambda files: files.in_bucket(bucket_name)
    )


def _resolve_archived_bucket(spark: SparkSession, location: str) -> tuple[str, str]:
    archive_path, _, bucket_name = location.rstrip("/").rpartition("/")
    if not archive_path or not is_archive(spark, archive_path):
        raise DriftloadError(
            f"{location} is neither a folder nor a bucket of an upload archive"
        )
    return archive_path, bucket_name
