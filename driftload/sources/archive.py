"""The upload archive: every version of every raw file, stored as `feed_files` and `feed_lines`."""

from pyspark.sql import SparkSession

from driftload.control import in_covering_ranges
from driftload.filesystem import StoragePath
from driftload.sources.datasets import dataset_path, read_dataset, stream_dataset
from driftload.sources.raw_files import TableLineStore, RawFiles, UploadStream


def open_archived_lines(spark: SparkSession, folder: str) -> TableLineStore:
    """Open the Parquet line store. Each read lists the files again, so streams see new data."""
    return TableLineStore(
        lambda ids: read_dataset(spark, folder, "feed_lines").where(
            in_covering_ranges("file_id", ids)
        )
    )


def is_archive(spark: SparkSession, folder: str) -> bool:
    return StoragePath(spark, dataset_path(folder, "feed_files")).exists()


def open_archive(spark: SparkSession, folder: str) -> RawFiles:
    """Return the uploads from all buckets, including superseded versions."""
    manifest = read_dataset(spark, folder, "feed_files")
    return RawFiles(manifest, open_archived_lines(spark, folder), is_settled=True)


def stream_archive(spark: SparkSession, folder: str) -> UploadStream:
    """Stream archived uploads. An upload's lines must be archived before its manifest row."""
    line_store = open_archived_lines(spark, folder)
    uploads_df = stream_dataset(spark, folder, "feed_files")
    return UploadStream(uploads_df, lambda manifest, _: RawFiles(manifest, line_store))
