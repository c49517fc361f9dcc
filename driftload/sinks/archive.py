"""Append uploads to the archive, which retains file versions that are no longer in the bucket."""

from pyspark.sql import DataFrame

from driftload.filesystem import StoragePath
from driftload.sources.archive import open_archived_lines, is_archive, open_archive
from driftload.sources.datasets import dataset_path
from driftload.sources.raw_files import RawFiles


def archive_uploads(files: RawFiles, folder: str) -> int:
    """Append uploads missing from the archive in `folder` and return how many were added.

    Lines are written before the manifest, so a stream never sees an upload without its lines. If a
    run fails between the two writes, the next run completes it without duplicating lines.
    """
    spark = files.manifest.sparkSession
    if is_archive(spark, folder):
        files = files.without(open_archive(spark, folder).manifest)
    new_files = files.settled()
    upload_count = new_files.manifest.count()
    if upload_count:
        lines_df = _exclude_archived_lines(new_files, folder).lines()
        _append(
            lines_df.select("file_id", "line_no", "line_text"), folder, "feed_lines"
        )
        _append(new_files.manifest.hint("rebalance"), folder, "feed_files")
    return upload_count


def _exclude_archived_lines(new_files: RawFiles, folder: str) -> RawFiles:
    """Exclude uploads whose lines are already archived, pruning the scan to the new file IDs."""
    spark = new_files.manifest.sparkSession
    if not StoragePath(spark, dataset_path(folder, "feed_lines")).exists():
        return new_files
    archived_df = RawFiles(
        new_files.manifest, open_archived_lines(spark, folder), is_settled=True
    ).lines()
    return new_files.without(archived_df.select("file_id").distinct())


def _append(rows: DataFrame, folder: str, name: str) -> None:
    rows.write.mode("append").parquet(dataset_path(folder, name))
