"""Read a bucket of CSV files from a directory on any file system that Spark supports.

A directory with a `.csv` suffix is treated as a single upload whose part files share a header,
which is how Spark and most exporters write large files.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache
from hashlib import blake2b
from itertools import islice
from statistics import mode
from threading import Lock
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftload.catalog import quoted_name
from driftload.control import create_local_df
from driftload.filesystem import ListingEntry, VersionedDocument, StoragePath
from driftload.functions.aggregates import row_count
from driftload.functions.fields import is_record
from driftload.scratch import materialize
from driftload.session import session_settings
from driftload.sources.datasets import DATASET_COLUMNS
from driftload.sources.raw_files import RawFiles, UploadStream

# Matches paths that Spark will not treat as hidden, expand as a glob or report URL-encoded.
PLAIN_PATH_PATTERN = re.compile(
    r"[\w:/.@=-]*/[a-zA-Z0-9][\w.-]*\.(?:csv|txt)", re.ASCII
)
# The delimiter and quote character cannot occur in a line, so the CSV reader returns whole lines.
WHOLE_LINE_CSV_OPTIONS = {"header": True, "sep": "\r", "quote": "\n"}
# Read each file in its own task, without splitting it.
TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
# Streams share a session, so one must not revert these settings while another is planning a scan.
_planning_lock = Lock()


class PartFile(NamedTuple):
    """A part file of an upload, identified by the path Spark uses to read it."""

    path: str
    file_id: int
    part_no: int


@dataclass(frozen=True)
class Upload:
    """An object in the bucket. `parts` lists its non-empty files."""

    file_id: int
    object_key: str
    uploaded_at: datetime
    parts: list[StoragePath]
    header_line: str | None = None

    @property
    def header(self) -> str:
        return self.header_line or ""

    @property
    def has_blank_header(self) -> bool:
        return all(char <= " " for char in self.header)


@dataclass(frozen=True)
class FolderLineStore:
    """A line store that reads files in parallel, splitting large files across tasks."""

    spark: SparkSession
    uploads: dict[int, Upload]

    def records(self, file_ids: list[int]) -> DataFrame:
        """Read non-blank data lines in a single pass without a shuffle.

        The CSV reader would skip a blank header and drop the first record instead, so files with
        blank headers are read as plain text.
        """
        uploads = self._select(file_ids)
        records_df = self._scan_below_header(
            [u for u in uploads if not u.has_blank_header]
        )
        if blank_header_uploads := [
            u for u in uploads if u.has_blank_header and u.parts
        ]:
            lines_df = _add_part_columns(
                *_scan_as_text(self.spark, blank_header_uploads)
            )
            records_df = records_df.unionByName(
                lines_df.where(is_record(F.col("line_text")))
            )
        return records_df.select("file_id", "line_text")

    def lines(self, file_ids: list[int]) -> DataFrame:
        """Number the lines in each file block, offset by the line count of preceding blocks."""
        lines_df = materialize(
            _add_part_columns(*_scan_as_text(self.spark, self._select(file_ids)))
        )
        block_keys = ["file_id", "part_no", "block_start"]
        offset_window = (
            Window.partitionBy("file_id")
            .orderBy("part_no", "block_start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        header_count = (F.col("block_start") == 0).cast("int")
        block_offsets_df = (
            lines_df.groupBy(*block_keys)
            .agg(
                (F.min("serial") + header_count).alias("first"),
                (row_count() - header_count).alias("size"),
            )
            .withColumn(
                "lines_before", 1 + F.zeroifnull(F.sum("size").over(offset_window))
            )
        )
        line_no = F.col("lines_before") + F.col("serial") - F.col("first") + 1
        return (
            lines_df.join(block_offsets_df, block_keys)
            .where(F.col("serial") >= F.col("first"))
            .select("file_id", line_no.alias("line_no"), "line_text")
        )

    def clustered(self) -> Self:
        return self

    def _select(self, file_ids: list[int]) -> list[Upload]:
        return [self.uploads[file_id] for file_id in file_ids]

    def _scan_below_header(self, uploads: list[Upload]) -> DataFrame:
        """Use the CSV reader to skip headers and blank lines without splitting fields.

        The single column is named after the most common header, so Spark logs header mismatch
        warnings only for files that differ from it.
        """
        common_header = mode(
            [u.header for u in uploads if "," in u.header] or ["value"]
        )
        reader = self.spark.read.format("csv").schema(
            StructType().add(common_header, "string")
        )
        return _add_part_columns(
            *_scan_lines(reader.options(**WHOLE_LINE_CSV_OPTIONS), uploads)
        )


class BatchFileLog:
    """A write-ahead log of the files assigned to each micro-batch.

    Files are logged before they are read, so a batch replayed after a crash gets the same files.
    """

    def __init__(self, folder: StoragePath):
        self._saved = VersionedDocument(folder)
        entries = map(self._saved.read, range(1, self._saved.latest_number() + 1))
        self._batch_of = {
            path: entry["batch"] for entry in entries for path in entry["paths"]
        }

    def hand_out(self, batch_id: int, paths: Collection[str]) -> list[str]:
        if batch_id not in self._batch_of.values():
            if new_paths := [path for path in paths if path not in self._batch_of]:
                self._saved.save({"batch": batch_id, "paths": new_paths})
                self._batch_of |= dict.fromkeys(new_paths, batch_id)
        return [path for path in paths if self._batch_of.get(path) == batch_id]


def open_csv_folder(
    spark: SparkSession, location: str, keys: Collection[str] | None = None
) -> RawFiles:
    """Open the files under a directory as uploads, using the directory name as the bucket name.

    If `keys` is given, look up only those objects instead of listing the bucket.
    """
    folder = StoragePath(spark, location)
    return _open_objects(
        spark, folder.name, _find_objects(folder, folder.listing(keys))
    )


def stream_csv_folder(spark: SparkSession, location: str) -> UploadStream:
    """Stream new files in a directory. Each part file is a separate upload under its object's key.

    Spark's file source ignores names that start with an underscore, including the fallback file
    name, so a rate source is used to poll the directory instead. Each path is ingested only once:
    if files are corrected in place, archive the bucket and stream the archive.
    """
    folder = StoragePath(spark, location)
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    get_file_log = cache(lambda table_folder: BatchFileLog(table_folder / "_bookmark"))

    def open_batch(trigger_df: DataFrame, table_folder: StoragePath) -> RawFiles:
        objects_by_path = {
            folder.relative(str(file.path)): (key, [file])
            for key, files in _find_objects(folder, folder.listing())
            for file in files
        }
        batch_paths = get_file_log(table_folder).hand_out(
            trigger_df.first().value, objects_by_path
        )
        return _open_objects(
            spark, folder.name, (objects_by_path[path] for path in batch_paths)
        )

    return UploadStream(reader.load(), open_batch)


def _open_objects(
    spark: SparkSession,
    bucket_name: str,
    objects: Iterable[tuple[str, list[ListingEntry]]],
) -> RawFiles:
    uploads = _read_headers(
        spark, [_build_upload(bucket_name, *obj) for obj in objects]
    )
    manifest = create_local_df(
        spark,
        [
            (u.file_id, bucket_name, u.object_key, u.uploaded_at, u.header_line)
            for u in uploads
        ],
        DATASET_COLUMNS["feed_files"],
    )
    line_store = FolderLineStore(spark, {upload.file_id: upload for upload in uploads})
    return RawFiles(manifest, line_store, is_settled=True, is_in_memory=True)


def _read_headers(spark: SparkSession, uploads: list[Upload]) -> list[Upload]:
    """Read the header line of each upload, using one task per upload.

    Uses the RDD API because a DataFrame cannot stop a task after one row and would scan every
    file in full.
    """
    lines_df, parts = _scan_as_text(
        spark, [replace(u, parts=u.parts[:1]) for u in uploads]
    )
    with _planning_lock, session_settings(spark, TASK_PER_FILE_SETTINGS):
        lines_rdd = lines_df.rdd
    first_rows = lines_rdd.mapPartitions(lambda rows: islice(rows, 1)).collect()
    headers_by_path = {
        row.path: row.line_text for row in first_rows if row.block_start == 0
    }
    headers_by_file_id = {
        part.file_id: headers_by_path.get(part.path) for part in parts
    }
    return [replace(u, header_line=headers_by_file_id.get(u.file_id)) for u in uploads]


def _scan_as_text(
    spark: SparkSession, uploads: list[Upload]
) -> tuple[DataFrame, list[PartFile]]:
    return _scan_lines(spark.read.format("text").schema("value string"), uploads)


def _scan_lines(
    reader: DataFrameReader, uploads: list[Upload]
) -> tuple[DataFrame, list[PartFile]]:
    """Return the uploads' lines with their path and block offset, plus the part file for each path.

    Spark silently skips files whose names start with an underscore, including the fallback file
    name. These are read through a Hadoop ViewFs link, which gives them a safe name without copying.
    """
    mount_table = f"raw{uuid4().hex}"
    parts = []
    for upload in uploads:
        for part_no, part in enumerate(upload.parts):
            path = str(part)
            if not PLAIN_PATH_PATTERN.fullmatch(path):
                link = f"/{len(parts)}.csv"
                reader = reader.option(
                    f"fs.viewfs.mounttable.{mount_table}.link.{link}", part.uri
                )
                path = f"viewfs://{mount_table}{link}"
            parts.append(PartFile(path, upload.file_id, part_no))
    raw_df = reader.load([part.path for part in parts])
    lines_df = raw_df.select(
        F.col(quoted_name(*raw_df.columns)).alias("line_text"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return lines_df, parts


def _add_part_columns(lines_df: DataFrame, parts: list[PartFile]) -> DataFrame:
    """Replace `path` with `file_id` and `part_no`, using a broadcast join to avoid a shuffle."""
    parts_df = create_local_df(
        lines_df.sparkSession, parts, "path string, file_id bigint, part_no int"
    )
    return lines_df.join(F.broadcast(parts_df), "path").drop("path")


def _find_objects(
    bucket: StoragePath, entries: list[ListingEntry]
) -> Iterator[tuple[str, list[ListingEntry]]]:
    """Recursively yield each object key with its single file or its ordered part files."""
    for entry in filter(_is_data_file, entries):
        key = bucket.relative(str(entry.path))
        if not entry.is_folder:
            yield key, [entry]
        elif not key.endswith(".csv"):
            yield from _find_objects(bucket, entry.path.listing())
        elif parts := [
            child
            for child in filter(_is_data_file, entry.path.listing())
            if not child.is_folder
        ]:
            yield key, parts


def _is_data_file(entry: ListingEntry) -> bool:
    """Return False for checksum files, in-progress writes and Spark's marker files."""
    return not entry.path.name.startswith((".", "_SUCCESS", "_temporary"))


def _build_upload(bucket_name: str, key: str, files: list[ListingEntry]) -> Upload:
    """Build an upload with a `file_id` that is stable across listings but changes on re-upload."""
    uploaded_at = max(file.modified_at for file in files)
    sizes = {file.path.name: file.size for file in files}
    fingerprint = f"{bucket_name}/{key} {uploaded_at} {sizes}"
    file_id = int.from_bytes(blake2b(fingerprint.encode(), digest_size=8).digest()) >> 1
    return Upload(file_id, key, uploaded_at, [file.path for file in files if file.size])
