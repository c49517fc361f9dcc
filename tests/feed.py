"""Builders for small test feeds. All titles, channels, buckets and events are synthetic."""

import json
from collections import Counter
from dataclasses import dataclass, field
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftload.control import create_local_df
from driftload.schema import FEED_COLUMNS
from driftload.sources.datasets import DATASET_COLUMNS, dataset_path

HEADER = ",".join(FEED_COLUMNS)
NOW = datetime(2024, 2, 1, 6)
NOW_TEXT = "2024-02-01T06:00:00.000000"


def jan(day):
    return date(2024, 1, day)


def key(day):
    """Return the primary object key for the given day of January 2024."""
    return f"sns_advertisement_202401{day:02d}.csv"


def line(title, views=10, channel="c"):
    """Return a valid CSV record matching `HEADER`."""
    return f"{title},{views},{channel},100,1,2.5,Music"


class Listing(NamedTuple):
    """A row of the published table."""

    title: str | None = "a"
    views: int | None = 10
    channel: str | None = "c"
    subscribers: int | None = 100
    likes: int | None = 1
    minutes: float | None = 2.5
    category: str | None = "Music"
    day: date | None = jan(1)
    processed_at: str = "2024-01-10T06:00:00"


@dataclass
class Upload:
    key: str
    lines: list[str] = field(default_factory=list)
    header: str | None = HEADER
    bucket: str = "ads-raw"
    uploaded_at: datetime = datetime(2024, 1, 20)


def storage_event(*objects):
    """Build an S3 event notification payload for the given (bucket, key) pairs."""
    records = [
        {"s3": {"bucket": {"name": name}, "object": {"key": key}}}
        for name, key in objects
    ]
    return json.dumps({"Records": records})


def make_dataset(spark, name, rows):
    return create_local_df(spark, rows, DATASET_COLUMNS[name])


def make_listings(spark, *rows):
    return make_dataset(spark, "video_stats", rows)


def append_to_dataset(data_dir, name, rows):
    """Append rows to a dataset as a new Parquet file, creating the dataset if needed."""
    schema = to_arrow_schema(StructType.fromDDL(DATASET_COLUMNS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    dataset_dir = Path(dataset_path(str(data_dir), name))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), dataset_dir / ".draft")
    (dataset_dir / ".draft").rename(dataset_dir / f"{uuid4().hex}.parquet")


def append_uploads(archive_dir, uploads, first_id=1):
    """Append uploads to the archive in `archive_dir`, assigning sequential file IDs."""
    files = []
    lines = []
    for file_id, upload in enumerate(uploads, start=first_id):
        files.append(
            (file_id, upload.bucket, upload.key, upload.uploaded_at, upload.header)
        )
        lines += [
            (file_id, line_no, text)
            for line_no, text in enumerate(upload.lines, start=2)
        ]
    append_to_dataset(archive_dir, "feed_lines", lines)
    append_to_dataset(archive_dir, "feed_files", files)


def write_csv(path, *lines, header=HEADER):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in (header, *lines)), encoding="utf-8")


def collect_multiset(df, *columns):
    """Collect rows into a multiset of scalars if one column is given, or of tuples otherwise."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def values(df, *columns):
    """Return the elements of `collect_multiset` as a list, sorted ascending with nulls first."""

    def nulls_first_key(row):
        return [
            (value is not None, value)
            for value in (row if isinstance(row, tuple) else [row])
        ]

    return sorted(collect_multiset(df, *columns).elements(), key=nulls_first_key)


def list_data_files(table, partition_date=None):
    """Return the paths of the active data files of a published table or one of its partitions."""
    df = table.read_with_files()
    return set(
        collect_multiset(
            df.where(df.partition_date == partition_date) if partition_date else df,
            "_metadata.file_path",
        )
    )


def read_upload_text(upload_dir):
    """Read the text of a daily upload that was written as a single part file."""
    (part_file,) = upload_dir.glob("part-*")
    return part_file.read_text()


def count_lines_by_task(bucket_dir):
    """Count the non-header lines each task wrote, keyed by the task number in part file names."""
    line_counts = Counter()
    for part_file in bucket_dir.glob("*/part-*"):
        line_counts[int(part_file.name.split("-")[1])] += (
            len(part_file.read_text().splitlines()) - 1
        )
    return line_counts
