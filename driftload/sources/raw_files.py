"""Storage-agnostic access to a set of uploaded CSV files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.control import collect_ids, cache_small_table
from driftload.filesystem import StoragePath
from driftload.functions.aggregates import max_row_per_group
from driftload.functions.dates import parse_ver_date, to_ver_date
from driftload.functions.fields import is_record
from driftload.scratch import materialize

# Daily file names use the primary prefix, or the fallback prefix if there is no primary file.
PRIMARY_PREFIX = "sns_advertisement_"
FALLBACK_PREFIX = "_"
DAILY_KEY_PATTERN = rf"(?:{PRIMARY_PREFIX}|{FALLBACK_PREFIX})([0-9]{{8}})\.csv"


def get_daily_keys(day: date) -> list[str]:
    """Return the candidate object keys for a day's file, in priority order."""
    return [
        f"{prefix}{to_ver_date(day)}.csv"
        for prefix in (PRIMARY_PREFIX, FALLBACK_PREFIX)
    ]


class LineStore(Protocol):
    """Read access to file contents by sorted `file_ids`. Results may include other files too."""

    def lines(self, file_ids: list[int]) -> DataFrame:
        """Return `file_id`, `line_no` and `line_text` for every line after the header."""

    def records(self, file_ids: list[int]) -> DataFrame:
        """Return `file_id` and `line_text` for every non-blank data line."""

    def clustered(self) -> LineStore:
        """Return a store clustered by file, so each task gets lines from only a few files."""


@dataclass(frozen=True)
class TableLineStore:
    """A line store backed by a table. `read` returns the rows for the given file IDs."""

    read: Callable[[list[int]], DataFrame]

    def lines(self, file_ids: list[int]) -> DataFrame:
        return self.read(file_ids)

    def records(self, file_ids: list[int]) -> DataFrame:
        return self.read(file_ids).where(is_record(F.col("line_text"))).drop("line_no")

    def clustered(self) -> TableLineStore:
        """Rebalance by `file_id` to coalesce small files and split large ones across tasks."""
        return TableLineStore(
            lambda file_ids: self.read(file_ids).hint("rebalance", "file_id")
        )


@dataclass(frozen=True)
class RawFiles:
    """A manifest with one row per upload, and the store that holds the uploads' lines.

    The manifest has `file_id`, `bucket_name`, `object_key`, `uploaded_at` and `header_line`.
    Filters apply only to the manifest, and only the files remaining in it are read.
    `is_settled` means the manifest is cheap to re-read and Spark knows its size.
    `is_in_memory` means it is also held in memory and is therefore small enough to broadcast.
    """

    manifest: DataFrame
    store: LineStore
    is_settled: bool = False
    is_in_memory: bool = False

    def with_manifest(self, manifest: DataFrame) -> RawFiles:
        return RawFiles(manifest, self.store)

    def where(self, condition: Column) -> RawFiles:
        return replace(self, manifest=self.manifest.where(condition))

    def with_columns(self, **columns: Column) -> RawFiles:
        """Add manifest columns, which are computed once per file and joined to each line."""
        return replace(self, manifest=self.manifest.withColumns(columns))

    def ids_only(self) -> RawFiles:
        """Project the manifest to `file_id`, for reads that need no other manifest columns."""
        return replace(self, manifest=self.manifest.select("file_id"))

    def in_bucket(self, bucket_name: str) -> RawFiles:
        return self.where(F.col("bucket_name") == bucket_name)

    def among(self, other: RawFiles) -> RawFiles:
        """Keep only the files that are also in `other`."""
        return self.with_manifest(
            self.manifest.join(other.manifest, "file_id", "left_semi")
        )

    def without(self, excluded_df: DataFrame) -> RawFiles:
        """Exclude the files whose `file_id` appears in `excluded_df`."""
        return self.with_manifest(
            self.manifest.join(excluded_df, "file_id", "left_anti")
        )

    def current(self) -> RawFiles:
        """Return the latest upload for each bucket and object key."""
        group_cols = ["bucket_name", "object_key"]
        order_cols = ["uploaded_at", "file_id"]
        return self.with_manifest(
            max_row_per_group(self.manifest, group_cols, order_cols)
        )

    def named_for_a_day(self) -> RawFiles:
        """Keep uploads with a valid daily file name, adding `partition_date` and `is_primary`."""
        key = F.col("object_key")
        return self.with_columns(
            partition_date=parse_ver_date(
                F.regexp_extract(key, rf"\A{DAILY_KEY_PATTERN}\z", 1)
            ),
            is_primary=key.startswith(PRIMARY_PREFIX),
        ).where(F.col("partition_date").isNotNull())

    def daily(self) -> RawFiles:
        """Select the upload to load for each bucket and date.

        The primary file takes precedence over the fallback even if it is older or empty; the two
        are never combined. The selection is eager, so uploads arriving mid-job cannot change it.
        """
        group_cols = ["bucket_name", "partition_date"]
        order_cols = ["is_primary", "uploaded_at", "file_id"]
        daily_df = max_row_per_group(
            self.named_for_a_day().manifest, group_cols, order_cols
        )
        return RawFiles(
            cache_small_table(daily_df), self.store, is_settled=True, is_in_memory=True
        )

    def of_day(self, day: date) -> RawFiles:
        """Return each bucket's daily file for the given date."""
        return self.where(F.col("object_key").isin(get_daily_keys(day))).daily()

    def settled(self) -> RawFiles:
        """Materialize the manifest so that uploads arriving mid-job cannot change the selection."""
        if self.is_settled:
            return self
        return RawFiles(materialize(self.manifest), self.store, is_settled=True)

    def days(self) -> list[date]:
        """Return the distinct partition dates of the daily files in ascending order."""
        return sorted(
            {day for (day,) in self.manifest.select("partition_date").collect()}
        )

    def lines(self) -> DataFrame:
        """Return every line after the header, with `line_no` and its file's manifest columns."""
        return self._joined(self.store.lines)

    def records(self) -> DataFrame:
        """Return every non-blank line after the header, with its file's manifest columns."""
        return self._joined(self.store.records)

    def clustered(self) -> RawFiles:
        """Cluster records by file in preparation for a date-partitioned write."""
        return replace(self, store=self.store.clustered())

    def numbered_once(self) -> RawFiles:
        """Compute line numbers once so that multiple jobs can reuse them."""
        manifest, file_ids = self._selection
        lines_df = self.store.lines(file_ids)
        store = TableLineStore(lambda _: lines_df)
        return replace(self, manifest=manifest, store=store, is_settled=True)

    def _joined(self, read_lines: Callable[[list[int]], DataFrame]) -> DataFrame:
        """Join the lines to the manifest, broadcasting the manifest when it is safe to do so.

        A shuffle join would send all of a file's lines to a single task.
        """
        manifest, file_ids = self._selection
        lookup_df = F.broadcast(manifest) if self.is_in_memory else manifest
        return read_lines(file_ids).join(lookup_df, "file_id")

    @cached_property
    def _selection(self) -> tuple[DataFrame, list[int]]:
        manifest = self.settled().manifest
        return manifest, collect_ids(manifest, "file_id")


@dataclass(frozen=True)
class UploadStream:
    """A stream that signals new uploads, with a callback that opens each micro-batch's files.

    File contents never pass through the stream. Each micro-batch loads its files with a batch read,
    so every file is parsed with its own header. `open_batch` also receives the target table's
    directory, where the source can record which files it has assigned to each batch.
    """

    arrivals: DataFrame
    open_batch: Callable[[DataFrame, StoragePath], RawFiles]

    def narrowed(self, filter_files: Callable[[RawFiles], RawFiles]) -> UploadStream:
        """Return a stream that applies `filter_files` to each micro-batch."""
        return UploadStream(
            self.arrivals, lambda *args: filter_files(self.open_batch(*args))
        )
