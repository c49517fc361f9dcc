"""Incremental load that resumes from a bookmark to ingest each upload exactly once."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import functions as F

from driftload.functions.dates import utc_literal
from driftload.operators.binding import BindingMode, read_rows
from driftload.plans.staging import stage_parsed
from driftload.sinks.table import PublishedTable
from driftload.sinks.warehouse import Warehouse
from driftload.sources.raw_files import RawFiles

UPLOADS_TABLE = "uploaded_rows"
BOOKMARK_TABLE = "uploaded_rows_bookmark"


@dataclass(frozen=True)
class IncrementalRun:
    table: PublishedTable
    run_no: int
    file_count: int
    record_count: int


def load_new_uploads(
    files: RawFiles,
    warehouse: Warehouse,
    binding: BindingMode = BindingMode.NAME,
    uploaded_before: datetime | None = None,
) -> IncrementalRun:
    """Append the uploads that have not been loaded yet, under the next run number.

    The bookmark tracks file IDs rather than a timestamp, so late-arriving uploads are not missed.
    It is updated only after the rows are published. A run that fails between the two writes is
    retried under the same run number and overwrites its own partition.
    """
    table = warehouse.table(UPLOADS_TABLE, partition_by="run_no")
    bookmark = warehouse.table(BOOKMARK_TABLE, partition_by=None)
    run_no = bookmark.notes().get("runs", 0) + 1
    if uploaded_before is not None:
        files = files.where(F.col("uploaded_at") < utc_literal(uploaded_before))
    if bookmark.exists():
        files = files.without(bookmark.read())
    new_files = files.settled()
    parsed_df = read_rows(new_files, warehouse.declared_schema(), binding, ["file_id"])
    staged = stage_parsed(parsed_df.select(F.lit(run_no).alias("run_no"), "*"), table)
    table.replace_partitions(staged, cleared=[run_no])
    bookmark_entries = bookmark.append(new_files.ids_only().manifest, {"runs": run_no})
    return IncrementalRun(table, run_no, bookmark_entries.row_count, staged.row_count)
