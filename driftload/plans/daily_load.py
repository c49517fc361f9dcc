"""Load one day's CSV file, overwriting either the published table or that day's partition."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from driftload.errors import (
    SYSTEM_FAILURES,
    DailyFileNotFoundError,
    EmptyLoadError,
    SchemaMismatchError,
)
from driftload.functions.dates import parse_batch_date, utc
from driftload.operators.binding import BindingMode, read_rows
from driftload.operators.conform import (
    stamp_partition_date,
    stamp_processed_at,
    stamp_run_lineage,
)
from driftload.plans.evolution import sync_table_schema
from driftload.plans.history import record_load
from driftload.plans.staging import stage_parsed
from driftload.schema import add_metadata_columns, drop_lineage_columns
from driftload.sinks.table import PublishedTable
from driftload.sinks.warehouse import DATABASE, Warehouse
from driftload.sources.locations import open_bucket
from driftload.sources.raw_files import RawFiles, get_daily_keys

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how a load reads and publishes data.

    `accumulate` overwrites only the day's partition instead of the whole table and its schema.
    `allow_empty` accepts a file with no records, otherwise rejected as it would erase existing data.
    `keep_history` stores a snapshot of the rows to support point-in-time reads.
    `lineage` adds the run ID and the batch date, as a string, to every row.
    """

    binding: BindingMode = BindingMode.NAME
    accumulate: bool = False
    allow_empty: bool = False
    keep_history: bool = False
    lineage: bool = False


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadReport:
    table: PublishedTable
    day: date
    object_key: str
    record_count: int
    run_id: str


def run_daily_load(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    ver_date: str | None,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    now: datetime | None = None,
    database: str = DATABASE,
    environment: str | None = None,
) -> LoadReport:
    """Load the file for `ver_date` (yyyymmdd) from a raw bucket into the warehouse.

    Retries once on a Spark or storage failure.
    """
    day = parse_batch_date(ver_date)
    bucket = open_bucket(spark, input_location, get_daily_keys(day))
    warehouse = Warehouse.at(spark, output_location, database, environment)
    return load_day_with_retry(bucket, warehouse, day, options, clock=lambda: utc(now))


def load_day(
    bucket: RawFiles,
    warehouse: Warehouse,
    day: date,
    options: LoadOptions = DEFAULT_OPTIONS,
    now: datetime | None = None,
) -> LoadReport:
    """Read, conform, add metadata to, count and write a day's file in one pass without a shuffle.

    Readers see the previous version of the table until the write completes.
    """
    now, run_id = utc(now), f"run-{uuid4().hex}"
    daily_files = bucket.of_day(day)
    file = daily_files.manifest.first()
    if file is None:
        raise DailyFileNotFoundError(
            f"found neither {' nor '.join(get_daily_keys(day))}"
        )
    schema = warehouse.declared_schema()
    table = warehouse.table()
    if options.accumulate and table.exists():
        verify_columns(table, schema)
        # Even if the schemas match, a column may have been dropped and re-added.
        table = sync_table_schema(warehouse)
    df = stamp_partition_date(read_rows(daily_files, schema, options.binding), day)
    df = stamp_processed_at(df, now)
    staged = stage_parsed(
        stamp_run_lineage(df, run_id) if options.lineage else df, table
    )
    if not staged.row_count and not options.allow_empty:
        staged.discard()
        raise EmptyLoadError(f"{file.object_key} has no records")
    load_metadata = {
        "run_id": run_id,
        "day": str(day),
        "file_id": file.file_id,
        "records": staged.row_count,
    }
    notes = {"last_load": load_metadata}
    if options.accumulate:
        table.replace_partitions(staged, [day], notes)
    else:
        table.replace(staged, notes)
    verify_columns(table, schema)
    if options.keep_history:
        record_load(warehouse, staged.read().select(*schema.names), day, now)
    log.info("%s read %d records from %s", run_id, staged.row_count, file.object_key)
    return LoadReport(table, day, file.object_key, staged.row_count, run_id)


def load_day_with_retry(
    bucket: RawFiles,
    warehouse: Warehouse,
    day: date,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    retries: int = 1,
    clock: Callable[[], datetime] = utc,
    on_failure: Callable[[Exception], None] | None = None,
) -> LoadReport:
    """Run `load_day`, retrying on Spark or storage failures. Rejected input is not retried.

    Retried failures are logged and passed to `on_failure`; a failure on the last attempt is raised.
    """
    for attempt in range(1, retries + 1):
        try:
            return load_day(bucket, warehouse, day, options, clock())
        except SYSTEM_FAILURES as exc:
            log.warning("attempt %d to load %s failed: %.500s", attempt, day, exc)
            if on_failure:
                on_failure(exc)
    return load_day(bucket, warehouse, day, options, clock())


def verify_columns(table: PublishedTable, source_schema: StructType) -> None:
    """Check that the table's column names, types and order match the declared schema."""
    stored_schema = drop_lineage_columns(
        table.schema(), source_schema.names
    ).simpleString()
    declared_schema = add_metadata_columns(source_schema).simpleString()
    if stored_schema != declared_schema:
        raise SchemaMismatchError(
            f"{table.full_name} is {stored_schema}, but {declared_schema} is declared"
        )
