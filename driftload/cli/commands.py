"""CLI command handlers. Each function's name and docstring become the command name and help."""

import logging
from argparse import Namespace
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from driftload.cli.arguments import (
    ACCUMULATE,
    BIND,
    EXPECTED,
    INPUT,
    LOAD_OPTIONS,
    OUTPUT,
    RESULTS,
    SAMPLES,
    STEPS,
    TIME,
    VER_DATE,
    WAREHOUSE,
    Argument,
)
from driftload.errors import DriftloadError
from driftload.functions.dates import parse_batch_date
from driftload.functions.routing import PRODUCTION
from driftload.operators import (
    manifests,
    monitoring,
    proposals,
    raw_audits,
    saved_queries,
)
from driftload.operators.history import accumulated_table_as_of, replaced_table_as_of
from driftload.plans import compaction, reloads, repairs
from driftload.plans.acceptance import run_acceptance_check
from driftload.plans.daily_load import LoadOptions, run_daily_load
from driftload.plans.evolution import (
    evolve_feed,
    sync_table_schema,
    rebuild_from_raw,
    release_change,
)
from driftload.plans.history import expire_loads, read_history
from driftload.plans.incremental import load_new_uploads
from driftload.plans.migration import migrate_legacy
from driftload.plans.quarantine import quarantine_malformed, rescue_unknown_columns
from driftload.plans.rehearsal import dry_run_schema_change
from driftload.plans.release_gate import RELEASED, run_release_gate
from driftload.plans.run_ledger import process_new_uploads, get_run_lineage
from driftload.plans.sampling import sample_into_bucket
from driftload.plans.triggers import handle_event
from driftload.plans.upsert import upsert_daily_files
from driftload.schema import SchemaChange, plan_change
from driftload.scratch import create_scratch_folder
from driftload.sinks.archive import archive_uploads
from driftload.sinks.export import export_result
from driftload.sinks.warehouse import Warehouse
from driftload.sources.datasets import dataset_schema
from driftload.sources.locations import open_bucket, open_daily_files, stream_bucket
from driftload.sources.raw_files import get_daily_keys
from driftload.streaming.uploads import ingest_files

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[Command, tuple[Argument, ...]] = {}

REPORTS = {
    "preview": saved_queries.preview,
    "count-by-date": saved_queries.count_by_date,
    "top-by-views": saved_queries.top_by_views,
    "column-profile": monitoring.profile_columns,
    "volume-anomalies": monitoring.volume_anomalies,
    "value-drift": monitoring.value_drift,
}
AUDITS = {
    "header-drift": manifests.header_drift,
    "new-columns": raw_audits.infer_new_column_types,
    "binding-mismatches": raw_audits.binding_mismatches,
    "null-causes": raw_audits.null_causes,
    "proposed-changes": proposals.propose_changesets,
}
COUNTED_REPORTS = ("preview", "top-by-views")
APPLY_MODES = {"now": evolve_feed, "next-load": release_change}
MAX_DISPLAY_ROWS = 100


def command(*arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler] = arguments
        return handler

    return register


@command(INPUT, *WAREHOUSE, VER_DATE, *LOAD_OPTIONS)
def load(spark: SparkSession, given: Namespace) -> None:
    """Load the daily file for one batch date."""
    run_daily_load(
        spark,
        given.input,
        given.output,
        given.ver_date,
        _build_load_options(given),
        now=given.now,
        database=given.database,
        environment=given.environment,
    )


@command(
    Argument("raw_root", help="the folder that holds the raw buckets"),
    Argument("output_root", help="the folder that holds the processed buckets"),
    Argument("--event", default="{}", help="JSON; by default the schedule's event"),
    *LOAD_OPTIONS,
)
def trigger(spark: SparkSession, given: Namespace) -> None:
    """Run the load triggered by a storage or schedule event."""
    result = handle_event(
        spark,
        given.event,
        given.raw_root,
        given.output_root,
        _build_load_options(given),
        now=given.now,
        database=given.database,
    )
    if not result.succeeded:
        raise DriftloadError(result.error)


@command(INPUT, *WAREHOUSE)
def backfill(spark: SparkSession, given: Namespace) -> None:
    """Load all dates that have not been backfilled yet."""
    table = sync_table_schema(_get_warehouse(spark, given))
    reloads.backfill(open_daily_files(spark, given.input), table)


@command(INPUT, *WAREHOUSE, RESULTS)
def catch_up(spark: SparkSession, given: Namespace) -> None:
    """Reload dates whose file arrived after their last load."""
    table = sync_table_schema(_get_warehouse(spark, given))
    _export_or_show(
        reloads.catch_up(open_daily_files(spark, given.input), table), given
    )


@command(INPUT, *WAREHOUSE, RESULTS)
def publish_audited(spark: SparkSession, given: Namespace) -> None:
    """Reload only the dates whose file passes an audit."""
    table = sync_table_schema(_get_warehouse(spark, given))
    _export_or_show(
        reloads.publish_audited(open_daily_files(spark, given.input), table), given
    )


@command(INPUT, *WAREHOUSE)
def merge(spark: SparkSession, given: Namespace) -> None:
    """Upsert the daily files by date and video, keeping unmatched target rows."""
    warehouse = _get_warehouse(spark, given)
    rejects = warehouse.table("rejected_records")
    daily_files = open_daily_files(spark, given.input)
    result = upsert_daily_files(daily_files, sync_table_schema(warehouse), rejects)
    log.info(
        "%d records name no video and are in %s",
        result.rejected_count,
        rejects.full_name,
    )


@command(INPUT, *WAREHOUSE, BIND)
def resume(spark: SparkSession, given: Namespace) -> None:
    """Append uploads that have not been loaded yet, regardless of file name."""
    run = load_new_uploads(
        open_bucket(spark, given.input), _get_warehouse(spark, given), given.bind
    )
    log.info(
        "run %d added %d files to %s", run.run_no, run.file_count, run.table.full_name
    )


@command(INPUT, *WAREHOUSE, BIND, RESULTS)
def load_uploads(spark: SparkSession, given: Namespace) -> None:
    """Load each new upload in a logged run that overwrites its date and adds row lineage."""
    bucket = open_bucket(spark, given.input)
    _export_or_show(
        process_new_uploads(bucket, _get_warehouse(spark, given), given.bind), given
    )


@command(*WAREHOUSE, RESULTS)
def trace(spark: SparkSession, given: Namespace) -> None:
    """List the runs of load-uploads, and how many of the table's rows each one wrote."""
    _export_or_show(get_run_lineage(_get_warehouse(spark, given)), given)


@command(
    INPUT,
    *WAREHOUSE,
    BIND,
    Argument("--every", help="keep watching, such as '1 minute'"),
)
def stream(spark: SparkSession, given: Namespace) -> None:
    """Append each incoming file to streamed_listings, partitioned by the date in its name."""
    warehouse = _get_warehouse(spark, given)
    ingest_files(
        stream_bucket(spark, given.input),
        warehouse.table("streamed_listings"),
        warehouse.table("rejected_files", partition_by=None),
        warehouse.declared_schema,
        given.bind,
        interval=given.every,
    ).awaitTermination()


@command(Argument("legacy", help="the legacy table's Parquet data"), *WAREHOUSE)
def migrate(spark: SparkSession, given: Namespace) -> None:
    """Migrate legacy rows for dates that are missing from the feed table."""
    warehouse = _get_warehouse(spark, given)
    legacy_df = spark.read.schema(dataset_schema("legacy_videos")).parquet(given.legacy)
    undated_table = warehouse.table("undated_legacy_rows", partition_by=None)
    migrate_legacy(legacy_df, warehouse.feed_table(), undated_table)


@command(
    *WAREHOUSE,
    *STEPS,
    Argument("--apply", choices=APPLY_MODES),
    Argument(
        "--unrehearsed", action="store_true", help="change production without a release"
    ),
)
def change_schema(spark: SparkSession, given: Namespace) -> None:
    """Plan column additions and deletions in order, and optionally apply them atomically."""
    warehouse = _get_warehouse(spark, given)
    if not given.apply:
        _print_change(plan_change(warehouse.declared_schema(), given.steps))
    elif warehouse.environment == PRODUCTION and not given.unrehearsed:
        raise DriftloadError(
            "change production with the release command, or pass --unrehearsed"
        )
    else:
        _print_change(APPLY_MODES[given.apply](warehouse, given.steps))


@command(
    INPUT,
    OUTPUT,
    VER_DATE,
    EXPECTED,
    *STEPS,
    SAMPLES,
    Argument("--apply", choices=APPLY_MODES, default="now"),
)
def release(spark: SparkSession, given: Namespace) -> None:
    """Dry-run a schema change on a test file, and apply it to production only if it passes."""
    dry_run = dry_run_schema_change(
        open_bucket(spark, given.input),
        given.ver_date,
        _read_expected_rows(spark, given),
        given.steps,
        dict(given.sample),
        Warehouse(spark, given.output, given.database),
        str(create_scratch_folder(spark, "rehearsal")),
    )
    if not dry_run.check.passed:
        dry_run.check.differences.show(MAX_DISPLAY_ROWS)
    _print_change(dry_run.release(APPLY_MODES[given.apply]))


@command(INPUT, OUTPUT, VER_DATE, EXPECTED, *STEPS)
def gate(spark: SparkSession, given: Namespace) -> None:
    """Release a schema change only if an unmodified test file loads correctly with it."""
    batch_date = parse_batch_date(given.ver_date)
    bucket = open_bucket(spark, given.input, get_daily_keys(batch_date))
    warehouse = Warehouse(spark, given.output, given.database)
    decision = run_release_gate(
        given.steps, bucket, batch_date, _read_expected_rows(spark, given), warehouse
    )
    if decision.verdict != RELEASED:
        raise DriftloadError(f"the change is {decision.verdict}: {decision.reason}")
    print("columns:", ", ".join(warehouse.declared_schema().names))


@command(INPUT, *WAREHOUSE, *STEPS)
def rebuild(spark: SparkSession, given: Namespace) -> None:
    """Apply a schema change and rebuild the feed table from all daily files."""
    rebuild_from_raw(
        open_daily_files(spark, given.input), _get_warehouse(spark, given), given.steps
    )


@command(INPUT, OUTPUT, VER_DATE, EXPECTED)
def check(spark: SparkSession, given: Namespace) -> None:
    """Load a file into the test database and compare the table with the expected rows."""
    expected_df = _read_expected_rows(spark, given)
    result = run_acceptance_check(
        spark,
        given.input,
        given.output,
        given.ver_date,
        expected_df,
        database=given.database,
    )
    if not result.passed:
        result.differences.show(MAX_DISPLAY_ROWS)
        raise DriftloadError(f"the check {result}")


@command(INPUT, *WAREHOUSE, Argument("name", choices=AUDITS), RESULTS)
def audit(spark: SparkSession, given: Namespace) -> None:
    """Compare the daily files with the declared schema, without loading them."""
    schema = _get_warehouse(spark, given).declared_schema()
    _export_or_show(
        AUDITS[given.name](open_daily_files(spark, given.input), schema), given
    )


@command(INPUT, *WAREHOUSE)
def quarantine(spark: SparkSession, given: Namespace) -> None:
    """Route all records to clean_records, malformed_records and rescued_values."""
    files = open_bucket(spark, given.input).numbered_once()
    warehouse = _get_warehouse(spark, given)
    quarantine_malformed(files, warehouse)
    rescue_unknown_columns(files, warehouse)


@command(
    *WAREHOUSE,
    Argument("name", choices=REPORTS),
    Argument("--rows", type=int, help=f"the length of {' or '.join(COUNTED_REPORTS)}"),
    RESULTS,
)
def report(spark: SparkSession, given: Namespace) -> None:
    """Run a saved query or a health check on the feed table."""
    limit_args = [] if given.rows is None else [given.rows]
    if limit_args and given.name not in COUNTED_REPORTS:
        raise DriftloadError(f"{given.name} takes no number of rows")
    _export_or_show(
        REPORTS[given.name](_get_warehouse(spark, given).table().read(), *limit_args),
        given,
    )


@command(*WAREHOUSE, Argument("sql"), RESULTS)
def query(spark: SparkSession, given: Namespace) -> None:
    """Run SQL against the published tables. Table names can be unqualified."""
    try:
        result = _get_warehouse(spark, given).sql(given.sql)
    except AnalysisException as error:
        raise DriftloadError(str(error)) from error
    _export_or_show(result, given)


@command(*WAREHOUSE, TIME, ACCUMULATE, RESULTS)
def as_of(spark: SparkSession, given: Namespace) -> None:
    """Read the table as of a timestamp, using the load history."""
    table_as_of = accumulated_table_as_of if given.accumulate else replaced_table_as_of
    _export_or_show(
        table_as_of(read_history(_get_warehouse(spark, given)), given.time), given
    )


@command(*WAREHOUSE, TIME, RESULTS)
def expire(spark: SparkSession, given: Namespace) -> None:
    """Expire load history that is not needed for as-of reads at or after a timestamp."""
    _export_or_show(expire_loads(_get_warehouse(spark, given), given.time), given)


@command(
    INPUT,
    Argument("target", help="the test bucket to fill"),
    Argument("--fraction", type=float, default=0.05),
    Argument("--seed", type=int, default=0),
)
def sample(spark: SparkSession, given: Namespace) -> None:
    """Copy a deterministic sample of each daily file to a test bucket."""
    daily_files = open_daily_files(spark, given.input)
    sample_into_bucket(daily_files, given.target, given.fraction, given.seed)


@command(INPUT, Argument("folder", help="the upload archive"))
def archive(spark: SparkSession, given: Namespace) -> None:
    """Add a bucket's new and corrected files to the upload archive."""
    log.info(
        "archived %d uploads",
        archive_uploads(open_bucket(spark, given.input), given.folder),
    )


@command(*WAREHOUSE)
def deduplicate(spark: SparkSession, given: Namespace) -> None:
    """Deduplicate by video and date, keeping the row from the latest load."""
    affected_dates = repairs.deduplicate_listings(_get_warehouse(spark, given).table())
    log.info("%d dates listed a video more than once", len(affected_dates))


@command(*WAREHOUSE, Argument("column"))
def fill_column(spark: SparkSession, given: Namespace) -> None:
    """Backfill a column's nulls with the earliest non-null value for the same video."""
    affected_dates = repairs.backfill_table_column(
        _get_warehouse(spark, given).table(), given.column
    )
    log.info("filled %s on %d dates", given.column, len(affected_dates))


@command(*WAREHOUSE, RESULTS)
def compact(spark: SparkSession, given: Namespace) -> None:
    """Compact the feed table's small files."""
    _export_or_show(compaction.compact(_get_warehouse(spark, given).table()), given)


@command(*WAREHOUSE)
def unused(spark: SparkSession, given: Namespace) -> None:
    """List data directories that are no longer referenced by any table. Nothing is deleted."""
    for table in _get_warehouse(spark, given).published_tables():
        for folder in table.unused_folders():
            print(folder)


def _build_load_options(given: Namespace) -> LoadOptions:
    flags = given.accumulate, given.allow_empty, given.keep_history, given.lineage
    return LoadOptions(given.bind, *flags)


def _read_expected_rows(spark: SparkSession, given: Namespace) -> DataFrame:
    return spark.read.csv(given.expected, header=True, escape='"')


def _print_change(change: SchemaChange) -> None:
    print("columns:", ", ".join(change.schema.names))
    print("values lost in:", ", ".join(sorted(change.deleted)) or "none")


def _get_warehouse(spark: SparkSession, given: Namespace) -> Warehouse:
    return Warehouse.at(spark, given.output, given.database, given.environment)


def _export_or_show(df: DataFrame, given: Namespace) -> None:
    if given.results:
        print(export_result(df, given.results))
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)
