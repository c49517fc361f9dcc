"""Event-triggered loads, run individually as events arrive or in one batch for a backlog."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.control import create_local_df
from driftload.errors import SYSTEM_FAILURES, DriftloadError
from driftload.functions.aggregates import row_count
from driftload.functions.dates import parse_ver_date, utc
from driftload.functions.routing import ENVIRONMENT_BUCKETS, bucket_environment
from driftload.operators.binding import BindingMode
from driftload.operators.events import (
    STATUS_STARTED,
    build_load_arguments,
    requested_runs,
)
from driftload.plans.daily_load import (
    DEFAULT_OPTIONS,
    LoadOptions,
    LoadReport,
    run_daily_load,
)
from driftload.plans.routing import load_by_environment, union_environment_tables
from driftload.scratch import materialize
from driftload.sinks.table import PublishedTable
from driftload.sinks.warehouse import DATABASE, Warehouse
from driftload.sources.datasets import DATASET_COLUMNS
from driftload.sources.raw_files import RawFiles

log = logging.getLogger(__name__)

LEDGER_TABLE = "requested_runs"


@dataclass(frozen=True)
class TriggerResult:
    """Outcome of one trigger event: a load report on success, or an error message on failure."""

    fired_at: datetime
    report: LoadReport | None = None
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.report is not None


def handle_event(
    spark: SparkSession,
    event: Mapping | str,
    raw_root: str,
    output_root: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    now: datetime | None = None,
    database: str = DATABASE,
) -> TriggerResult:
    """Run the daily load requested by a storage or schedule event.

    Each environment's buckets are resolved under `raw_root` and `output_root`. A schedule event
    names no file, so it loads the date of `now`. A rejected or failed load changes nothing and is
    reported in the result rather than raised, so later events are still processed.
    """
    now = utc(now)
    payload = event if isinstance(event, str) else json.dumps(event)
    event_df = create_local_df(
        spark, [(0, now, payload)], DATASET_COLUMNS["trigger_events"]
    )
    load_args = build_load_arguments(event_df).first()
    try:
        if load_args.status_code != STATUS_STARTED:
            raise DriftloadError(
                "the event is not bare, and its first element names no object"
            )
        report = run_daily_load(
            spark,
            f"{raw_root}/{load_args.input_bucket}",
            f"{output_root}/{load_args.output_bucket}",
            load_args.ver_date,
            options,
            now=now,
            database=database,
        )
    except (DriftloadError, *SYSTEM_FAILURES) as error:
        log.warning("the firing at %s failed: %.500s", now, error)
        return TriggerResult(now, error=str(error))
    log.info("the firing at %s succeeded", now)
    return TriggerResult(now, report)


def load_requested_runs(
    events_df: DataFrame,
    files: RawFiles,
    warehouse: Warehouse,
    binding: BindingMode = BindingMode.NAME,
    now: datetime | None = None,
) -> PublishedTable:
    """Load every day requested by the events, and publish a ledger of the requests.

    Requests are deduplicated by environment and date, and each environment's files are read in one
    job. A request with an invalid date or no matching file is only recorded in the ledger.
    """
    join_keys = ["environment", "partition_date"]
    partition_date = parse_ver_date(F.col("ver_date"))
    requests_df = materialize(
        requested_runs(events_df).withColumn("partition_date", partition_date)
    )
    raw_buckets = [buckets.raw for buckets in ENVIRONMENT_BUCKETS.values()]
    daily_files = files.where(F.col("bucket_name").isin(raw_buckets)).daily()
    daily_files = daily_files.with_columns(
        environment=bucket_environment(F.col("bucket_name"))
    )
    requested_files = daily_files.with_manifest(
        daily_files.manifest.join(requests_df, join_keys, "left_semi")
    ).settled()
    table_stats_df = (
        union_environment_tables(
            load_by_environment(requested_files, warehouse, binding, now)
        )
        .groupBy(*join_keys)
        .agg(row_count().alias("record_count"), F.max("views").alias("max_views"))
    )
    load_stats_df = (
        requested_files.manifest.select(*join_keys)
        .join(table_stats_df, join_keys, "left")
        .fillna(0, "record_count")
    )
    outcome = (
        F.when(F.col("partition_date").isNull(), "bad_date")
        .when(F.col("record_count").isNull(), "no_file")
        .otherwise("loaded")
    )
    entries_df = (
        requests_df.join(load_stats_df, join_keys, "left")
        .withColumn("outcome", outcome)
        .select(
            "environment",
            "ver_date",
            "event_count",
            "outcome",
            "record_count",
            "max_views",
        )
    )
    ledger = warehouse.table(LEDGER_TABLE, partition_by=None)
    ledger.replace(entries_df)
    return ledger
