"""Migrate historical data from the legacy table into the live table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.control import is_in
from driftload.errors import VerificationError
from driftload.operators.conform import conform_to_schema
from driftload.operators.legacy import batch_date_report, with_partition_date
from driftload.sinks.table import PartitionValue, PublishedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MigrationReport:
    migrated_days: set[PartitionValue]
    migrated_count: int
    skipped_count: int
    quarantined_count: int


def migrate_legacy(
    legacy_df: DataFrame, live_table: PublishedTable, quarantine_table: PublishedTable
) -> MigrationReport:
    """Append legacy days missing from the live table, and quarantine rows with invalid batch dates.

    Days already in the live table are skipped, so the migration is idempotent. Nothing is
    published unless the row counts reconcile with the legacy table.
    """
    live_days = {day for day in live_table.partitions() if day is not None}
    is_live = is_in("partition_date", live_days)
    is_undated = F.col("partition_date").isNull()
    count_col = F.col("row_count")
    totals = (
        batch_date_report(legacy_df)
        .agg(F.sum(count_col), F.sum(F.when(is_live, count_col)))
        .first()
    )
    total_count, skipped_count = (count or 0 for count in totals)
    dated_df = with_partition_date(legacy_df)
    migrated = live_table.stage(
        conform_to_schema(dated_df.where(~is_undated & ~is_live), live_table.schema())
    )
    quarantined = quarantine_table.stage(
        dated_df.where(is_undated).drop("partition_date")
    )
    counts = migrated.row_count, skipped_count, quarantined.row_count
    summary = "{} rows migrated, {} skipped and {} quarantined".format(*counts)
    if sum(counts) != total_count:
        migrated.discard()
        quarantined.discard()
        raise VerificationError(f"{summary}, but the legacy table has {total_count}")
    quarantine_table.replace(quarantined)
    live_table.append(migrated)
    log.info(summary)
    return MigrationReport(set(live_table.partitions()) - live_days - {None}, *counts)
