"""Staging step shared by all loads: parse raw lines into files that are ready to publish."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from driftload.operators.binding import BindingMode, read_rows
from driftload.operators.conform import stamp_processed_at
from driftload.session import use_parsing_settings
from driftload.sinks.table import PublishedTable, StagedRows
from driftload.sources.raw_files import RawFiles


def stage_parsed(df: DataFrame, table: PublishedTable) -> StagedRows:
    """Stage rows that are parsed lazily during the write, without rebalancing.

    The rows should belong to a single table partition or come from clustered files.
    """
    with use_parsing_settings(df.sparkSession):
        return table.stage(df, rebalance=False)


def stage_files(
    dated_files: RawFiles,
    table: PublishedTable,
    schema: StructType,
    binding: BindingMode = BindingMode.NAME,
    now: datetime | None = None,
    keep: Sequence[str] = (),
) -> StagedRows:
    """Parse, timestamp and stage files that have a `partition_date`, with the `keep` columns first.

    Physical files go from scan to writer without a shuffle, so a large file is written by as many
    tasks as read it. Lines from an archive may be in any order, so they are grouped by file first.
    """
    parsed_df = read_rows(
        dated_files.clustered(), schema, binding, [*keep, "partition_date"]
    )
    stamped_df = stamp_processed_at(
        parsed_df.select(*keep, *schema.names, "partition_date"), now
    )
    return stage_parsed(stamped_df, table)
