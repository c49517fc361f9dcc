"""Streaming ingestion of uploaded files into published tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from driftload.functions.aggregates import all_not_null
from driftload.functions.dates import name_digits, parse_ver_date, utc, to_ver_date
from driftload.functions.fields import header_names
from driftload.operators.binding import BindingMode
from driftload.operators.proposals import valid_column_names
from driftload.plans.evolution import evolve_table
from driftload.plans.staging import stage_files
from driftload.schema import (
    FEED_SCHEMA,
    add_column,
    build_schema,
    get_source_schema,
    add_metadata_columns,
)
from driftload.sinks.table import CommitMetadata, PublishedTable
from driftload.sources.datasets import dataset_schema
from driftload.sources.raw_files import UploadStream
from driftload.streaming.runner import stream_into

REJECT_COLUMNS = "file_id bigint, bucket_name string, object_key string, reason string"


def ingest_files(
    uploads: UploadStream,
    table: PublishedTable,
    rejects_table: PublishedTable,
    schema_provider: Callable[[], StructType] = lambda: FEED_SCHEMA,
    binding: BindingMode = BindingMode.NAME,
    now: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new file to the partition for the date in its name, defaulting to today.

    Files with an invalid date in their name are recorded in `rejects_table` instead.
    `schema_provider` is called per batch, so a running stream picks up newly released columns.
    """
    table_schema = StructType(
        [
            *build_schema(object_key="StringType"),
            *add_metadata_columns(schema_provider()),
        ]
    )
    table.create_if_absent(table_schema)
    rejects_table.create_if_absent(StructType.fromDDL(REJECT_COLUMNS))

    def append_files(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        batch_time = utc(now)
        ver_date = F.coalesce(
            name_digits(F.col("object_key")), F.lit(to_ver_date(batch_time.date()))
        )
        dated_files = (
            uploads.open_batch(batch_df, table.folder)
            .with_columns(ver_date=ver_date)
            .with_columns(partition_date=parse_ver_date(F.col("ver_date")))
            .settled()
        )
        has_valid_date = all_not_null("partition_date")
        any_valid, any_rejected = dated_files.manifest.agg(
            F.max(has_valid_date), F.max(~has_valid_date)
        ).first()
        if any_rejected and rejects_table.notes() != metadata:
            reason = F.concat("ver_date", F.lit(" is not a real day")).alias("reason")
            invalid_df = dated_files.manifest.where(~has_valid_date)
            rejects_df = invalid_df.select(
                "file_id", "bucket_name", "object_key", reason
            )
            rejects_table.append(
                rejects_table.stage(rejects_df, rebalance=False), metadata
            )
        if any_valid:
            valid_files = dated_files.where(has_valid_date)
            staged = stage_files(
                valid_files,
                table,
                schema_provider(),
                binding,
                batch_time,
                ["object_key"],
            )
            table.append(staged, metadata)

    return stream_into(uploads.arrivals, table, append_files, interval)


def ingest_corrections(
    uploads: UploadStream,
    table: PublishedTable,
    lineage_table: PublishedTable,
    schema: StructType = FEED_SCHEMA,
    interval: str | None = None,
) -> StreamingQuery:
    """Sync each date partition to its preferred upload in an archived bucket, in any arrival order.

    `lineage_table` tracks the source upload of each partition. It is committed after the data, so
    after a crash between the two commits the retry selects the same uploads and overwrites the
    same partitions.
    """
    table.create_if_absent(
        StructType([*build_schema(file_id="LongType"), *add_metadata_columns(schema)])
    )
    lineage_table.create_if_absent(dataset_schema("feed_files"))

    def overwrite_partitions(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        lineage_df = lineage_table.read()
        batch_files = uploads.open_batch(batch_df, table.folder)
        selected_files = batch_files.with_manifest(
            lineage_df.unionByName(batch_files.manifest)
        ).daily()
        new_files = selected_files.without(lineage_df).settled()
        if dates := new_files.days():
            table.replace_partitions(
                stage_files(new_files, table, schema, keep=["file_id"]), dates
            )
            lineage_table.replace(
                selected_files.manifest.select(*lineage_df.columns), metadata
            )

    return stream_into(uploads.arrivals, lineage_table, overwrite_partitions, interval)


def ingest_with_schema_evolution(
    uploads: UploadStream,
    table: PublishedTable,
    now: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append uploads with a date in their name, adding a string column for each new header field.

    Adding a column does not rewrite existing data. Invalid column names are ignored.
    """

    def evolve_and_append(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        dated_files = (
            uploads.open_batch(batch_df, table.folder).named_for_a_day().settled()
        )
        if dated_files.manifest.isEmpty():
            return
        names_df = dated_files.manifest.select(
            F.explode(valid_column_names(header_names(F.col("header_line"))))
        )
        if new_columns := {name for (name,) in names_df.distinct().collect()} - {
            *table.schema().names
        }:
            evolve_table(
                table, [add_column(name, "StringType") for name in sorted(new_columns)]
            )
        table.append(
            stage_files(dated_files, table, get_source_schema(table.schema()), now=now),
            metadata,
        )

    return stream_into(uploads.arrivals, table, evolve_and_append, interval)
