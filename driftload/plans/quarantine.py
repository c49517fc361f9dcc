"""Quarantine malformed records and rescue unmapped values that a load would corrupt or drop."""

from dataclasses import dataclass

from pyspark.sql import functions as F

from driftload.operators.binding import typed_columns
from driftload.operators.raw_audits import validate_records, extract_unmapped_fields
from driftload.plans.staging import stage_parsed
from driftload.session import use_parsing_settings
from driftload.sinks.table import PublishedTable
from driftload.sinks.warehouse import Warehouse
from driftload.sources.raw_files import RawFiles

CLEAN_TABLE = "clean_records"
QUARANTINE_TABLE = "malformed_records"
RESCUE_TABLE = "rescued_values"


@dataclass(frozen=True)
class QuarantineResult:
    clean: PublishedTable
    quarantine: PublishedTable


def quarantine_malformed(files: RawFiles, warehouse: Warehouse) -> QuarantineResult:
    """Publish valid records as typed rows; quarantine the rest with position, raw line and reason.

    Each line is parsed once: a single write partitions the records by validity. The large valid
    partition becomes the clean table in place, and the small invalid one is copied to quarantine.
    """
    schema = warehouse.declared_schema()
    is_clean = F.col("reason").isNull()
    validated_df = validate_records(files, schema, numbered=True).select(
        "file_id",
        "line_no",
        *typed_columns(schema),
        F.when(~is_clean, F.struct("line_text", "reason", "column_name")).alias(
            "_fault"
        ),
        is_clean.alias("_is_clean"),
    )
    clean_table = warehouse.table(CLEAN_TABLE, partition_by=None)
    quarantine_table = warehouse.table(QUARANTINE_TABLE, partition_by=None)
    folder = clean_table.folder.new_folder("write")
    with folder.removed_on_failure(), use_parsing_settings(warehouse.spark):
        validated_df.write.partitionBy("_is_clean").parquet(
            str(folder), compression="snappy"
        )
        written_df = warehouse.spark.read.schema(validated_df.schema).parquet(
            str(folder)
        )
        malformed_df = written_df.where(~F.col("_is_clean")).select(
            "file_id", "line_no", "_fault.*"
        )
        quarantine_table.replace(malformed_df)
    clean_table.adopt(
        f"{folder}/_is_clean=true", written_df.drop("_fault", "_is_clean").schema
    )
    return QuarantineResult(clean_table, quarantine_table)


def rescue_unknown_columns(files: RawFiles, warehouse: Warehouse) -> PublishedTable:
    """Publish fields that map to no declared column, so columns added later can be backfilled."""
    table = warehouse.table(RESCUE_TABLE, partition_by=None)
    table.replace(
        stage_parsed(extract_unmapped_fields(files, warehouse.declared_schema()), table)
    )
    return table
