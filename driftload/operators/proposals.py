"""Propose changesets that evolve the declared schema to match drifted file headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftload.operators.binding import with_header_positions
from driftload.operators.raw_audits import infer_new_column_types
from driftload.schema import COLUMN_NAME_PATTERN, METADATA_SCHEMA
from driftload.sources.raw_files import RawFiles


def valid_column_names(names: Column) -> Column:
    """Return the distinct header names that are valid source column names, preserving order."""
    well_formed = F.filter(
        names, lambda name: name.rlike(rf"\A{COLUMN_NAME_PATTERN}\z")
    )
    return F.array_except(well_formed, F.lit(METADATA_SCHEMA.names))


def propose_changesets(files: RawFiles, schema: StructType) -> DataFrame:
    """Propose a changeset for each upload whose columns differ from the declared schema.

    Each new column is added after its predecessor in the header, with a type inferred across all
    uploads; columns missing from the header are then deleted. Uploads with no declared columns do
    not belong to this feed and are skipped. The output uses the changeset request schema, keyed by
    the upload's id, so `assess_changeset_impact` can report the data loss a proposal would cause.
    """
    declared_names = F.lit(schema.names)
    header_names = F.col("names")

    def build_add_step(name: Column) -> Column:
        return _change_step_struct(
            "add",
            name,
            F.get(header_names, F.array_position(header_names, name).cast("int") - 2),
        )

    def build_delete_step(name: Column) -> Column:
        return _change_step_struct("delete", name, F.lit(None).cast("string"))

    steps = F.concat(
        F.transform(F.array_except(header_names, declared_names), build_add_step),
        F.transform(F.array_except(declared_names, header_names), build_delete_step),
    )
    inferred_types = infer_new_column_types(files, schema).select(
        "column_name", "type_name"
    )
    return (
        with_header_positions(files, schema)
        .manifest.where(F.array_max("slots") > 0)
        .withColumn("names", valid_column_names(F.col("header_names")))
        .select("file_id", F.posexplode(steps).alias("place", "step"))
        .select("file_id", "place", "step.*")
        .join(inferred_types, "column_name", "left")
        .select(
            F.col("file_id").alias("changeset_id"),
            (F.col("place") + 1).cast("bigint").alias("step_no"),
            "change_kind",
            "column_name",
            "type_name",
            "after_column",
        )
    )


def _change_step_struct(kind: str, name: Column, after: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("change_kind"),
        name.alias("column_name"),
        after.alias("after_column"),
    )
