"""Feed schema definitions and schema evolution rules.

Jobs take the schema as a plain `StructType` argument, so it can evolve without changes to job code.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from re import fullmatch

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from driftload.errors import ChangesetError

# Supported source column types, keyed by the names used in changesets.
COLUMN_TYPES = {
    "StringType": StringType(),
    "LongType": LongType(),
    "DoubleType": DoubleType(),
    "DateType": DateType(),
}
COLUMN_NAME_PATTERN = "[a-z][a-z0-9_]*"


def build_schema(**type_names: str) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, COLUMN_TYPES[dtype]) for name, dtype in type_names.items()]
    )


# Source columns delivered by the supplier, in file order.
FEED_SCHEMA = build_schema(
    video_title="StringType",
    views="LongType",
    channel_name="StringType",
    channel_subscribers="LongType",
    likes="LongType",
    video_duration_minutes="DoubleType",
    video_category="StringType",
)
# Metadata columns appended after the source columns during a load.
METADATA_SCHEMA = build_schema(partition_date="DateType", processed_at="StringType")
# Optional columns that a load can add to track row lineage.
LINEAGE_COLUMNS = ("job_run_id", "ver_date")

FEED_COLUMNS = tuple(FEED_SCHEMA.names)
COUNT_COLUMNS = ("views", "likes", "channel_subscribers")
# The feed has no video ID, so channel and title form a composite key.
VIDEO_KEY = ("channel_name", "video_title")


def type_name(data_type: DataType) -> str:
    return type(data_type).__name__


def add_metadata_columns(source_schema: StructType) -> StructType:
    """Return the table schema: the source columns followed by the metadata columns."""
    return StructType([*source_schema, *METADATA_SCHEMA])


def get_source_schema(table_schema: StructType) -> StructType:
    """Return the table schema without the metadata columns."""
    return StructType(
        [field for field in table_schema if field.name not in METADATA_SCHEMA.names]
    )


def drop_lineage_columns(
    schema: StructType, source_columns: Collection[str]
) -> StructType:
    """Drop lineage columns from the schema, except those declared in `source_columns`."""
    lineage_columns = set(LINEAGE_COLUMNS).difference(source_columns)
    return StructType([field for field in schema if field.name not in lineage_columns])


@dataclass(frozen=True)
class ChangeStep:
    """A requested column change, validated only when it is applied to a schema."""

    change_kind: str
    column_name: str | None
    type_name: str | None = None
    after_column: str | None = None


def add_column(name: str, type_name: str, after: str | None = None) -> ChangeStep:
    """Return a step that adds a nullable column right after source column `after`, or last."""
    return ChangeStep("add", name, type_name, after)


def delete_column(name: str) -> ChangeStep:
    return ChangeStep("delete", name)


@dataclass(frozen=True)
class SchemaChange:
    """The net effect of a valid changeset.

    `added` holds the new columns, which start out null. `deleted` holds the original columns whose
    values are lost. A column that is deleted and re-added appears in both.
    """

    schema: StructType
    added: frozenset[str]
    deleted: frozenset[str]


def plan_change(source_schema: StructType, steps: Iterable[ChangeStep]) -> SchemaChange:
    """Validate each step against the schema produced by earlier steps and return the net change.

    Raises `ChangesetError` for the first invalid step.
    """
    fields = list(source_schema)
    added = set()
    for index, step in enumerate(steps):
        column_names = [field.name for field in fields]
        if reason := _get_validation_error(step, column_names):
            raise ChangesetError(index, reason)
        if step.change_kind == "delete":
            del fields[column_names.index(step.column_name)]
            added.discard(step.column_name)
        else:
            position = (
                len(column_names)
                if step.after_column is None
                else column_names.index(step.after_column) + 1
            )
            fields.insert(
                position, StructField(step.column_name, COLUMN_TYPES[step.type_name])
            )
            added.add(step.column_name)
    retained = {field.name for field in fields} - added
    return SchemaChange(
        StructType(fields), frozenset(added), frozenset(source_schema.names) - retained
    )


def _get_validation_error(step: ChangeStep, column_names: list[str]) -> str | None:
    name = step.column_name
    if step.change_kind == "delete":
        return None if name in column_names else f"{name!r} is not a source column"
    if step.change_kind != "add":
        return f"{step.change_kind!r} is neither add nor delete"
    if name is None or not fullmatch(COLUMN_NAME_PATTERN, name):
        return f"the name {name!r} does not match {COLUMN_NAME_PATTERN}"
    if name in column_names or name in METADATA_SCHEMA.names:
        return f"the name {name!r} is taken"
    if step.type_name not in COLUMN_TYPES:
        return f"the type {step.type_name!r} is not one of {', '.join(COLUMN_TYPES)}"
    if step.after_column is not None and step.after_column not in column_names:
        return f"there is no source column {step.after_column!r} to go after"
    return None
