"""Bind the fields of raw records to schema columns, by position or by header name.

Each file's header is resolved once, on the manifest. Records then only index into their own
fields, so any mix of headers is read in one scan and without a shuffle.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from driftload.functions.aggregates import evaluate_once
from driftload.functions.fields import header_names, is_record, parse_text, split_fields
from driftload.sources.raw_files import RawFiles


class BindingMode(StrEnum):
    """How fields map to columns. POSITION ignores headers, so moved columns silently misalign."""

    POSITION = "position"
    NAME = "name"


def with_header_positions(files: RawFiles, schema: StructType) -> RawFiles:
    """Add `header_names` and `slots`: each schema column's first position (1-based), else 0."""
    columns = F.array(*map(F.lit, schema.names)).cast("array<string>")
    with_headers = files.with_columns(header_names=header_names(F.col("header_line")))
    return with_headers.with_columns(
        slots=F.transform(
            columns, lambda name: F.array_position("header_names", name).cast("int")
        )
    )


def split_records(files: RawFiles, numbered: bool = False) -> DataFrame:
    """Split each record into a `fields` array, including `line_no` if `numbered` is set."""
    records = (
        files.lines().where(is_record(F.col("line_text")))
        if numbered
        else files.records()
    )
    return records.withColumn("fields", evaluate_once(split_fields(F.col("line_text"))))


def raw_field_value(index: int, mode: BindingMode) -> Column:
    """Return a split record's raw text for the schema column at `index`."""
    field_index = F.col("slots")[index] - 1 if mode == BindingMode.NAME else index
    return F.get("fields", field_index)


def bind(records: DataFrame, schema: StructType, mode: BindingMode) -> DataFrame:
    """Parse each schema column of the split records once, for `typed_columns` to select.

    `bad_column` names the first schema column that fails to parse, or is null if none does.
    """
    parsed_values = {}
    parse_errors = []
    for index, field in enumerate(schema):
        text = raw_field_value(index, mode)
        parsed_col = _parsed_column_name(field.name)
        parsed_values[parsed_col] = parse_text(text, field.dataType)
        if not isinstance(field.dataType, StringType):
            parse_errors.append(
                F.when(F.col(parsed_col).isNull() & (text != ""), field.name)
            )
    bad_column = F.coalesce(*parse_errors, F.lit(None).cast("string"))
    return records.withColumns(parsed_values).withColumn("bad_column", bad_column)


def typed_columns(schema: StructType) -> list[Column]:
    """Return the schema columns parsed by `bind`. Missing, empty and unparsable fields are null."""
    return [F.col(_parsed_column_name(name)).alias(name) for name in schema.names]


def parse_records(
    files: RawFiles, schema: StructType, mode: BindingMode, numbered: bool = False
) -> DataFrame:
    """Split the files' records into fields and bind them to the schema."""
    if mode == BindingMode.NAME:
        files = with_header_positions(files, schema)
    return bind(split_records(files, numbered), schema, mode)


def read_rows(
    files: RawFiles,
    schema: StructType,
    mode: BindingMode,
    manifest_cols: Sequence[str] = (),
) -> DataFrame:
    """Return `manifest_cols` and the typed columns for every record, including malformed ones."""
    return parse_records(files, schema, mode).select(
        *manifest_cols, *typed_columns(schema)
    )


def read_with_corrupt_records(files: RawFiles, schema: StructType) -> DataFrame:
    """Read by position, keeping the raw line of each malformed record in `corrupt_record`."""
    is_malformed = (F.size("fields") != len(schema)) | F.col("bad_column").isNotNull()
    corrupt_record = F.when(is_malformed, F.col("line_text")).alias("corrupt_record")
    records = parse_records(files, schema, BindingMode.POSITION)
    return records.select("file_id", *typed_columns(schema), corrupt_record)


def _parsed_column_name(name: str) -> str:
    """Prefix a schema column name to avoid collisions with internal columns such as `fields`."""
    return f"_parsed_{name}"
