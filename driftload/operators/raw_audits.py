"""Data quality audits of raw records, including the data that loading them would lose."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from driftload.functions.aggregates import row_count
from driftload.functions.fields import is_unparsable, parse_text
from driftload.operators.binding import (
    BindingMode,
    parse_records,
    split_records,
    with_header_positions,
)
from driftload.schema import COLUMN_TYPES, type_name
from driftload.sources.raw_files import RawFiles

# Candidate types for an undeclared column, narrowest first, each mapped to its count column.
CANDIDATE_TYPES = {
    "LongType": "long_count",
    "DoubleType": "double_count",
    "DateType": "date_count",
}


def validate_records(
    files: RawFiles, schema: StructType, numbered: bool = False
) -> DataFrame:
    """Parse records and validate each one against its file's header.

    `reason` is null for a valid record, else 'too_few_fields', 'too_many_fields' or 'bad_number'.
    For 'bad_number', `column_name` is the first declared column that fails to parse.
    """
    field_count_diff = F.size("fields") - F.size("header_names")
    bad_column = F.col("bad_column")
    reason = (
        F.when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(bad_column.isNotNull(), "bad_number")
    )
    validation_columns = {
        "reason": reason,
        "column_name": F.when(field_count_diff == 0, bad_column),
    }
    return parse_records(files, schema, BindingMode.NAME, numbered).withColumns(
        validation_columns
    )


def extract_unmapped_fields(files: RawFiles, schema: StructType) -> DataFrame:
    """Return every non-empty field that maps to no declared column when binding by name."""
    field_index = F.col("place")
    return (
        split_records(with_header_positions(files, schema), numbered=True)
        .select("*", F.posexplode("fields").alias("place", "field_text"))
        .where(
            ~F.array_contains("slots", field_index + 1) & (F.col("field_text") != "")
        )
        .select(
            "file_id",
            "line_no",
            (field_index + 1).alias("field_no"),
            F.get("header_names", field_index).alias("column_name"),
            "field_text",
        )
    )


def infer_new_column_types(files: RawFiles, schema: StructType) -> DataFrame:
    """Infer the narrowest type that fits all values of each undeclared header column.

    Files whose header contains no declared column do not belong to this feed and are excluded.
    """
    declared_names = F.array(*map(F.lit, schema.names))
    undeclared_names = F.array_compact(F.array_except("header_names", declared_names))
    drifted_files = (
        with_header_positions(files, schema)
        .with_columns(
            new_columns=F.transform(
                undeclared_names,
                lambda name: F.struct(
                    name.alias("column_name"),
                    F.array_position("header_names", name)
                    .cast("int")
                    .alias("field_no"),
                ),
            )
        )
        .where((F.array_max("slots") > 0) & (F.size("new_columns") > 0))
        .settled()
    )
    file_counts_df = (
        drifted_files.manifest.select(F.inline("new_columns"))
        .groupBy("column_name")
        .agg(row_count().alias("file_count"))
    )
    parsable_counts = [
        F.count(parse_text(F.col("text"), COLUMN_TYPES[candidate])).alias(count_column)
        for candidate, count_column in CANDIDATE_TYPES.items()
    ]
    value_counts_df = (
        split_records(drifted_files)
        .select("fields", F.inline("new_columns"))
        .select("column_name", F.try_element_at("fields", "field_no").alias("text"))
        .groupBy("column_name")
        .agg(F.count_if(F.col("text") != "").alias("value_count"), *parsable_counts)
    )
    value_count = F.col("value_count")
    matching_types = [
        F.when((value_count > 0) & (F.col(count_column) == value_count), candidate)
        for candidate, count_column in CANDIDATE_TYPES.items()
    ]
    counts_df = file_counts_df.join(value_counts_df, "column_name", "left").fillna(0)
    return counts_df.withColumn(
        "type_name", F.coalesce(*matching_types, F.lit("StringType"))
    )


def binding_mismatches(files: RawFiles, schema: StructType) -> DataFrame:
    """Count the values that positional binding preserves, loses or misreads, per file and column."""
    by_position = F.get("fields", "place")
    by_name = F.get("fields", F.col("slot") - 1)
    values_match = _condition_by_column_type(
        schema,
        lambda dtype: parse_text(by_position, dtype).eqNullSafe(
            parse_text(by_name, dtype)
        ),
    )
    outcomes = {
        "same_count": (F.col("slot") == F.col("place") + 1) | values_match,
        "lost_count": _condition_by_column_type(
            schema, lambda dtype: parse_text(by_position, dtype).isNull()
        ),
        "wrong_count": F.lit(True),
    }
    return _count_outcomes(files, schema, outcomes, ["file_id"])


def null_causes(daily: RawFiles, schema: StructType) -> DataFrame:
    """Count nulls per daily file and column by cause: absent, truncated, empty or unparsable."""
    text = F.get("fields", F.col("slot") - 1)
    outcomes = {
        "absent_count": F.col("slot") == 0,
        "short_count": text.isNull(),
        "empty_count": text == "",
        "unparsable_count": _condition_by_column_type(
            schema, lambda dtype: is_unparsable(text, dtype)
        ),
        "value_count": F.lit(True),
    }
    return _count_outcomes(daily, schema, outcomes, ["bucket_name", "partition_date"])


def _count_outcomes(
    files: RawFiles,
    schema: StructType,
    outcomes: Mapping[str, Column],
    file_columns: Sequence[str],
) -> DataFrame:
    """Count records per file and declared column, assigning each to its first matching outcome.

    Conditions can reference the record's `fields`, the column's zero-based schema index (`place`)
    and its header position (`slot`). Columns are exploded before the partial aggregate, so the
    generated code stays small enough to compile and only the counts are shuffled.
    """
    files = with_header_positions(files, schema).settled()
    outcome_cases = [
        F.when(condition, i) for i, condition in enumerate(outcomes.values())
    ]
    counts = [
        F.count_if(F.col("outcome") == i).alias(name) for i, name in enumerate(outcomes)
    ]
    totals_df = (
        split_records(files)
        .select("file_id", "fields", F.posexplode("slots").alias("place", "slot"))
        .withColumn("outcome", F.coalesce(*outcome_cases))
        .groupBy("file_id", "place")
        .agg(*counts)
    )
    return (
        files.manifest.select(
            "*", F.posexplode(F.lit(schema.names)).alias("place", "column_name")
        )
        .join(totals_df, ["file_id", "place"], "left")
        .select(*file_columns, "column_name", *outcomes)
        .fillna(0, list(outcomes))
    )


def _condition_by_column_type(
    schema: StructType, condition: Callable[[DataType], Column]
) -> Column:
    """Build an expression that applies `condition` for the declared column type at index `place`."""
    type_names = [type_name(field.dataType) for field in schema]
    column_type = F.get(F.lit(type_names), "place")
    types = {type_name(field.dataType): field.dataType for field in schema}
    return F.coalesce(
        *[
            F.when(column_type == name, condition(dtype))
            for name, dtype in types.items()
        ]
    )
