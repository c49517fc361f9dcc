"""Conform DataFrames to the target schema and add load metadata columns."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from driftload.functions.dates import format_ver_date, utc
from driftload.functions.fields import parse_text


def fill_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add each missing schema column as a typed null."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def project_canonical(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the schema columns, in order. Strings are parsed like raw fields."""

    def cast_column(field: StructField) -> Column:
        value = F.col(field.name)
        source_type = df.schema[field.name].dataType
        if source_type == field.dataType:
            return value
        if isinstance(source_type, StringType):
            return parse_text(value, field.dataType).alias(field.name)
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(cast_column, schema))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame of any schema version to `schema` without dropping rows."""
    return project_canonical(fill_missing_columns(df, schema), schema)


def stamp_partition_date(df: DataFrame, partition_date: date) -> DataFrame:
    return df.withColumn(
        "partition_date", F.lit(partition_date.isoformat()).cast("date")
    )


def stamp_processed_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the UTC load time as an ISO 8601 string without an offset, identical on every row."""
    return df.withColumn(
        "processed_at", F.lit(utc(now).isoformat(timespec="microseconds"))
    )


def stamp_run_lineage(df: DataFrame, run_id: str | Column) -> DataFrame:
    """Add the legacy table's string lineage columns, `job_run_id` and `ver_date`."""
    ver_date = format_ver_date(F.col("partition_date"))
    return df.withColumns({"job_run_id": F.lit(run_id), "ver_date": ver_date})
