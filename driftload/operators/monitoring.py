"""Daily data quality checks on the published table. Each scans it once, then uses aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from driftload.control import cache_small_table
from driftload.functions.aggregates import checked_sum, all_not_null, row_count
from driftload.functions.dates import explode_date_range
from driftload.operators.binding import BindingMode, read_rows
from driftload.operators.days import get_previous_dates
from driftload.schema import COUNT_COLUMNS, FEED_SCHEMA, get_source_schema, type_name
from driftload.sources.raw_files import RawFiles

# Histogram buckets for a count: null, negative, or its number of digits (1-19 for 64-bit values).
UNKNOWN_BUCKET = -1
NEGATIVE_BUCKET = 0
MAGNITUDE_BUCKETS = range(UNKNOWN_BUCKET, 20)

INVENTORY_ENTRY_TYPE = (
    "struct<column_name: string, column_no: int, type_name: string,"
    " value_count: bigint, null_count: bigint, first_date: date>"
)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and min/max values per date and source column.

    For string columns, min and max refer to length. Equal values are pre-aggregated before the
    shuffle, which distributes them by value rather than by date.
    """
    schema = get_source_schema(rows.schema)
    types_by_name = {field.dataType.typeName(): field.dataType for field in schema}

    def to_typed_struct(field: StructField) -> Column:
        """Wrap the value in a struct with one field per type, as no common type is lossless."""
        values = [
            (
                F.col(field.name)
                if dtype == field.dataType
                else F.lit(None).cast(dtype)
            ).alias(name)
            for name, dtype in types_by_name.items()
        ]
        return F.struct(F.lit(field.name).alias("column_name"), *values)

    distinct_values = (
        rows.select("partition_date", F.inline(F.array(*map(to_typed_struct, schema))))
        .groupBy("partition_date", "column_name", *types_by_name)
        .agg(row_count().alias("repeats"))
        .withColumn(
            "size",
            F.coalesce(
                *[_size(F.col(name), dtype) for name, dtype in types_by_name.items()]
            ),
        )
    )
    return distinct_values.groupBy("partition_date", "column_name").agg(
        F.sum("repeats").alias("row_count"),
        F.sum(F.when(F.col("size").isNull(), F.col("repeats")).otherwise(0)).alias(
            "null_count"
        ),
        F.count("size").alias("distinct_count"),
        F.min("size").alias("min_value"),
        F.max("size").alias("max_value"),
    )


def column_inventory(rows: DataFrame) -> DataFrame:
    """List each source column's position, type, value and null counts, and first populated date."""
    entries = [
        F.struct(
            F.lit(field.name),
            F.lit(position),
            F.lit(type_name(field.dataType)),
            F.count(field.name),
            row_count() - F.count(field.name),
            F.min(F.when(all_not_null(field.name), F.col("partition_date"))),
        ).cast(INVENTORY_ENTRY_TYPE)
        for position, field in enumerate(get_source_schema(rows.schema), start=1)
    ]
    entries_array = F.array(*entries).cast(f"array<{INVENTORY_ENTRY_TYPE}>")
    return rows.agg(entries_array.alias("entries")).select(F.inline("entries"))


def volume_anomalies(
    rows: DataFrame, baseline_days: int = 7, low: float = 0.5, high: float = 1.5
) -> DataFrame:
    """Compare each calendar day's row count with the rolling median of preceding loaded days."""
    day = F.col("partition_date")
    counts = cache_small_table(
        rows.where(day.isNotNull()).groupBy(day).agg(row_count().alias("record_count"))
    )
    date_bounds = counts.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    calendar = date_bounds.select(
        explode_date_range(F.col("first"), F.col("last")).alias("partition_date")
    )
    following_dates = explode_date_range(
        F.date_add(day, 1), F.date_add(day, baseline_days)
    )
    baselines = (
        counts.select(following_dates.alias("partition_date"), "record_count")
        .groupBy("partition_date")
        .agg(F.median("record_count").alias("baseline"))
    )
    record_count = F.col("record_count")
    baseline = F.col("baseline")
    verdict = (
        F.when(record_count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(record_count < low * baseline, "low")
        .when(record_count > high * baseline, "high")
        .otherwise("ok")
    )
    return (
        calendar.join(counts, "partition_date", "left")
        .fillna(0, "record_count")
        .join(baselines, "partition_date", "left")
        .withColumn("verdict", verdict)
    )


def value_drift(rows: DataFrame, columns: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Measure each count column's distribution drift since the previous load, from 0 to 1.

    Values are bucketed as null, negative or by number of digits, and the bucket proportions are
    compared by total variation distance. This helps detect swapped or shifted columns.
    """
    bucket_columns = [_magnitude_bucket(F.col(name)).alias(name) for name in columns]
    proportions = [
        F.expr(f"sum(if(magnitude = {bucket}, rows, 0)) / sum(rows)")
        for bucket in MAGNITUDE_BUCKETS
    ]
    histograms = cache_small_table(
        rows.where(all_not_null("partition_date"))
        .groupBy("partition_date", *bucket_columns)
        .agg(row_count().alias("rows"))
        .unpivot(["partition_date", "rows"], list(columns), "column_name", "magnitude")
        .groupBy("partition_date", "column_name")
        .agg(F.array(*proportions).alias("shares"))
    )
    prev_histograms = histograms.toDF("previous_date", "column_name", "shares_before")
    abs_diffs = F.zip_with(
        "shares", "shares_before", lambda curr, prev: F.abs(curr - prev)
    )
    distance = F.aggregate(abs_diffs, F.lit(0.0), lambda acc, x: acc + x) / 2
    capped_distance = F.when(distance > 1, 1.0).otherwise(distance)
    return (
        histograms.join(get_previous_dates(histograms), "partition_date")
        .join(prev_histograms, ["previous_date", "column_name"], "left")
        .select(
            "partition_date",
            "column_name",
            "previous_date",
            capped_distance.alias("distance"),
        )
    )


def reconcile_daily_totals(daily_files: RawFiles, rows: DataFrame) -> DataFrame:
    """Compare each day's row count and total views between one bucket's files and the table."""
    daily_files = daily_files.settled()
    records = read_rows(
        daily_files,
        StructType([FEED_SCHEMA["views"]]),
        BindingMode.NAME,
        ["partition_date"],
    )
    file_dates = daily_files.manifest.select("partition_date")
    file_totals = file_dates.join(
        _control_totals(records, "file"), "partition_date", "left"
    ).fillna(0)
    table_totals = _control_totals(rows.where(all_not_null("partition_date")), "table")
    totals_match = F.array("file_rows", "file_views") == F.array(
        "table_rows", "table_views"
    )
    outcome = (
        F.when(F.col("file_rows").isNull(), "no_file")
        .when(F.col("table_rows").isNull(), "not_loaded")
        .when(totals_match, "match")
        .otherwise("mismatch")
    )
    return file_totals.join(table_totals, "partition_date", "full").withColumn(
        "outcome", outcome
    )


def _control_totals(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.groupBy("partition_date").agg(
        row_count().alias(f"{prefix}_rows"),
        F.zeroifnull(checked_sum(F.col("views"))).alias(f"{prefix}_views"),
    )


def _size(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.length(value).cast("double")
    return (F.unix_date(value) if isinstance(data_type, DateType) else value).cast(
        "double"
    )


def _magnitude_bucket(count: Column) -> Column:
    num_digits = F.length(count.cast("string"))
    return (
        F.when(count >= 0, num_digits)
        .when(count < 0, NEGATIVE_BUCKET)
        .otherwise(UNKNOWN_BUCKET)
    )
