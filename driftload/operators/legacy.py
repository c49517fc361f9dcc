"""Adapt the legacy table (whole-minute durations, string batch dates) to the live schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.functions.aggregates import evaluate_once, row_count
from driftload.functions.dates import parse_ver_date, ver_date_error


def with_partition_date(legacy_df: DataFrame) -> DataFrame:
    """Add `partition_date` parsed from `ver_date`, or null if it is invalid."""
    return legacy_df.withColumn(
        "partition_date", evaluate_once(parse_ver_date(F.col("ver_date")))
    )


def batch_date_report(legacy_df: DataFrame) -> DataFrame:
    """Return each distinct `ver_date` with its parsed date or parse `error`, and its row count."""
    counts = with_partition_date(
        legacy_df.groupBy("ver_date").agg(row_count().alias("row_count"))
    )
    error = ver_date_error(F.col("ver_date")).alias("error")
    return counts.select("ver_date", "partition_date", error, "row_count")


def union_legacy_and_live(legacy_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Union the legacy and live tables, tagging each row with its `origin`.

    Parquet cannot read an integer column as a double, so each table is scanned with its own schema
    and the union widens the types.
    """
    tagged_live_df = live_df.select(F.lit("live").alias("origin"), "*")
    tagged_legacy_df = (
        with_partition_date(legacy_df)
        .drop("ver_date")
        .withColumn("origin", F.lit("legacy"))
    )
    return tagged_live_df.unionByName(tagged_legacy_df, allowMissingColumns=True)
