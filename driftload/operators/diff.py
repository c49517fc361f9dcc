"""Compare two tables as multisets."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = "missing"
UNEXPECTED = "unexpected"


def diff_rows(
    expected: DataFrame,
    actual: DataFrame,
    ignore_cols: Collection[str] = ("processed_at",),
) -> DataFrame:
    """Return the distinct rows whose counts differ, with `side` and the difference as `row_count`.

    Null equals null and NaN equals NaN. Both sides are aggregated in one signed count, so there is
    a single shuffle and duplicates are combined map-side.
    """
    columns = [name for name in expected.columns if name not in ignore_cols]
    signed = expected.select(*columns, F.lit(1).alias("_sign")).unionByName(
        actual.select(*columns, F.lit(-1).alias("_sign"))
    )
    count_diff = F.col("_balance")
    return (
        signed.groupBy(*columns)
        .agg(F.sum("_sign").alias("_balance"))
        .where(count_diff != 0)
        .select(
            *columns,
            F.when(count_diff > 0, MISSING).otherwise(UNEXPECTED).alias("side"),
            F.abs(count_diff).alias("row_count"),
        )
    )
