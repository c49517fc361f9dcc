"""Shared filtering, grouping and aggregation helpers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.catalog import quoted_name


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this keeps NaN and is pushed down."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def evaluate_once(expr: Column) -> Column:
    """Wrap a costly expression in a one-row generator so Spark does not inline it into filters."""
    return F.explode(F.array(expr))


def row_count() -> Column:
    return F.count(F.lit(1))


def row_hash(df: DataFrame) -> Column:
    """Hash rows to distribute them evenly. Excludes map columns, which Spark cannot hash."""
    return F.xxhash64(
        *(quoted_name(name) for name, dtype in df.dtypes if "map<" not in dtype)
    )


def checked_sum(column: Column) -> Column:
    """Sum a column, failing if and only if the total overflows 64 bits, regardless of ANSI mode."""
    total = F.sum(column.cast("decimal(28,0)"))
    as_long = total.try_cast("bigint")
    overflowed = as_long.isNull() & total.isNotNull()
    return F.when(overflowed, F.raise_error("a sum does not fit in 64 bits")).otherwise(
        as_long
    )


def multiset_hash(*columns: Column) -> Column:
    """Compute an order-independent checksum of a group's rows, including duplicates."""
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    null_flags = [column.isNull() for column in columns]
    return F.sum(F.xxhash64(*columns, *null_flags).cast("decimal(28,0)"))


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row that sorts last by `order_by` in each group, with `extra_aggs` appended.

    Nulls sort first and the remaining columns break ties, so task retries are deterministic.
    Unlike a window, the aggregate reduces a skewed key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"), *extra_aggs
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return grouped_df.select(*columns, *grouped_df.columns[len(keys) + 1 :])
