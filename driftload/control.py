"""Helpers for control tables: the files, runs and dates that drive jobs over large tables.

Control tables bounded by the number of dates are held in memory. All others are materialized, and
Spark uses their size in storage to decide whether to broadcast them.
"""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from heapq import nlargest
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftload.catalog import quoted_name

MAX_ID_RANGES = 128


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local DataFrame that has a known size and needs no Python worker to scan."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def cache_small_table(df: DataFrame) -> DataFrame:
    """Collect a table with a small, fixed number of rows per date into a local DataFrame.

    Use `materialize` instead if the row count grows with data volume.
    """
    if df.isLocal():
        return df
    return create_local_df(df.sparkSession, df.collect(), df.schema)


def distinct_days(frame: DataFrame, name: str = "partition_date") -> list[date]:
    """Return a column's sorted, distinct non-null dates. Low cardinality makes collecting safe."""
    dates_df = frame.select(name) if frame.isLocal() else frame.select(name).distinct()
    return sorted({day for (day,) in dates_df.collect()} - {None})


def is_in(name: str, values: Collection[date | int | None]) -> Column:
    """Build an IN predicate for dates or ids that is never null and supports scan pruning.

    The predicate is built as SQL because `isin` makes one JVM call per value.
    """
    column = quoted_name(name)
    non_null = sorted(set(values) - {None})
    literals = ", ".join(
        f"DATE'{v}'" if isinstance(v, date) else f"{v:d}" for v in non_null
    )
    predicate = (
        f"{column} IS NOT NULL AND {column} IN ({literals})" if non_null else "false"
    )
    return F.expr(f"{column} IS NULL OR {predicate}" if None in values else predicate)


def collect_ids(control_df: DataFrame, key: str) -> list[int]:
    """Collect the sorted, distinct non-null ids of the files or runs to read.

    The ids use less driver memory than the metadata Spark already keeps for each input file.
    """
    return sorted({value for (value,) in control_df.select(key).collect()} - {None})


def in_covering_ranges(name: str, ids: Sequence[int]) -> Column:
    """Build a bounded-size scan filter that covers the sorted `ids` with minimal false positives.

    Ranges are split at the largest gaps, so the filter is exact for up to `MAX_ID_RANGES` ids.
    """
    splits = nlargest(
        MAX_ID_RANGES - 1, range(1, len(ids)), key=lambda i: ids[i] - ids[i - 1]
    )
    bounds = sorted({0, *splits, len(ids)})
    ranges = [(ids[start], ids[end - 1]) for start, end in pairwise(bounds)]
    column = quoted_name(name)
    range_clauses = (
        f"{column} >= {low:d} AND {column} <= {high:d}"
        for low, high in ranges
        if low < high
    )
    single_id_filter = is_in(name, [low for low, high in ranges if low == high])
    return single_id_filter | F.expr(" OR ".join(range_clauses) or "false")


def join_by_id(rows: DataFrame, control_df: DataFrame, key: str) -> DataFrame:
    """Inner-join `rows` to a cached or materialized control table, pruning the scan by id range."""
    return rows.where(in_covering_ranges(key, collect_ids(control_df, key))).join(
        control_df, key
    )
