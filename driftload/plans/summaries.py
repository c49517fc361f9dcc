"""Summary tables that are refreshed incrementally, a few days at a time."""

from pyspark.sql import DataFrame

from driftload.operators.sketches import build_daily_distinct_sketches
from driftload.sinks.table import PublishedTable


def refresh_daily_sketches(df: DataFrame, table: PublishedTable) -> None:
    """Upsert distinct-count sketches for the days in `df`, keeping those of all other days.

    Each day is a single row of about 30 KB, so the table does not need partitioning.
    """
    sketches_df = build_daily_distinct_sketches(df)
    if table.exists():
        sketches_df = sketches_df.unionByName(
            table.read().join(sketches_df, "partition_date", "left_anti")
        )
    table.replace(sketches_df)
