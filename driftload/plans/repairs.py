"""Table repairs that need no raw files. Each overwrites only the partitions it changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.control import is_in
from driftload.errors import SchemaMismatchError
from driftload.functions.aggregates import all_not_null
from driftload.operators.evolution import backfill_column
from driftload.operators.merging import LISTING_KEY, deduplicate
from driftload.schema import VIDEO_KEY, get_source_schema
from driftload.sinks.table import PartitionValue, PublishedTable


def deduplicate_listings(table: PublishedTable) -> list[PartitionValue]:
    """Deduplicate to one row per video and day, and return the dates that had duplicates."""
    key_counts_df = (
        table.read().where(all_not_null(*LISTING_KEY)).groupBy(*LISTING_KEY).count()
    )
    affected_days = _collect_partition_dates(key_counts_df.where(F.col("count") > 1))
    if affected_days:
        affected_df = table.read().where(is_in("partition_date", affected_days))
        table.replace_partitions(deduplicate(affected_df).drop("copies"))
    return affected_days


def backfill_table_column(table: PublishedTable, column: str) -> list[PartitionValue]:
    """Fill a column's nulls from other rows of the same video, and return the dates changed."""
    if column in VIDEO_KEY or column not in get_source_schema(table.schema()).names:
        raise SchemaMismatchError(
            f"{column!r} is not a source column that can be filled"
        )
    df = table.read()
    partition_has_nulls = is_in(
        "partition_date", _collect_partition_dates(df.where(~all_not_null(column)))
    )
    staged = table.stage(
        backfill_column(df, column, "_is_filled").where(partition_has_nulls)
    )
    affected_days = _collect_partition_dates(staged.read().where("_is_filled"))
    table.replace_partitions(staged.only(affected_days))
    return affected_days


def _collect_partition_dates(df: DataFrame) -> list[PartitionValue]:
    """Collect distinct partition dates, including null. The result is small: one value per day."""
    return [day for (day,) in df.select("partition_date").distinct().collect()]
