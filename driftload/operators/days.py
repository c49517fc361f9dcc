"""Look up the previous partition date that has data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_previous_dates(df: DataFrame, *key_cols: str) -> DataFrame:
    """Pair each distinct `partition_date` with the previous one (or null), per key or globally.

    Each key's dates are deduplicated into a set before the shuffle, bounded by the number of days.
    """
    dates = df.groupBy(*key_cols).agg(
        F.sort_array(F.collect_set("partition_date")).alias("dates")
    )
    exploded = dates.select("*", F.posexplode("dates").alias("place", "partition_date"))
    previous_date = F.get("dates", F.col("place") - 1).alias("previous_date")
    return exploded.select(*key_cols, "partition_date", previous_date)
