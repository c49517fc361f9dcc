"""Exact medians for groups of any size.

Spark's `median` collects all of a group's values in one task. This module uses radix selection
instead: each pass counts values per bucket and keeps the buckets containing a median rank. A bucket
contains the values that match `start` in all but their lowest `open_bits` bits.

The first pass buckets each value by its own leading bits, so that a few large outliers do not force
all other values into one bucket. Each later pass splits a bucket into at most 65,536 sub-buckets by
the next 16 bits, so 64-bit values need at most four such passes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.control import is_in
from driftload.scratch import materialize

# Yields at most 960 initial buckets, each spanning at most 1/16 of the magnitude of its values.
LEADING_BITS = 5
BITS_PER_PASS = 16


def exact_medians(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact `median` from rows holding a `value` and its frequency (`weight`).

    Values must be non-negative integers. `value_counts` is scanned once per pass, so it should be
    materialized.
    """
    values = (
        value_counts.select(F.struct(*keys).alias("group"), "value", "weight")
        .withColumn(
            "open_bits", F.greatest(F.length(F.bin("value")) - LEADING_BITS, F.lit(0))
        )
        .withColumn("first_start", _bucket_start())
    )
    targets = materialize(_initial_median_buckets(values))
    is_unresolved = F.col("open_bits") > 0
    while (
        bucket_starts := targets.where(is_unresolved)
        .select("first_start")
        .distinct()
        .collect()
    ):
        candidates = values.where(
            is_in("first_start", [start for (start,) in bucket_starts])
        )
        narrowed_targets = _narrow(candidates, targets.where(is_unresolved))
        targets = materialize(
            targets.where(~is_unresolved).unionByName(narrowed_targets)
        )
    median = F.avg(F.col("start").cast("decimal(20,0)")).cast("double")
    return (
        targets.groupBy("group").agg(median.alias("median")).select("group.*", "median")
    )


def _initial_median_buckets(values: DataFrame) -> DataFrame:
    buckets = values.groupBy("group", "first_start", "open_bits").agg(
        F.sum("weight").alias("weight")
    )
    total = F.sum("weight").over(Window.partitionBy("group"))
    return _select_median_buckets(
        buckets.withColumns(
            {"start": F.col("first_start"), "total": total, "below": F.lit(0)}
        )
    )


def _narrow(values: DataFrame, targets: DataFrame) -> DataFrame:
    buckets = (
        values.drop("open_bits")
        .join(targets, ["group", "first_start"])
        .where(_bucket_start() == F.col("start"))
        .withColumn(
            "open_bits", F.greatest(F.col("open_bits") - BITS_PER_PASS, F.lit(0))
        )
        .withColumn("start", _bucket_start())
        .groupBy(*targets.columns)
        .agg(F.sum("weight").alias("weight"))
    )
    return _select_median_buckets(buckets)


def _select_median_buckets(buckets: DataFrame) -> DataFrame:
    """Select the one or two buckets containing the middle ranks of each group's `total` values.

    On input, `below` is the number of values preceding the parent bucket. On output, it is the
    number preceding the selected sub-bucket.
    """
    running_total = F.sum("weight").over(
        Window.partitionBy("group", "below").orderBy("start")
    )
    ranked_buckets = buckets.withColumn(
        "below", F.col("below") + running_total - F.col("weight")
    )
    median_buckets = ranked_buckets.where(
        "weight > 0 AND total BETWEEN 2 * below AND 2 * (below + weight)"
    )
    return median_buckets.drop("weight")


def _bucket_start() -> Column:
    return F.expr("shiftleft(shiftright(value, open_bits), open_bits)")
