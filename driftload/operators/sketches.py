"""Approximate aggregates from fixed-size sketches, for loads too large for exact daily counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions.aggregates import all_not_null
from driftload.schema import COUNT_COLUMNS, VIDEO_KEY

# 2^14 HyperLogLog registers: 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size retains about 12,000 values, with a rank error below 0.1%.
KLL_SIZE = 4096


def build_daily_distinct_sketches(df: DataFrame) -> DataFrame:
    """Return one row per day with mergeable HyperLogLog sketches of its videos and channels."""
    has_channel = F.col("channel_name").isNotNull()
    # Hash the names first because the sketch ignores empty strings.
    video_hash = F.when(
        has_channel & F.col("video_title").isNotNull(), F.xxhash64(*VIDEO_KEY)
    )
    channel_hash = F.when(has_channel, F.xxhash64("channel_name"))
    return (
        df.where(all_not_null("partition_date"))
        .groupBy("partition_date")
        .agg(
            F.hll_sketch_agg(video_hash, HLL_PRECISION).alias("videos"),
            F.hll_sketch_agg(channel_hash, HLL_PRECISION).alias("channels"),
        )
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels per day, per month and overall from daily sketches."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("video_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("channels")).alias("channel_estimate"),
    ]
    day = F.col("partition_date")
    periods = F.stack(
        F.lit(2), F.lit("day"), day, F.lit("month"), F.trunc(day, "month")
    )
    by_period_df = (
        sketches_df.select(periods.alias("grain", "period_start"), "videos", "channels")
        .groupBy("grain", "period_start")
        .agg(*estimates)
    )
    overall_df = sketches_df.agg(*estimates).withColumn("grain", F.lit("all"))
    return by_period_df.unionByName(overall_df, allowMissingColumns=True)


def estimate_column_quantiles(
    df: DataFrame,
    columns: Sequence[str] = COUNT_COLUMNS,
    percent_levels: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of each count column per date.

    A KLL sketch preserves 64-bit values, whereas `percentile_approx` converts them to doubles, so
    every estimate is a value present in the data.
    """
    ranks = F.lit([level / 100 for level in percent_levels])

    def summarize_column(name: str) -> Column:
        estimates = F.kll_sketch_get_quantile_bigint(
            F.kll_sketch_agg_bigint(name, KLL_SIZE), ranks
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.when(F.count(name) > 0, estimates).alias("estimates"),
        )

    level = F.get(F.lit(list(percent_levels)), "place").alias("percent_level")
    return (
        df.groupBy("partition_date")
        .agg(F.array(*map(summarize_column, columns)).alias("summaries"))
        .select("partition_date", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .select("partition_date", "column_name", level, "value_count", "estimate")
    )
