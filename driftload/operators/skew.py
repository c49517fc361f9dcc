"""Lookup joins for data with arbitrarily skewed join keys.

Adaptive query execution splits a hot key only if both sides of a join come directly from a shuffle.
A lookup table is usually aggregated on the join key, so it does not qualify and one task would get
all of the key's rows. This module salts hot keys instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from driftload.control import create_local_df
from driftload.functions.aggregates import row_count, row_hash

# Target rows per salt. A key is hot once it has at least twice this many rows.
ROWS_PER_SALT = 10_000
MAX_SALTS = 20_000
# Any key outside the top 1,000 holds under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000
# Fraction of rows sampled to estimate key frequencies. Affects performance, never the result.
SAMPLE_FRACTION = 0.002


def find_hot_keys(df: DataFrame, key_columns: Sequence[str]) -> list[Row]:
    """Return the hash of each hot key and the number of salts it needs."""
    num_salts = F.least(
        F.floor(row_count() / SAMPLE_FRACTION / ROWS_PER_SALT), F.lit(MAX_SALTS)
    )
    return (
        df.select(*key_columns)
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64(*key_columns).alias("hash"))
        .agg(num_salts.alias("salts"))
        .where(F.col("salts") > 1)
        .orderBy(F.desc("salts"))
        .take(MAX_HOT_KEYS)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hot_keys: Sequence[Row] | None = None,
) -> DataFrame:
    """Join `df` (inner, left, semi or anti) to a lookup table of any size with few rows per key.

    A hot key's rows are distributed across its salts, and its lookup rows are replicated to each.
    The salt is derived from a row's values and input partition, so duplicate rows also spread out
    and task retries are deterministic. Pass precomputed `hot_keys` to skip sampling.
    """
    hot_keys = find_hot_keys(df, join_keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.join(lookup_df, list(join_keys), how)
    salt_counts_df = F.broadcast(
        create_local_df(df.sparkSession, hot_keys, "_hash bigint, _salts bigint")
    )
    key_hash = F.xxhash64(
        *[F.col(name).cast(df.schema[name].dataType) for name in join_keys]
    )
    is_hot = key_hash == F.col("_hash")
    num_salts = F.coalesce("_salts", F.lit(1))
    salt_hash = F.xxhash64(F.spark_partition_id(), row_hash(df))
    salted_df = df.join(salt_counts_df, is_hot, "left").select(
        *df.columns,
        F.when(num_salts > 1, F.pmod(salt_hash, num_salts)).otherwise(0).alias("_salt"),
    )
    replicated_lookup_df = lookup_df.join(salt_counts_df, is_hot, "left").select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
