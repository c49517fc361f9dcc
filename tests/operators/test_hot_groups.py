"""Check operators that must spread hot groups across tasks against brute-force results."""

from collections import Counter
from random import Random
from statistics import median
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from driftload.control import create_local_df
from driftload.operators import medians
from driftload.operators.components import find_connected_components
from driftload.operators.medians import exact_medians
from driftload.operators.skew import find_hot_keys, salted_join
from driftload.session import session_settings
from tests.feed import collect_multiset, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys: 50% of rows are identical and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 5 > 0, F.col("id") % 1000)
    return spark.range(0, 400_000, 1, 32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(500).select(
        (F.col("id") % 400).cast("int").alias("key"), "id"
    )

    def collect_row_counts(df):
        return collect_multiset(df.groupBy(*df.columns).count())

    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    assert collect_row_counts(salted_df) == collect_row_counts(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, skewed):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    assert len(find_hot_keys(skewed, ["key"])) == 2
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed, spark.range(1000).toDF("key"), ["key"], "inner")
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < sum(partition_sizes) / 5


@pytest.mark.parametrize("bits", [3, 17, 63])
def test_medians_are_exact(spark, bits):
    rng = Random(bits)
    groups = {
        name: [rng.getrandbits(rng.randint(1, bits)) for _ in range(size)]
        for name, size in (("one", 1), ("two", 2), ("odd", 301), (None, 500))
    }
    groups |= {"equal": [2**bits - 1] * 4, "apart": [0, 0, 2**bits - 1, 2**bits - 1]}
    rows = [
        (name, *pair)
        for name, group in groups.items()
        for pair in Counter(group).items()
    ]
    weighted_df = create_local_df(
        spark, rows, "name string, value bigint, weight bigint"
    )
    expected = {name: float(median(group)) for name, group in groups.items()}
    assert dict(exact_medians(weighted_df, ["name"]).collect()) == expected


def test_medians_are_exact_at_bucket_boundaries(spark):
    pairs = [(low, 2**bits) for bits in range(1, 63) for low in (0, 2**bits - 1)]
    rows = [
        (group_id, value, 3) for group_id, pair in enumerate(pairs) for value in pair
    ]
    weighted_df = create_local_df(
        spark, rows, "number int, value bigint, weight bigint"
    )
    assert values(exact_medians(weighted_df, ["number"])) == list(
        enumerate(map(median, pairs))
    )


def test_medians_prune_rows_from_later_passes_despite_outlier(spark):
    rows = [("all", value, 1) for value in (*range(10_000), 2**60)]
    weighted_df = create_local_df(
        spark, rows, "name string, value bigint, weight bigint"
    )
    with patch.object(medians, "_narrow", wraps=medians._narrow) as narrow_spy:
        assert values(exact_medians(weighted_df, ["name"])) == [("all", 5000.0)]
    assert (
        sum(call.args[0].count() for call in narrow_spy.call_args_list) < len(rows) / 10
    )


def test_connected_components_match_naive_union_find(spark):
    rng = Random(0)
    path = rng.sample(range(1000, 1100), 100)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [*zip(path, path[1:], strict=False), (500, 500)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(group)) for node, group in components.items() if node > min(group)
    )
    assert (
        values(find_connected_components(create_local_df(spark, edges, "a int, b int")))
        == expected
    )


def test_star_graph_forms_single_component(spark):
    roots_df = find_connected_components(
        spark.range(60_000).select("id", F.lit(30_000).alias("hub"))
    )
    assert values(roots_df.groupBy("root").count()) == [(0, 59_999)]
