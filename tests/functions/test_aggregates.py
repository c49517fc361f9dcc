import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from driftload.control import create_local_df
from driftload.functions.aggregates import checked_sum, max_row_per_group, multiset_hash
from driftload.session import session_settings
from tests.feed import values


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_sum_raises_on_64_bit_overflow(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        total_df = spark.range(2).agg(checked_sum(F.lit(2**62)))
        with pytest.raises(PySparkException, match="64 bits"):
            total_df.collect()


def test_checked_sum_allows_intermediate_overflow(spark):
    max_long = 2**63 - 1
    df = create_local_df(
        spark, [(max_long,), (1,), (-1,), (None,)], "views bigint"
    ).coalesce(1)
    assert df.agg(checked_sum(F.col("views"))).first()[0] == max_long


def test_multiset_hash_ignores_row_order_but_not_duplicates_or_null_position(spark):
    groups = {
        "base": [(1, None), (2, 2)],
        "reordered": [(2, 2), (1, None)],
        "repeated": [(1, None), (2, 2), (2, 2), (2, 2)],
        "shifted": [(None, 1), (2, 2)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    grouped = create_local_df(spark, rows, "name string, a int, b int").groupBy("name")
    hashes = dict(grouped.agg(multiset_hash(F.col("a"), F.col("b"))).collect())
    assert hashes["base"] == hashes["reordered"]
    assert len(set(hashes.values())) == 3


def test_max_row_per_group_returns_full_row_and_breaks_ties(spark):
    rows = [("x", 1, None), (None, 1, 5), ("a", 2, 1), ("b", 2, 1), ("z", None, None)]
    df = create_local_df(spark, rows, "other string, key int, rank int")
    max_rows = values(max_row_per_group(df, ["key"], ["rank"]))
    assert max_rows == [(None, 1, 5), ("b", 2, 1), ("z", None, None)]
