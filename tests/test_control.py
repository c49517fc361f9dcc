import pytest

from driftload import control
from driftload.control import (
    is_in,
    in_covering_ranges,
    join_by_id,
    create_local_df,
    cache_small_table,
)
from tests.feed import collect_multiset, jan, values


def test_cached_small_table_is_local_and_not_recomputed(spark):
    cached_df = cache_small_table(
        spark.range(5).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id")
    )
    assert cached_df.isLocal()
    assert collect_multiset(cached_df) == collect_multiset(cached_df.select("*"))


@pytest.mark.parametrize(
    ("ids", "scanned"),
    [
        ([], []),
        ([1, 3, 8], [1, 3, 8]),
        ([1, 3, 9, 20, 21, 23], [1, 2, 3, 9, 20, 21, 22, 23]),
    ],
)
def test_range_filter_covers_ids_and_join_matches_exactly(
    spark, monkeypatch, ids, scanned
):
    monkeypatch.setattr(control, "MAX_ID_RANGES", 3)
    df = spark.range(30)
    assert values(df.where(in_covering_ranges("id", ids)), "id") == scanned
    assert (
        values(
            join_by_id(df, create_local_df(spark, zip(ids), "id bigint"), "id"), "id"
        )
        == ids
    )


def test_range_filter_for_large_id_list_is_compact_and_selective(spark, tmp_path):
    ids = [*range(0, 100_000, 2), *range(900_000, 1_000_000, 2)]
    spark.range(1_000_000).write.parquet(str(tmp_path / "rows"))
    predicate = in_covering_ranges("id", ids)
    assert len(str(predicate)) < 10_000
    assert (
        len(ids)
        <= spark.read.parquet(str(tmp_path / "rows")).where(predicate).count()
        < 200_000
    )


@pytest.mark.parametrize("wanted", [[], [None], [jan(1)], [None, jan(2)]])
def test_is_in_and_its_negation_are_null_safe_complements(spark, wanted):
    days = [None, jan(1), jan(2)]
    df = create_local_df(spark, zip(days), "day date")
    predicate = is_in("day", wanted)
    assert values(df.where(predicate), "day") == wanted
    assert values(df.where(~predicate), "day") == [
        day for day in days if day not in wanted
    ]
