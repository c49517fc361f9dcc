"""Check that approximate and nondeterministic results stay within their guaranteed bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from random import Random

import pytest

from driftload.operators.saved_queries import preview
from driftload.operators.sketches import (
    estimate_column_quantiles,
    estimate_distinct_counts,
)
from driftload.plans.summaries import refresh_daily_sketches
from tests.feed import Listing, collect_multiset, jan, make_listings
from tests.odd_tables import LISTINGS

FEBRUARY = date(2024, 2, 1)


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    random_rows = [
        Listing(
            title=str(rng.randrange(40)),
            views=rng.getrandbits(rng.randint(1, 63)),
            channel=str(rng.randrange(2000)),
            subscribers=None,
            likes=rng.choice([None, -1, 0, 5]),
            day=rng.choice([jan(30), jan(31), FEBRUARY]),
        )
        for _ in range(60_000)
    ]
    return random_rows + LISTINGS


def test_estimates_distinct_counts_from_incrementally_refreshed_sketches(
    spark, warehouse, rows
):
    table = warehouse.table("sketches", partition_by=None)
    stale_rows = [Listing(channel=str(i), day=jan(1)) for i in range(50)]
    february_rows = [row for row in rows if row.day == FEBRUARY]
    for batch in (
        stale_rows + february_rows,
        [row for row in rows if row.day != FEBRUARY],
    ):
        refresh_daily_sketches(make_listings(spark, *batch), table)
    pairs_by_period = defaultdict(set)
    for row in rows:
        if row.day and row.channel is not None:
            for period in (
                ("day", row.day),
                ("month", row.day.replace(day=1)),
                ("all", None),
            ):
                pairs_by_period[period].add((row.channel, row.title))
    estimates = {
        row[:2]: row[2:] for row in estimate_distinct_counts(table.read()).collect()
    }
    assert estimates.keys() == pairs_by_period.keys()
    for period, pairs in pairs_by_period.items():
        exact_counts = sum(title is not None for _, title in pairs), len(dict(pairs))
        assert estimates[period] == pytest.approx(exact_counts, rel=0.03)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, rows):
    groups = defaultdict(list)
    for row in rows:
        metrics = {
            "views": row.views,
            "likes": row.likes,
            "channel_subscribers": row.subscribers,
        }
        for column, count in metrics.items():
            if count is not None:
                groups[row.day, column].append(count)
    actual = estimate_column_quantiles(make_listings(spark, *rows)).collect()
    assert {row[:3] for row in actual} == {
        (*key, pct) for key in groups for pct in (50, 90, 99)
    }
    for day, column, pct, count, estimate in actual:
        sorted_values = sorted(groups[day, column])
        assert count == len(sorted_values) and estimate in sorted_values
        assert bisect_left(sorted_values, estimate) <= (pct / 100 + 0.005) * count + 1
        assert bisect_right(sorted_values, estimate) >= (pct / 100 - 0.005) * count - 1


@pytest.mark.parametrize("size", [3, 30])
def test_preview_returns_up_to_ten_input_rows(spark, rows, size):
    df = make_listings(spark, *rows[:size])
    preview_rows = collect_multiset(preview(df))
    assert preview_rows.total() == min(size, 10) and preview_rows <= collect_multiset(
        df
    )
