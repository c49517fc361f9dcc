"""Check reports on the published table against hand-computed or brute-force results."""

from collections import defaultdict
from random import Random

from driftload.operators.identity import channel_rename_groups, retitle_chains
from driftload.operators.monitoring import value_drift, volume_anomalies
from driftload.operators.saved_queries import (
    count_by_date,
    top_videos_per_date_category,
)
from driftload.operators.trends import (
    daily_video_churn,
    daily_view_growth,
    build_subscriber_history,
)
from tests.feed import Listing, jan, make_listings, values


def listed(title, *days, **overrides):
    return [Listing(title, day=jan(day), **overrides) for day in days]


def test_count_by_date_sorts_descending_with_nulls_last(spark):
    df = make_listings(spark, Listing(day=None), *listed("a", 1, 2, 2))
    assert count_by_date(df).collect() == [("20240102", 2), ("20240101", 1), (None, 1)]


def test_top_videos_handles_ties_and_repeated_top_video(spark):
    rng = Random(0)
    rows = [
        Listing(
            str(rng.randrange(300)), rng.randrange(-5, upper_bound), category=category
        )
        for category, upper_bound in ((None, 1000), ("tied", -3))
        for _ in range(1000)
    ]
    rows += [Listing("hot", views, category=None) for views in range(5000, 6000)]
    rows += listed("alone", 1, category="small")
    max_views = defaultdict(dict)
    for row in sorted(rows, key=lambda row: (-row.views, row.title)):
        max_views[row.category].setdefault(row.title, row.views)
    expected = {
        (jan(1), category, rank, title, "c", views)
        for category, videos in max_views.items()
        for rank, (title, views) in enumerate(list(videos.items())[:10], start=1)
    }
    assert (
        set(values(top_videos_per_date_category(make_listings(spark, *rows))))
        == expected
    )


def test_view_growth_is_averaged_over_days_between_listings(spark):
    snapshots = [(1, 10), (2, -1), (5, 20), (5, 30), (6, 25)]
    df = make_listings(
        spark, *[Listing(views=views, day=jan(day)) for day, views in snapshots]
    )
    growth = values(
        daily_view_growth(df), "partition_date", "views_gained", "views_per_day"
    )
    assert growth == [(jan(1), None, None), (jan(5), 20, 5.0), (jan(6), -5, -5.0)]


def test_churn_counts_new_retained_returning_and_dropped_videos(spark):
    df = make_listings(
        spark, *listed("stays", 1, 4, 4, 5), *listed("back", 1, 5), *listed("brief", 4)
    )
    churn = values(daily_video_churn(df))
    assert churn == [(jan(1), 2, 0, 0, 0), (jan(4), 1, 1, 0, 1), (jan(5), 0, 1, 1, 1)]


def test_subscriber_history_starts_new_period_when_count_reverts(spark):
    snapshots = [(1, 5), (2, -1), (3, 5), (4, 4), (4, 6), (9, 5)]
    df = make_listings(
        spark, *[Listing(subscribers=count, day=jan(day)) for day, count in snapshots]
    )
    periods = values(build_subscriber_history(df).drop("channel_name"))
    assert periods == [(jan(1), jan(4), 5), (jan(4), jan(9), 6), (jan(9), None, 5)]


def test_retitle_chain_ends_when_successor_is_ambiguous(spark):
    days = {"a": [1, 2], "b": [3], "c": [4], "d": [5], "e": [5, 6], "f": [7]}
    df = make_listings(
        spark, *[row for title in days for row in listed(title, *days[title])]
    )
    chains = values(retitle_chains(df), "video_title", "original_title", "rename_count")
    assert [f"{root}{count}" for _, root, count in chains] == [
        "a0",
        "a1",
        "a2",
        "d0",
        "e0",
        "e1",
    ]


def test_channel_renames_require_video_shared_by_exactly_two_channels(spark):
    channels = {"first": "cb", "second": "ca", "stock": "cde"}
    rows = [
        Listing(title, channel=channel)
        for title in channels
        for channel in channels[title]
    ]
    groups = values(channel_rename_groups(make_listings(spark, *rows)))
    assert [f"{group}{size}" for _, group, size in groups] == [
        "a3",
        "a3",
        "a3",
        "d1",
        "e1",
    ]


def test_volume_anomalies_use_preceding_loaded_days_as_baseline(spark):
    counts = {1: 4, 2: 6, 4: 2, 5: 7}
    df = make_listings(
        spark, *[Listing(day=jan(day)) for day in counts for _ in range(counts[day])]
    )
    assert [row[2:] for row in values(volume_anomalies(df))] == [
        (None, "unknown"),
        (4.0, "ok"),
        (5.0, "missing"),
        (5.0, "low"),
        (4.0, "high"),
    ]


def test_value_drift_detects_swapped_columns(spark):
    normal = listed("a", 1, 3, 3, 3, views=5000, likes=50)
    swapped = listed("b", 3, views=50, likes=5000)
    drift_df = value_drift(make_listings(spark, *normal, *swapped)).where(
        "previous_date IS NOT NULL"
    )
    distances = dict(values(drift_df, "column_name", "distance"))
    assert distances == {"views": 0.25, "likes": 0.25, "channel_subscribers": 0.0}
