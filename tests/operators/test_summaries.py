"""Check summaries against brute-force results and verify their shuffles. All data is synthetic."""

import re
from collections import Counter, defaultdict
from datetime import date
from random import Random
from statistics import median

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from driftload.operators.summaries import (
    SORT_AGGREGATE_CONF,
    category_month_totals,
    channel_daily_summary,
)
from driftload.session import session_settings
from tests.feed import Listing, collect_multiset, jan, make_listings, values
from tests.queries.test_plans import explain_plan, count_shuffles


def make_edge_case_listings(count):
    """Generate rows with nulls, empty strings and negative counts, duplicating every third row."""
    rng = Random(count)

    def generate_metric():
        return rng.choice([None, -1, 0, rng.getrandbits(8), rng.getrandbits(40)])

    rows = [
        Listing(
            title=rng.choice([None, "", "a", "A", "a ", str(rng.randrange(50))]),
            views=generate_metric(),
            channel=rng.choice([None, "", "c", "C", str(rng.randrange(50))]),
            subscribers=generate_metric(),
            likes=generate_metric(),
            category=rng.choice([None, "", "Music", "News"]),
            day=rng.choice([None, jan(1), jan(31), date(2024, 2, 1), date(2025, 1, 9)]),
        )
        for _ in range(count)
    ]
    return rows + rows[::3]


def known(figures):
    return [value for value in figures if value is not None and value >= 0]


@pytest.mark.parametrize("count", [0, 12, 600])
def test_monthly_totals_handle_edge_case_rows(spark, count):
    rows = make_edge_case_listings(count)
    groups = defaultdict(list)
    for row in (row for row in rows if row.day):
        month = row.day.replace(day=1)
        groups["month_category", month, row.category].append(row)
        groups["month", month, None].append(row)
        groups["category", None, row.category].append(row)
        groups["all", None, None].append(row)
    expected = Counter()
    for key, group in groups.items():
        videos = {
            (row.channel, row.title)
            for row in group
            if None not in (row.channel, row.title)
        }
        channels = {row.channel for row in group} - {None}
        views = known(row.views for row in group)
        expected[
            *key,
            len(group),
            len(videos),
            len(channels),
            median(views) if views else None,
        ] = 1
    assert (
        collect_multiset(category_month_totals(make_listings(spark, *rows))) == expected
    )


def test_monthly_totals_do_not_shuffle_titles_and_channels_per_grain(spark):
    totals_df = category_month_totals(make_listings(spark, Listing(), Listing("b")))
    keys = re.findall(r"Exchange hashpartitioning\((.*)\)", explain_plan(totals_df))
    assert keys and not [
        key for key in keys if "grain" in key and "channel_name" in key
    ]


@pytest.mark.parametrize("settings", [{}, SORT_AGGREGATE_CONF])
@pytest.mark.parametrize("count", [0, 600])
def test_channel_summary_handles_edge_case_rows(spark, count, settings):
    rows = make_edge_case_listings(count)
    groups = defaultdict(lambda: defaultdict(list))
    for row in (row for row in rows if None not in (row.day, row.channel, row.title)):
        groups[row.day, row.channel][row.title].append(
            (row.views, row.likes, row.subscribers)
        )
    expected = Counter()
    for key, rows_by_title in groups.items():
        videos = [
            [
                max(known(metrics), default=None)
                for metrics in zip(*video_rows, strict=True)
            ]
            for video_rows in rows_by_title.values()
        ]
        views, likes, subscribers = map(known, zip(*videos, strict=True))
        totals = [sum(metrics) if metrics else None for metrics in (views, likes)]
        rated_videos = [video for video in videos if None not in video[:2]]
        rated_views = sum(video[0] for video in rated_videos)
        like_rate = (
            sum(video[1] for video in rated_videos) / rated_views
            if rated_views
            else None
        )
        expected[
            *key, len(videos), *totals, max(subscribers, default=None), like_rate
        ] = 1
    with session_settings(spark, settings):
        assert (
            collect_multiset(channel_daily_summary(make_listings(spark, *rows)))
            == expected
        )


def test_channel_summary_raises_on_64_bit_overflow(spark):
    df = make_listings(spark, *[Listing(title, 2**62, likes=None) for title in "ab"])
    with (
        session_settings(spark, SORT_AGGREGATE_CONF),
        pytest.raises(PySparkException, match="64 bit"),
    ):
        channel_daily_summary(df).collect()


def test_channel_summary_uses_one_shuffle_one_sort_and_no_hash_aggregate(spark):
    with session_settings(spark, SORT_AGGREGATE_CONF):
        summary_df = channel_daily_summary(
            make_listings(spark, Listing(), Listing("b"))
        )
        assert (
            count_shuffles(summary_df) == explain_plan(summary_df).count("Sort [") == 1
        )
        assert "HashAggregate" not in explain_plan(summary_df)


def test_channel_summary_partitions_skewed_channel_day_by_video(spark):
    numbered_df = spark.range(200_000).crossJoin(
        make_listings(spark, Listing(channel="big"))
    )
    skewed_df = numbered_df.withColumn(
        "video_title", (F.col("id") % 50_000).cast("string")
    ).drop("id")
    other_df = make_listings(spark, Listing(), Listing(channel="big", day=jan(2)))
    summary_df = channel_daily_summary(skewed_df.unionByName(other_df))
    assert re.search(
        r"Exchange hashpartitioning\([^)]*video_title", explain_plan(summary_df)
    )
    assert values(summary_df) == [
        (jan(1), "big", 50_000, 500_000, 50_000, 100, 0.1),
        (jan(1), "c", 1, 10, 1, 100, 0.1),
        (jan(2), "big", 1, 10, 1, 100, 0.1),
    ]
