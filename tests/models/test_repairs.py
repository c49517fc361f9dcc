from math import isfinite
from random import Random

import numpy as np
import pytest

from driftload.models.damage import score_corrupt_rows
from driftload.models.likes import impute_likes
from tests.feed import Listing, jan, make_listings, values
from tests.odd_tables import LISTINGS

# Synthetic corruptions that simulate errors caused by loading columns by position.
ROW_CORRUPTIONS = {
    "swapped": lambda row: row._replace(views=row.likes, likes=row.views),
    "inflated": lambda row: row._replace(views=row.views * 1000),
    "seconds": lambda row: row._replace(minutes=row.minutes * 60),
    "shifted": lambda row: row._replace(
        views=None, channel=str(row.views), subscribers=None
    ),
}


def test_imputed_likes_match_least_squares_reference(spark):
    counts = np.random.default_rng(0).integers(0, 10**6, (50, 3))
    train_rows = [
        Listing(views=v, subscribers=s, likes=likes) for v, s, likes in counts.tolist()
    ]
    rows_to_impute = [Listing(views=0, likes=None), Listing(views=2**40, likes=-1)]
    invalid_rows = [
        Listing(views=-1, likes=10**9),
        Listing(subscribers=None, likes=None),
    ]
    design_matrix = np.column_stack([np.ones(50), np.log1p(counts[:, :2])])
    weights = np.linalg.lstsq(design_matrix, np.log1p(counts[:, 2]))[0]
    expected = {
        row.views: np.expm1(weights @ [1, *np.log1p([row.views, row.subscribers])])
        for row in rows_to_impute
    }
    imputed_df = impute_likes(
        make_listings(spark, *train_rows, *rows_to_impute, *invalid_rows)
    )
    assert dict(values(imputed_df, "views", "estimated_likes")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("subscribers", [lambda views: 7, lambda views: views])
def test_imputed_likes_are_null_when_design_matrix_is_rank_deficient(
    spark, subscribers
):
    train_rows = [
        Listing(views=views, subscribers=subscribers(views)) for views in range(20)
    ]
    imputed_df = impute_likes(make_listings(spark, *train_rows, Listing(likes=None)))
    assert values(imputed_df, "estimated_likes") == [None]


def test_flags_corrupted_rows_but_not_valid_rows(spark):
    rng = Random(0)
    rows = []
    for video in range(200):
        views = int(10 ** rng.uniform(3, 6))
        minutes = rng.uniform(3, 60)
        subscribers = int(views * rng.lognormvariate(0, 1))
        like_rate = rng.uniform(0.01, 0.05)
        for day in range(1, 11):
            views = int(views * rng.uniform(1, 1.2))
            fields = views, "c", subscribers, int(views * like_rate), minutes
            row = Listing(f"clip {video}", *fields, day=jan(day), processed_at="sound")
            if day == 5 and video < 40:
                corruption_type = list(ROW_CORRUPTIONS)[video % len(ROW_CORRUPTIONS)]
                row = ROW_CORRUPTIONS[corruption_type](row)._replace(
                    processed_at=corruption_type
                )
            rows.append(row)
    zero_views_row = Listing("unwatched", views=0, likes=0, processed_at="sound")
    rows += [
        zero_views_row,
        zero_views_row._replace(views=9000, likes=300, day=jan(30)),
    ]
    scored = score_corrupt_rows(make_listings(spark, *rows, *LISTINGS)).collect()
    assert len(scored) == len(rows) + len(LISTINGS)
    assert all(isfinite(row.damage_score) for row in scored)
    assert all(row.is_suspect for row in scored if row.processed_at in ROW_CORRUPTIONS)
    assert not any(row.is_suspect for row in scored if row.processed_at == "sound")
    signals = {row.main_signal for row in scored if row.processed_at == "seconds"}
    assert signals == {"video_duration_minutes_jump"}
