"""Tests for the category and column-matching classifiers, evaluated on held-out data."""

from collections import Counter
from datetime import datetime
from random import Random
from statistics import mean

from pyspark.sql import functions as F

from driftload.models.categories import predict_categories
from driftload.models.column_matching import match_columns, read_matched_rows
from driftload.queries.predictions import (
    category_backfill_model,
    column_matching_model,
    renamed_header_recovery,
)
from driftload.schema import FEED_SCHEMA
from driftload.sources.datasets import read_dataset
from tests.feed import HEADER, Listing, Upload, jan, make_listings, values


def test_category_model_fits_on_training_split_only(spark):
    rows = [
        Listing("guitar solo", category="Music"),
        Listing("guitar solo", category="Art", day=jan(20)),
        Listing("pasta, quick", category="Food"),
        Listing("pasta, quick", category="Other"),
        Listing("filler " * 3000 + "GUITAR", category=None),
        Listing("slow pasta", category="Food", day=jan(20), minutes=float("nan")),
        Listing("solo", category="Never trained", day=jan(20), minutes=None),
        Listing("undated", day=None),
    ]
    result = predict_categories(make_listings(spark, *rows), test_from=jan(20))
    assert values(
        result.rows, "split_name", "known_category", "predicted_category"
    ) == [
        ("test", "Food", "Food"),
        ("test", "Never trained", "Music"),
        ("train", "Food", "Food"),
        ("train", "Music", "Music"),
        ("unlabelled", None, "Music"),
    ]
    assert (result.test_count, result.accuracy) == (2, 0.5)


def test_prediction_is_constant_with_fewer_than_two_training_categories(spark):
    df = make_listings(spark, Listing("a"), Listing("", category=None))
    for test_from, expected in ((jan(2), "Music"), (jan(1), None)):
        result = predict_categories(df, test_from)
        assert values(result.rows, "predicted_category") == [expected] * 2


def test_learns_many_categories_and_respects_max_training_videos(spark):
    rows = [
        Listing(
            f"topic{i} clip{clip}", channel=f"c{i}", category=f"k{i}", day=jan(clip)
        )
        for i in range(100)
        for clip in (1, 2, 3, 20)
    ]
    result = predict_categories(make_listings(spark, *rows), test_from=jan(20))
    assert (result.test_count, result.accuracy) == (100, 1.0)
    capped_result = predict_categories(
        make_listings(spark, *rows), jan(20), max_training_videos=10
    )
    predicted = values(capped_result.rows, "predicted_category")
    assert len(predicted) == 400 and 1 < len(set(predicted)) <= 10


def test_category_model_beats_majority_class_baseline_on_held_out_videos(
    spark, data_root
):
    videos = category_backfill_model(spark, str(data_root / "sf0.1")).collect()
    train_counts = Counter(
        row.known_category for row in videos if row.split_name == "train"
    )
    held_out = [row for row in videos if row.split_name == "test"]
    baseline_accuracy = mean(
        row.known_category == max(train_counts, key=train_counts.get)
        for row in held_out
    )
    assert (
        mean(row.known_category == row.predicted_category for row in held_out)
        > baseline_accuracy + 0.3
    )
    assert {row.predicted_category for row in videos} <= train_counts.keys()


def test_column_matching_is_accurate_on_held_out_columns(spark, data_root):
    predictions_df = column_matching_model(spark, str(data_root / "sf0.01"))
    held_out = predictions_df.where(
        "split_name = 'test' AND value_count >= 100"
    ).collect()
    assert len(held_out) > 50
    assert mean(row.known_column == row.predicted_column for row in held_out) > 0.9


def test_recovers_renamed_columns_from_their_values(archive):
    rng = Random(0)
    videos = [(f"a clip {i}", rng.randrange(10**6), i / 7) for i in range(100, 300)]
    standard_lines = [
        f"{title},{views},{minutes}" for title, views, minutes in videos[:100]
    ]
    renamed_lines = [
        f"{minutes},,{views},{title}" for title, views, minutes in videos[100:]
    ]
    columns = "video_title", "views", "video_duration_minutes"
    files = archive(
        Upload("a", standard_lines, ",".join(columns)),
        Upload("b", renamed_lines, "title,,x,y"),
    )
    matches = match_columns(files, FEED_SCHEMA, test_from=datetime(2025, 1, 1)).rows
    assert values(read_matched_rows(files, FEED_SCHEMA, matches), *columns) == videos


def test_does_not_match_new_columns_or_unsplit_lines_to_missing_columns(archive):
    rng = Random(0)

    def generate_lines(*trailing_fields):
        counts = (rng.sample(range(100, 10**5), 3) for _ in range(150))
        suffix = ",".join(trailing_fields)
        return [
            f"a clip {a},{a}1,Clip TV,{b}000,{c},{a % 60}.5,{suffix}"
            for a, b, c in counts
        ]

    header_prefix = HEADER.rsplit(",", 3)[0]
    files = archive(
        Upload("known", generate_lines("Music", "North"), f"{HEADER},region"),
        Upload(
            "new",
            generate_lines("JP"),
            f"{header_prefix},comment_count,ad_spend,region_code",
        ),
        Upload(
            "alike", generate_lines("North"), HEADER.replace("video_category", "region")
        ),
        Upload("semicolons", ["a clip 17;1;TV"] * 150, HEADER.replace(",", ";")),
        Upload(
            "renamed",
            generate_lines("Music"),
            HEADER.replace("video_category", "genre"),
        ),
    )
    matches = match_columns(files, FEED_SCHEMA, test_from=datetime(2025, 1, 1)).rows
    matched_df = read_matched_rows(files, FEED_SCHEMA, matches)
    non_null_counts = matched_df.groupBy("file_id", "recovered_columns").agg(
        *map(F.count, ("video_title", "likes", "video_category"))
    )
    assert values(non_null_counts)[1:] == [
        (2, "", 150, 0, 0),
        (3, "", 150, 150, 0),
        (4, "", 0, 0, 0),
        (5, "video_category", 150, 150, 150),
    ]


def test_recovers_supplier_files_with_renamed_headers(spark, data_root):
    folder = str(data_root / "sf0.01")
    result_df = (
        renamed_header_recovery(spark, folder)
        .select("file_id", "recovered_columns")
        .distinct()
    )
    files_df = result_df.join(read_dataset(spark, folder, "feed_files"), "file_id")
    recovered_df = files_df.where(
        "recovered_columns != '' AND header_line NOT RLIKE '[0-9]'"
    )
    assert set(values(recovered_df, "header_line", "recovered_columns")) == {
        ("owner,headline,hearts,plays,audience,topic,runtime", HEADER),
        (
            "video_title,views,channel_name,followers,thumbs_up,length_min,genre",
            HEADER.split(",", 3)[3],
        ),
    }
