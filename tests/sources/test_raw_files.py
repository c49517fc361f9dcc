from datetime import datetime

from driftload.session import session_settings
from tests.feed import Upload, jan, key, line, values

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2)


def test_current_keeps_latest_upload_per_key_and_breaks_ties_by_file_id(archive):
    files = archive(
        *[Upload("a", uploaded_at=timestamp) for timestamp in (LATE, LATE, EARLY)]
    )
    assert values(files.current().manifest, "file_id") == [2]


def test_fallback_filename_is_used_only_when_primary_is_missing(archive):
    files = archive(
        Upload(key(1), uploaded_at=EARLY),
        Upload("_20240101.csv", [line("a")], uploaded_at=LATE),
        Upload("_20240102.csv"),
        Upload("_20240101.csv", bucket="other"),
    )
    daily_files = values(files.daily().manifest, "file_id", "partition_date")
    assert daily_files == [(1, jan(1)), (3, jan(2)), (4, jan(1))]


def test_daily_requires_exact_object_key_match(archive):
    keys = [
        f"in/{key(1)}",
        key(1).upper(),
        f"{key(1)}\n",
        "x_20240101.csv",
        "_20240230.csv",
    ]
    assert archive(*map(Upload, keys)).daily().days() == []


def test_records_exclude_blank_lines_and_other_buckets(archive):
    files = archive(Upload("a", ["x", " ", "x"]), Upload("b", ["y"], bucket="other"))
    bucket_files = files.in_bucket("ads-raw")
    assert values(bucket_files.records(), "line_text") == ["x", "x"]
    assert values(bucket_files.lines(), "line_no") == [2, 3, 4]


def test_manifest_above_broadcast_threshold_returns_same_records(spark, archive):
    files = archive(
        Upload(key(1), ["x"]), Upload(key(2), ["y"]), Upload("other", ["z"])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        records = values(files.daily().records(), "partition_date", "line_text")
    assert records == [(jan(1), "x"), (jan(2), "y")]
