from datetime import datetime

from driftload.plans.incremental import BOOKMARK_TABLE, load_new_uploads
from driftload.plans.reloads import backfill, catch_up, publish_audited, reload_days
from driftload.plans.routing import load_by_environment, union_environment_tables
from driftload.plans.upsert import upsert_daily_files
from driftload.sinks.table import PublishedTable
from tests.faults import broken
from tests.feed import (
    NOW,
    NOW_TEXT,
    Listing,
    Upload,
    collect_multiset,
    list_data_files,
    jan,
    key,
    line,
    values,
)


def make_old_listings(*days):
    return [Listing("old", day=jan(day)) for day in days]


def read_titles_by_day(table):
    rows = values(table.read(), "partition_date", "video_title")
    return [(partition_date.day, title) for partition_date, title in rows]


def test_reload_is_idempotent_and_replaces_only_target_partitions(archive, table_of):
    table = table_of(*make_old_listings(1, 2, 3))
    files_before = list_data_files(table, jan(1))
    daily_files = archive(Upload(key(2), [line("new")]), Upload(key(3))).daily()
    for _ in range(2):
        assert reload_days(daily_files, table, NOW) == [jan(2), jan(3)]
    assert read_titles_by_day(table) == [(1, "old"), (2, "new")]
    assert list_data_files(table, jan(1)) == files_before


def test_catch_up_loads_stale_and_new_partitions(archive, table_of):
    table = table_of(*make_old_listings(1, 2))
    daily_files = archive(
        Upload(
            key(1), [line("same second")], uploaded_at=datetime(2024, 1, 10, 6, 0, 0, 9)
        ),
        Upload(key(2), [line("late")], uploaded_at=datetime(2024, 1, 10, 6, 0, 1)),
        Upload(key(3), [line("first")], uploaded_at=datetime(2024, 1, 3)),
    ).daily()
    decisions = values(catch_up(daily_files, table, NOW), "file_id", "decision")
    assert decisions == [(1, "fresh"), (2, "stale"), (3, "new")]
    assert read_titles_by_day(table) == [(1, "old"), (2, "late"), (3, "first")]
    assert collect_multiset(table.read(), "processed_at")[NOW_TEXT] == 2


def test_failed_audit_preserves_existing_rows(archive, table_of):
    table = table_of(*make_old_listings(1, 2, 3, 4))
    daily_files = archive(
        Upload(key(1)),
        Upload(key(2), ["a,1"], "video_title,views"),
        Upload(key(3), [line("new")] * 8 + [line("new", "many")]),
        Upload(key(4), [line("new")] * 9 + ["new"]),
    ).daily()
    verdicts = values(
        publish_audited(daily_files, table, NOW), "partition_date", "verdict"
    )
    assert [verdict for _, verdict in verdicts] == [
        "empty",
        "missing_columns",
        "damaged",
        "published",
    ]
    assert read_titles_by_day(table) == [
        (1, "old"),
        (2, "old"),
        (3, "old"),
        *[(4, "new")] * 10,
    ]


def test_backfill_resumes_after_crash_and_reloads_corrected_file(archive, warehouse):
    uploads = [Upload(key(1), [line("a")]), Upload(key(2)), Upload(key(3), [line("c")])]
    daily_files = archive(*uploads).daily()
    with broken(
        PublishedTable, "replace_partitions", lambda table, *_: table.partitions()
    ):
        backfill(daily_files, warehouse.feed_table(), NOW, days_per_step=2)
    assert backfill(daily_files, warehouse.feed_table(), NOW) == [jan(3)]
    corrected_files = archive(*uploads, Upload(key(1), [line("b")])).daily()
    assert backfill(corrected_files, warehouse.feed_table(), NOW) == [jan(1)]
    assert read_titles_by_day(warehouse.table()) == [(1, "b"), (3, "c")]


def test_uploads_load_exactly_once_after_failed_bookmark_update(archive, warehouse):
    first = Upload("a", [line("first")])
    backdated = Upload("a", [line("backdated")], uploaded_at=datetime(2020, 1, 1))
    with broken(
        PublishedTable, "append", lambda table, *_: BOOKMARK_TABLE in table.full_name
    ):
        load_new_uploads(archive(first), warehouse)
    snapshots = archive(first), archive(first, backdated), archive(first, backdated)
    runs = [load_new_uploads(files, warehouse) for files in snapshots]
    assert [run.file_count for run in runs] == [1, 1, 0]
    loaded_rows = values(runs[-1].table.read(), "run_no", "video_title")
    assert loaded_rows == [(1, "first"), (2, "backdated")]


def test_load_by_environment_unions_buckets_and_is_idempotent(archive, warehouse):
    bucket_names = "ads-raw", "ads-test-raw", "latest"
    daily_files = archive(
        *[Upload(key(1), [line(name)], bucket=name) for name in bucket_names]
    ).daily()
    for _ in range(2):
        tables = load_by_environment(daily_files, warehouse)
    routed_rows = values(union_environment_tables(tables), "environment", "video_title")
    assert routed_rows == [
        ("production", "ads-raw"),
        ("test", "ads-test-raw"),
        ("test", "latest"),
    ]


def test_upsert_preserves_unmatched_target_rows(archive, table_of, warehouse):
    table = table_of(
        Listing("a", 1), Listing("a", 2), Listing("b", 3), *make_old_listings(2)
    )
    files_before = list_data_files(table, jan(2))
    quarantine = warehouse.table("rejected")
    daily_files = archive(
        Upload(key(1), [line("a", 9), line("a", ""), line("c", 4)]),
        Upload(key(2), [line("")]),
    ).daily()
    report = upsert_daily_files(daily_files, table, quarantine, NOW)
    assert values(report.rows, "video_title", "views", "merge_action") == [
        ("a", None, "updated"),
        ("b", 3, "kept"),
        ("c", 4, "inserted"),
        ("old", 10, "kept"),
    ]
    merged_rows = collect_multiset(table.read())
    upsert_daily_files(daily_files, table, quarantine, NOW)
    assert collect_multiset(table.read()) == merged_rows
    assert values(quarantine.read(), "file_id", "line_no", "line_text") == [
        (2, 2, line(""))
    ]
    assert list_data_files(table, jan(2)) == files_before
