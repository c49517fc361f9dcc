from datetime import datetime

import pytest

from driftload.plans.run_ledger import process_new_uploads, get_run_lineage
from driftload.queries.daily import RUN_OUTCOMES, load_run_ledger
from driftload.sinks.table import PublishedTable
from driftload.sources.archive import open_archive
from driftload.sources.csv_folder import open_csv_folder
from tests.faults import broken
from tests.feed import (
    NOW,
    NOW_TEXT,
    Upload,
    append_uploads,
    list_data_files,
    jan,
    key,
    line,
    values,
    write_csv,
)
from tests.sql_check import assert_matches_sql

OUTCOME_COLUMNS = "file_id", "failure", "source_file_id", "record_count", "stored_count"


def make_upload(object_key, titles, upload_day):
    return Upload(
        object_key,
        [line(title) for title in titles],
        uploaded_at=datetime(2024, 1, upload_day),
    )


def test_each_run_reads_preferred_available_file_and_overwrites_partition(
    archive, warehouse
):
    bucket = archive(
        make_upload("_20240101.csv", "f", 1),
        make_upload(key(1), "pp", 2),
        make_upload("_20240101.csv", "ggg", 3),
        make_upload("notes.txt", "n", 4),
        make_upload(key(4), "d", 4),
        make_upload("notes.txt", "n", 4),
        make_upload("sns_advertisement_20240230.csv", "x", 5),
        make_upload(key(6), "e", 6),
        make_upload(key(6), "", 7),
    )
    run_ids = dict(
        values(process_new_uploads(bucket, warehouse, now=NOW), "file_id", "job_run_id")
    )
    assert len(set(run_ids.values())) == 9
    assert values(get_run_lineage(warehouse), *OUTCOME_COLUMNS) == [
        (1, None, 1, 1, 0),
        (2, None, 2, 2, 0),
        (3, None, 2, 2, 2),
        (4, "no_file", None, None, 0),
        (5, None, 5, 1, 0),
        (6, None, 5, 1, 1),
        (7, "bad_date", None, None, 0),
        (8, None, 8, 1, 0),
        (9, None, 9, 0, 0),
    ]
    columns = "video_title", "partition_date", "processed_at", "job_run_id", "ver_date"
    assert values(warehouse.table().read(), *columns) == [
        ("d", jan(4), NOW_TEXT, run_ids[6], "20240104"),
        *[("p", jan(1), NOW_TEXT, run_ids[3], "20240101")] * 2,
    ]


def test_incremental_job_processes_only_new_uploads_and_preserves_other_partitions(
    spark, warehouse, tmp_path
):
    def append_and_process(first_id, *uploads):
        append_uploads(tmp_path, uploads, first_id)
        ledger_df = process_new_uploads(open_archive(spark, str(tmp_path)), warehouse)
        return values(ledger_df, "file_id", "source_file_id")

    append_and_process(
        1,
        make_upload(key(1), "a", 5),
        make_upload(key(2), "b", 5),
        make_upload(key(3), "c", 5),
    )
    files_before = list_data_files(warehouse.table(), jan(1))
    late_upload = make_upload(key(2), "o", 4)
    empty_upload = make_upload(key(3), "", 6)
    assert append_and_process(4, late_upload, empty_upload) == [(4, 2), (5, 5)]
    assert append_and_process(6) == []
    assert values(warehouse.table().read(), "video_title") == ["a", "b"]
    assert list_data_files(warehouse.table(), jan(1)) == files_before


def test_unreadable_file_fails_only_its_own_run(spark, warehouse, tmp_path):
    for day, title in enumerate("abc", start=1):
        write_csv(tmp_path / "raw" / key(day), line(title))
    bucket = open_csv_folder(spark, str(tmp_path / "raw"))
    (tmp_path / "raw" / key(2)).unlink()
    assert values(
        process_new_uploads(bucket, warehouse), "ver_date", "run_state", "failure"
    ) == [
        ("20240101", "SUCCEEDED", None),
        ("20240102", "FAILED", "unreadable"),
        ("20240103", "SUCCEEDED", None),
    ]
    assert values(warehouse.table().read(), "video_title") == ["a", "c"]


def test_retry_after_failed_ledger_write_creates_no_duplicates(archive, warehouse):
    bucket = archive(make_upload(key(1), "ab", 1))
    with broken(PublishedTable, "append"):
        process_new_uploads(bucket, warehouse)
    process_new_uploads(bucket, warehouse)
    assert values(get_run_lineage(warehouse), *OUTCOME_COLUMNS) == [(1, None, 1, 2, 2)]
    assert warehouse.table().read().count() == 2


@pytest.mark.parametrize("data", ["odd rows", "sample data"])
def test_ledger_matches_reference_sql(spark, odd_folder, data_root, data):
    data_dir = odd_folder if data == "odd rows" else str(data_root / "sf0.001")
    ledger_df = load_run_ledger(spark.newSession(), data_dir)
    assert_matches_sql(ledger_df.drop("job_run_id"), RUN_OUTCOMES, data_dir)
