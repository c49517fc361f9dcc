import os
from datetime import datetime

from driftload.session import session_settings
from driftload.sinks.raw_bucket import write_daily_files
from driftload.sinks.registration import CatalogEntry
from driftload.sinks.table import PublishedTable
from driftload.sinks.warehouse import FEED_TABLE
from driftload.sources.archive import stream_archive
from driftload.sources.locations import stream_bucket
from driftload.streaming.uploads import (
    ingest_corrections,
    ingest_files,
    ingest_with_schema_evolution,
)
from tests.faults import broken
from tests.feed import (
    NOW,
    Upload,
    append_uploads,
    collect_multiset,
    list_data_files,
    jan,
    key,
    line,
    count_lines_by_task,
    values,
    write_csv,
)


def test_each_file_is_loaded_or_rejected_exactly_once_after_crash(
    spark, tmp_path, warehouse
):
    def run_ingestion():
        tables = warehouse.table(), warehouse.table("rejects", partition_by=None)
        ingest_files(stream_archive(spark, str(tmp_path)), *tables, now=NOW)
        return tables

    append_uploads(
        tmp_path, [Upload(key(9), [line("a")]), Upload("_20240230.csv", [line("x")])]
    )
    with broken(
        PublishedTable, "append", lambda table, *_: FEED_TABLE in table.full_name
    ):
        run_ingestion()
    append_uploads(
        tmp_path, [Upload(key(1), [line("late")]), Upload("b", [line("undated")])], 3
    )
    table, rejects = run_ingestion()
    loaded_rows = values(table.read(), "video_title", "partition_date")
    assert loaded_rows == [("a", jan(9)), ("late", jan(1)), ("undated", NOW.date())]
    assert values(rejects.read(), "file_id", "reason") == [
        (2, "20240230 is not a real day")
    ]


def test_csv_files_are_ingested_once_using_per_file_headers(spark, tmp_path, warehouse):
    bucket = tmp_path / "ads raw"

    def run_ingestion():
        tables = warehouse.table(), warehouse.table("rejects", partition_by=None)
        ingest_files(stream_bucket(spark, str(bucket)), *tables, now=NOW)
        return tables[0].read()

    write_csv(bucket / key(1) / "part-0.csv", line("a"))
    write_csv(bucket / "in 100%" / key(2), "7,b", header="views,video_title")
    run_ingestion()
    for part in "cd":
        write_csv(bucket / key(1) / f"part-{part}.csv", line(part))
        os.utime(bucket / key(1) / f"part-{part}.csv", (86_400, 86_400))
    assert values(run_ingestion(), "video_title", "object_key", "partition_date") == [
        ("a", key(1), jan(1)),
        ("b", f"in 100%/{key(2)}", jan(2)),
        ("c", key(1), jan(1)),
        ("d", key(1), jan(1)),
    ]


def test_bucket_with_one_part_file_per_task_is_fully_ingested(
    spark, archive, tmp_path, warehouse
):
    days = range(1, 32)
    daily_files = archive(
        *(Upload(key(day), list("abc"), "video_title") for day in days)
    ).daily()
    bucket = tmp_path / "ads-raw"
    write_daily_files(daily_files, daily_files.lines(), str(bucket), lines_per_part=2)
    assert max(count_lines_by_task(bucket).values()) == 2
    table = warehouse.table()
    rejects = warehouse.table("rejects", partition_by=None)
    ingest_files(stream_bucket(spark, str(bucket)), table, rejects, now=NOW)
    loaded_rows = values(table.read(), "partition_date", "video_title")
    assert loaded_rows == [(jan(day), title) for day in days for title in "abc"]


def test_large_file_is_written_in_parallel_with_auto_broadcast_disabled(
    spark, tmp_path, warehouse
):
    bucket = tmp_path / "ads-raw"
    write_csv(bucket / key(1), *(line("a", views) for views in range(1000)))
    table = warehouse.table()
    rejects = warehouse.table("rejects", partition_by=None)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "2000",
    }
    with session_settings(spark, settings):
        ingest_files(stream_bucket(spark, str(bucket)), table, rejects, now=NOW)
    assert values(table.read(), "views") == list(range(1000))
    assert (
        max(collect_multiset(table.read_with_files(), "_metadata.file_path").values())
        < 100
    )


def test_fallback_file_is_ingested_exactly_once_across_crashes(
    spark, tmp_path, warehouse
):
    bucket = tmp_path / "ads-raw"

    def run_ingestion():
        tables = warehouse.table(), warehouse.table("rejects", partition_by=None)
        ingest_files(stream_bucket(spark, str(bucket)), *tables, now=NOW)
        return values(tables[0].read(), "video_title", "partition_date")

    write_csv(bucket / "_20240103.csv", line("fallback"))
    with broken(PublishedTable, "append"):
        run_ingestion()
    write_csv(bucket / "_20240104.csv", line("later"))
    # Fail after the first batch is published but before the checkpoint commit, so Spark replays it.
    with broken(CatalogEntry, "show"):
        run_ingestion()
    assert (
        run_ingestion() == run_ingestion() == [("fallback", jan(3)), ("later", jan(4))]
    )


def test_partition_uses_highest_priority_upload_in_any_arrival_order(
    spark, tmp_path, warehouse
):
    def ingest_batch(first_id, *uploads):
        append_uploads(tmp_path, uploads, first_id)
        tables = warehouse.table(), warehouse.table("sources", partition_by=None)
        ingest_corrections(stream_archive(spark, str(tmp_path)), *tables)
        return tables[0]

    names = key(1), "_20240102.csv", key(3)
    original_files = list_data_files(
        ingest_batch(1, *[Upload(name, [line("first")]) for name in names]), jan(1)
    )
    table = ingest_batch(
        4,
        Upload(key(1), [line("older")], uploaded_at=datetime(2024, 1, 1)),
        Upload("_20240101.csv", [line("fallback")], uploaded_at=NOW),
        Upload(key(2), [line("primary")], uploaded_at=datetime(2024, 1, 1)),
        Upload(key(3), uploaded_at=NOW),
    )
    assert values(table.read(), "file_id", "video_title") == [
        (1, "first"),
        (6, "primary"),
    ]
    assert list_data_files(table, jan(1)) == original_files


def test_schema_evolution_adds_column_without_rewriting_files(
    spark, tmp_path, warehouse
):
    def ingest_batch(day, header, record):
        append_uploads(tmp_path, [Upload(key(day), [record], header)], day)
        table = warehouse.feed_table()
        ingest_with_schema_evolution(stream_archive(spark, str(tmp_path)), table)
        return table

    original_files = list_data_files(ingest_batch(1, "video_title,region", "a,north"))
    table = ingest_batch(2, "No Name,processed_at,slots,video_title", "x,y,3,b")
    assert table.schema().names[7:] == [
        "region",
        "slots",
        "partition_date",
        "processed_at",
    ]
    rows = values(table.read(), "video_title", "region", "slots")
    assert rows == [("a", "north", None), ("b", None, "3")]
    assert list_data_files(table, jan(1)) == original_files
