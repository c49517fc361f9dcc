"""Check that released columns propagate to all accumulating tables and are null in older rows."""

import pytest

from driftload.functions.routing import PRODUCTION
from driftload.plans.daily_load import LoadOptions, load_day
from driftload.plans.evolution import evolve_feed, sync_table_schema, release_change
from driftload.plans.incremental import load_new_uploads
from driftload.plans.reloads import backfill
from driftload.plans.routing import load_by_environment
from driftload.plans.run_ledger import process_new_uploads
from driftload.schema import add_column, delete_column, add_metadata_columns
from driftload.sources.archive import open_archive, stream_archive
from driftload.streaming.uploads import ingest_files
from tests.feed import Upload, append_uploads, list_data_files, jan, key, values


def routed(warehouse, folder, day):
    daily_files = open_archive(warehouse.spark, folder).of_day(jan(day))
    return load_by_environment(daily_files, warehouse)[PRODUCTION]


def bookmarked(warehouse, folder, day):
    return load_new_uploads(open_archive(warehouse.spark, folder), warehouse).table


def streamed(warehouse, folder, day):
    tables = warehouse.table(), warehouse.table("rejects", partition_by=None)
    ingest_files(
        stream_archive(warehouse.spark, folder), *tables, warehouse.declared_schema
    )
    return tables[0]


def backfilled(warehouse, folder, day):
    backfill(
        open_archive(warehouse.spark, folder).daily(), sync_table_schema(warehouse)
    )
    return warehouse.table()


def logged(warehouse, folder, day):
    process_new_uploads(open_archive(warehouse.spark, folder), warehouse)
    return warehouse.table()


def accumulated(warehouse, folder, day):
    source = open_archive(warehouse.spark, folder)
    return load_day(source, warehouse, jan(day), LoadOptions(accumulate=True)).table


@pytest.mark.parametrize("load", [routed, bookmarked, streamed, backfilled, logged])
def test_adds_column_without_rewriting_data_files(warehouse, tmp_path, load):
    def upload_and_load(day, record):
        append_uploads(
            tmp_path, [Upload(key(day), [record], "video_title,comment_count")], day
        )
        return load(warehouse, str(tmp_path), day)

    files_before = list_data_files(upload_and_load(1, "old,5"))
    release_change(warehouse, [add_column("comment_count", "LongType", after="likes")])
    table = upload_and_load(2, "new,7")
    assert values(table.read(), "video_title", "comment_count") == [
        ("new", 7),
        ("old", None),
    ]
    assert "likes,comment_count,video_duration_minutes" in ",".join(
        table.schema().names
    )
    assert files_before < list_data_files(table)


@pytest.mark.parametrize("load", [routed, backfilled, accumulated])
def test_column_deleted_and_re_added_between_loads_is_null_in_existing_rows(
    warehouse, tmp_path, load
):
    def upload_and_load(day, category):
        append_uploads(tmp_path, [Upload(key(day), [category], "video_category")], day)
        return values(load(warehouse, str(tmp_path), day).read(), "video_category")

    upload_and_load(1, "deleted")
    release_change(warehouse, [delete_column("video_category")])
    release_change(warehouse, [add_column("video_category", "StringType")])
    assert values(warehouse.table().read(), "video_category") == ["deleted"]
    assert upload_and_load(2, "new") == [None, "new"]
    assert upload_and_load(3, "newer") == [None, "new", "newer"]


def test_run_without_new_dates_applies_released_schema_change(warehouse, tmp_path):
    append_uploads(tmp_path, [Upload(key(1), ["a,5,7"], "video_title,views,likes")])
    files_before = list_data_files(backfilled(warehouse, str(tmp_path), 1))
    retype_steps = delete_column("likes"), add_column(
        "likes", "StringType", after="video_title"
    )
    release_change(warehouse, [delete_column("channel_name"), *retype_steps])
    table = backfilled(warehouse, str(tmp_path), 1)
    assert table.schema() == add_metadata_columns(warehouse.declared_schema())
    assert values(table.read(), "video_title", "likes", "views") == [("a", None, 5)]
    assert list_data_files(table) == files_before


def test_immediate_schema_change_preserves_pending_change(warehouse, table_of):
    table = table_of()
    release_change(warehouse, [add_column("rank", "LongType"), delete_column("likes")])
    evolve_feed(warehouse, [add_column("region", "StringType", after="rank")])
    declared_schema = warehouse.declared_schema()
    assert (
        declared_schema.names[-2:] == ["rank", "region"]
        and "likes" not in declared_schema.names
    )
    assert table.schema() == add_metadata_columns(declared_schema)
