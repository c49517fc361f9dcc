"""Streaming job tests. Each job call starts a new query that restarts from the same checkpoint."""

import pytest

from driftload.queries import streams
from driftload.sinks.registration import CatalogEntry
from driftload.sinks.table import PublishedTable
from driftload.sources.datasets import stream_dataset
from driftload.streaming.arrivals import MONTH_COLUMN, count_arrivals
from driftload.streaming.listings import (
    count_rows_by_date,
    keep_latest_figures,
    keep_top_videos,
    read_latest_metrics,
)
from tests.faults import broken
from tests.feed import Listing, append_to_dataset, list_data_files, jan, values
from tests.odd_tables import EVENTS, LISTINGS
from tests.sql_check import assert_matches_sql

# Maps each job to its input dataset, output partition column and reference SQL for the final result.
JOBS = {
    count_rows_by_date: ("video_stats", None, streams.STREAM_COUNT_BY_DATE_SQL),
    keep_top_videos: ("video_stats", None, streams.STREAM_TOP_VIDEOS_SQL),
    keep_latest_figures: ("video_stats", None, streams.STREAM_LATEST_UPSERT_SQL),
    count_arrivals: (
        "trigger_events",
        MONTH_COLUMN,
        streams.STREAM_ARRIVAL_WINDOWS_SQL,
    ),
}
# Later batches contain late-arriving data and duplicates of earlier records.
BATCHES = {
    "video_stats": [LISTINGS[5::2], LISTINGS[4::2], LISTINGS[:8]],
    "trigger_events": [EVENTS[:2] * 2, EVENTS[1:4], EVENTS],
}


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unaffected_by_batching_restarts_and_crashes(
    spark, tmp_path, warehouse, job
):
    dataset_name, partition_by, reference_sql = JOBS[job]
    first_batch, second_batch, third_batch = BATCHES[dataset_name]

    def run_job():
        table = warehouse.table("result", partition_by)
        job(stream_dataset(spark, str(tmp_path), dataset_name), table)
        return table

    append_to_dataset(tmp_path, dataset_name, first_batch)
    with broken(PublishedTable, "_publish", lambda table, *_: table.exists()):
        run_job()
    # Fail after the first batch is published but before the checkpoint commit, so Spark replays it.
    with broken(CatalogEntry, "show"):
        run_job()
    for batch in (second_batch, third_batch):
        append_to_dataset(tmp_path, dataset_name, batch)
        table = run_job()
    result_df = (
        read_latest_metrics(table) if job is keep_latest_figures else table.read()
    )
    assert_matches_sql(result_df.drop(MONTH_COLUMN), reference_sql, str(tmp_path))


def test_top_videos_keeps_max_views_and_breaks_cutoff_ties_by_title(
    spark, tmp_path, warehouse
):
    table = warehouse.table("top", partition_by=None)
    append_to_dataset(
        tmp_path, "video_stats", [Listing("x", 9), Listing("y", 5), Listing("a", 1)]
    )
    stream_df = stream_dataset(spark, str(tmp_path), "video_stats")
    query = keep_top_videos(stream_df, table, count=2, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        append_to_dataset(tmp_path, "video_stats", [Listing("x", 2), Listing("a", 5)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(table.read()) == [(1, "x", "c", 9), (2, "a", "c", 5)]


def test_small_upserts_keep_existing_files_until_compaction_threshold(
    spark, tmp_path, warehouse
):
    table = warehouse.table("latest", partition_by=None)

    def ingest_batch(day, titles):
        append_to_dataset(
            tmp_path, "video_stats", [Listing(t, day, day=jan(day)) for t in titles]
        )
        keep_latest_figures(stream_dataset(spark, str(tmp_path), "video_stats"), table)
        return list_data_files(table), dict(
            values(read_latest_metrics(table), "video_title", "views")
        )

    original_files, _ = ingest_batch(1, "abc")
    files, views = ingest_batch(3, "a")
    assert original_files < files and views == {"a": 3, "b": 1, "c": 1}
    ingest_batch(2, "ab")
    files, views = ingest_batch(4, "d")
    assert views == {"a": 3, "b": 2, "c": 1, "d": 4}
    assert not original_files & files and table.read().count() == 4
