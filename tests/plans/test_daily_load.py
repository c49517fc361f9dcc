from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkRuntimeError

from driftload import errors
from driftload.operators.binding import BindingMode
from driftload.plans.daily_load import LoadOptions, run_daily_load
from driftload.plans.evolution import evolve_feed, release_change
from driftload.plans.triggers import handle_event
from driftload.schema import add_column, delete_column
from driftload.sinks.table import PublishedTable
from tests.faults import INJECTED_FAULT_MESSAGE
from tests.feed import (
    NOW,
    NOW_TEXT,
    Listing,
    jan,
    key,
    line,
    storage_event,
    values,
    write_csv,
)


@pytest.fixture
def raw(tmp_path):
    write_csv(tmp_path / "ads-raw" / key(1), line("one"))
    write_csv(tmp_path / "ads-raw" / "_20240102.csv", line("two"), "short")
    write_csv(tmp_path / "ads-raw" / key(3))
    return tmp_path / "ads-raw"


@pytest.fixture
def load(spark, raw, warehouse):
    def run_load(ver_date, **options):
        args = str(raw), warehouse.location, ver_date, LoadOptions(**options)
        return run_daily_load(spark, *args, now=NOW, database=warehouse.database)

    return run_load


def read_titles(table):
    return values(table.read(), "video_title")


def test_load_overwrites_table_and_adds_metadata_columns(load):
    load("20240101")
    report = load("20240102")
    assert (report.object_key, report.record_count) == ("_20240102.csv", 2)
    assert values(report.table.read()) == [
        Listing("short", *[None] * 6, jan(2), NOW_TEXT),
        Listing("two", day=jan(2), processed_at=NOW_TEXT),
    ]


def test_accumulating_load_keeps_other_dates_and_is_idempotent(load):
    for ver_date in ("20240101", "20240102", "20240101"):
        report = load(ver_date, accumulate=True)
    assert read_titles(report.table) == ["one", "short", "two"]


def test_rejected_load_leaves_table_unchanged(load):
    table = load("20240101").table
    for ver_date, expected_error in (
        (None, errors.MissingBatchDateError),
        ("2024011", errors.MalformedBatchDateError),
        ("20240103", errors.EmptyLoadError),
        ("20240104", errors.DailyFileNotFoundError),
    ):
        with pytest.raises(expected_error):
            load(ver_date)
    assert (read_titles(table), table.unused_folders()) == (["one"], [])
    assert read_titles(load("20240103", allow_empty=True).table) == []


def test_only_binding_by_name_handles_reordered_columns(load, raw):
    write_csv(raw / key(5), "c,7,title", header="channel_name,views,video_title")
    assert read_titles(load("20240105").table) == ["title"]
    assert read_titles(load("20240105", binding=BindingMode.POSITION).table) == ["c"]


def test_failing_load_is_retried_once(load):
    with patch.object(
        PublishedTable, "stage", side_effect=PySparkRuntimeError(INJECTED_FAULT_MESSAGE)
    ) as stage_mock:
        with pytest.raises(PySparkRuntimeError, match=INJECTED_FAULT_MESSAGE):
            load("20240101")
    assert stage_mock.call_count == 2


def test_released_schema_change_is_applied_on_next_full_load(load, warehouse):
    table = load("20240101").table
    release_change(warehouse, [delete_column("views")])
    with pytest.raises(errors.SchemaMismatchError):
        load("20240102", accumulate=True)
    assert "views" in table.schema().names
    assert "views" not in load("20240102").table.schema().names


def test_accumulating_load_continues_after_schema_change(load, raw, warehouse):
    load("20240101")
    evolve_feed(warehouse, [add_column("fields", "LongType", after="video_title")])
    write_csv(raw / key(5), "9,five", header="fields,video_title")
    df = load("20240105", accumulate=True).table.read()
    assert values(df, *df.columns[:3]) == [("five", 9, None), ("one", None, 10)]


def test_event_determines_batch_date_and_environment(spark, tmp_path, raw, warehouse):
    def trigger_load(event, day):
        locations = (str(tmp_path), warehouse.location)
        now = datetime(2024, 1, day, 6)
        return handle_event(
            spark, event, *locations, now=now, database=warehouse.database
        )

    write_csv(tmp_path / "ads-test-raw" / key(9), line("trial"))
    assert trigger_load({}, 1).succeeded
    assert trigger_load(storage_event(("my-TEST", "in/x_20240109.csv")), 1).succeeded
    assert "found neither" in trigger_load({}, 4).error
    assert "names no object" in trigger_load({"Records": [{}]}, 2).error
    for suffix, title in (("", "one"), ("_test", "trial")):
        df = spark.table(f"{warehouse.database}{suffix}.video_advertisement")
        assert values(df, "video_title") == [title]


def test_event_handler_reports_failure_for_unreadable_file(spark, raw, warehouse):
    # Corrupt the checksum file so that every read of the daily file fails.
    (raw / f".{key(1)}.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4))
    locations = (str(raw.parent), warehouse.location)
    failed_result, next_result = (
        handle_event(
            spark,
            {},
            *locations,
            now=datetime(2024, 1, day),
            database=warehouse.database,
        )
        for day in (1, 2)
    )
    assert "Checksum" in failed_result.error and next_result.succeeded


def test_row_lineage_is_preserved_across_schema_change(load, warehouse):
    load("20240101")
    lineage_report = load("20240102", accumulate=True, lineage=True)
    assert lineage_report.table.notes()["last_load"]["run_id"] == lineage_report.run_id
    assert evolve_feed(warehouse, [add_column("rank", "LongType")]).schema.names[
        7:
    ] == ["rank"]
    rerun_report = load("20240101", accumulate=True)
    assert rerun_report.run_id != lineage_report.run_id
    lineage_values = values(rerun_report.table.read(), "job_run_id", "ver_date")
    assert lineage_values == [(None, None), *[(lineage_report.run_id, "20240102")] * 2]
