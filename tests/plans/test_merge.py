"""Check upsert scan pruning and handling of edge-case input. All data is synthetic."""

import re
from unittest.mock import patch

import pytest

from driftload.control import distinct_days
from driftload.plans.upsert import upsert_daily_files
from tests.feed import (
    NOW,
    Listing,
    Upload,
    collect_multiset,
    list_data_files,
    jan,
    key,
    line,
    values,
)
from tests.queries.test_plans import explain_plan


@pytest.fixture
def quarantine(warehouse):
    return warehouse.table("rejected")


@pytest.fixture
def two_days(archive):
    return archive(
        Upload(key(1), [line("a"), line("")]), Upload(key(2), [line("b")])
    ).daily()


def test_rejected_records_scan_prunes_accepted_partitions(
    two_days, table_of, quarantine
):
    with patch.object(quarantine, "stage", wraps=quarantine.stage) as stage_spy:
        upsert_daily_files(two_days, table_of(Listing()), quarantine, NOW)
    assert re.search(
        r"PartitionFilters: \[[^]]*NOT _accepted",
        explain_plan(stage_spy.call_args.args[0]),
    )


def test_upsert_finds_source_dates_without_scan(two_days, table_of, quarantine):
    with patch(
        "driftload.plans.upsert.distinct_days", wraps=distinct_days
    ) as distinct_days_spy:
        upsert_daily_files(two_days, table_of(Listing()), quarantine, NOW)
    assert distinct_days_spy.call_args.args[0].isLocal()


def test_keys_for_new_partitions_are_not_joined_to_target(
    two_days, table_of, quarantine
):
    table = table_of(Listing())
    with patch.object(table, "stage", wraps=table.stage) as stage_spy:
        upsert_daily_files(two_days, table, quarantine, NOW)
    existing_date_filter = r"PushedFilters: \[[^]]*EqualTo\(partition_date,2024-01-01\)"
    assert re.search(existing_date_filter, explain_plan(stage_spy.call_args.args[0]))


def test_upsert_preserves_null_keys_and_unmatched_duplicates(
    archive, table_of, quarantine
):
    unmatched = [
        Listing(None),
        Listing(channel=None),
        Listing(day=None),
        Listing("b"),
        Listing(""),
    ] * 2
    table = table_of(Listing("a"), Listing("a"), *unmatched)
    lines = [line("a", 1), line("a", 1), "", line(""), line(""), line("a", channel="")]
    daily_files = archive(Upload(key(1), lines), Upload(key(2), lines)).daily()
    report = upsert_daily_files(daily_files, table, quarantine, NOW)
    changed_df = report.rows.where("merge_action <> 'kept'")
    assert values(changed_df, "partition_date", "views", "merge_action") == [
        (jan(1), 1, "updated"),
        (jan(2), 1, "inserted"),
    ]
    assert collect_multiset(report.rows.where("merge_action = 'kept'")) == {
        (*row, "kept"): 2 for row in unmatched
    }
    assert report.rejected_count == 6
    assert values(quarantine.read(), "file_id", "line_no") == [
        (file_id, line_no) for file_id in (1, 2) for line_no in (5, 6, 7)
    ]


@pytest.mark.parametrize("stored", [[], [Listing(day=jan(3))]])
def test_upsert_only_inserts_when_all_dates_are_new(
    two_days, table_of, quarantine, stored
):
    report = upsert_daily_files(two_days, table_of(*stored), quarantine, NOW)
    assert values(report.rows, "merge_action") == ["inserted"] * 2 + ["kept"] * len(
        stored
    )


@pytest.mark.parametrize(
    "upload", [Upload("other"), Upload(key(1)), Upload(key(1), [line("")])]
)
def test_data_files_are_unchanged_without_accepted_records(
    archive, table_of, quarantine, upload
):
    table = table_of(Listing())
    files_before = list_data_files(table)
    report = upsert_daily_files(archive(upload).daily(), table, quarantine, NOW)
    assert values(report.rows) == [(*Listing(), "kept")]
    assert (report.rejected_count, list_data_files(table)) == (
        len(upload.lines),
        files_before,
    )
