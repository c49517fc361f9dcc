from datetime import date
from unittest.mock import patch

import pytest

from driftload.errors import VerificationError
from driftload.plans.compaction import compact
from driftload.plans.migration import migrate_legacy
from driftload.plans.repairs import backfill_table_column, deduplicate_listings
from driftload.sinks.table import PublishedTable
from tests.faults import broken
from tests.feed import (
    Listing,
    collect_multiset,
    list_data_files,
    make_dataset,
    jan,
    make_listings,
    values,
)


@pytest.fixture
def fragmented(spark, table_of):
    """A table with one single-file partition and two (one dated, one null) of 12 one-row files."""
    table = table_of(Listing(day=jan(2)))
    for _ in range(2):
        df = make_listings(spark, *[Listing(), Listing(day=None, likes=None)] * 6)
        table.append(table.stage(df, rebalance=False, rows_per_file=1))
    return table


@pytest.fixture
def legacy(spark):
    ver_dates = "20231020", "20231020", "20240101", "2023-10-20"
    rows = [
        ("old", 1, "c", 2, 3, 25, None, None, "run", ver_date) for ver_date in ver_dates
    ]
    return make_dataset(spark, "legacy_videos", rows)


def inject_row_loss():
    """Patch `PublishedTable.stage` to silently drop duplicate rows on every write."""
    original_stage = PublishedTable.stage
    return patch.object(
        PublishedTable,
        "stage",
        lambda table, df, **kwargs: original_stage(table, df.distinct(), **kwargs),
    )


def test_compaction_reduces_file_count_and_preserves_rows(fragmented):
    rows_before = collect_multiset(fragmented.read())
    files_before = list_data_files(fragmented, jan(2))
    report = values(compact(fragmented, rows_per_file=5))
    assert [entry[:3] for entry in report] == [
        (None, 12, 12),
        (jan(1), 12, 12),
        (jan(2), 1, 1),
    ]
    assert all(3 <= file_count_after <= 6 for *_, file_count_after in report[:2])
    assert (
        max(
            collect_multiset(
                fragmented.read_with_files(), "_metadata.file_path"
            ).values()
        )
        <= 5
    )
    assert (
        collect_multiset(fragmented.read()),
        list_data_files(fragmented, jan(2)),
    ) == (rows_before, files_before)


def test_compaction_publishes_nothing_on_failure_or_row_loss(fragmented):
    files_before = list_data_files(fragmented)
    with broken(PublishedTable, "replace_partitions"):
        compact(fragmented)
    with inject_row_loss(), pytest.raises(VerificationError):
        compact(fragmented)
    assert list_data_files(fragmented) == files_before


def test_migration_is_idempotent(legacy, table_of, warehouse):
    live_table = table_of(Listing())
    quarantine = warehouse.table("undated", partition_by=None)
    first_report, second_report = (
        migrate_legacy(legacy, live_table, quarantine) for _ in range(2)
    )
    assert tuple(vars(first_report).values()) == ({date(2023, 10, 20)}, 2, 1, 1)
    assert tuple(vars(second_report).values()) == (set(), 0, 3, 1)
    assert values(live_table.read(), "video_duration_minutes") == [2.5, 25.0, 25.0]
    assert values(quarantine.read(), "ver_date") == ["2023-10-20"]


def test_migration_publishes_nothing_on_row_count_mismatch(legacy, table_of, warehouse):
    live_table = table_of(Listing())
    quarantine = warehouse.table("undated", partition_by=None)
    with inject_row_loss(), pytest.raises(VerificationError):
        migrate_legacy(legacy, live_table, quarantine)
    assert values(live_table.read()) == [Listing()]
    assert not quarantine.exists() and not live_table.unused_folders()


def test_deduplication_rewrites_only_partitions_with_duplicates(table_of):
    reloaded = Listing(views=1, processed_at="2024-01-11T06:00:00")
    untitled = [Listing(None), Listing(None)]
    table = table_of(Listing(), reloaded, *untitled, Listing(day=jan(2)))
    files_before = list_data_files(table, jan(2))
    assert [deduplicate_listings(table) for _ in range(2)] == [[jan(1)], []]
    assert values(table.read()) == [*untitled, reloaded, Listing(day=jan(2))]
    assert list_data_files(table, jan(2)) == files_before


def test_column_backfill_rewrites_only_partitions_with_fillable_nulls(table_of):
    uncategorized = Listing("b", day=jan(2), category=None)
    table = table_of(Listing(), Listing(day=None, category=None), uncategorized)
    files_before = list_data_files(table, jan(1)) | list_data_files(table, jan(2))
    assert backfill_table_column(table, "video_category") == [None]
    assert values(table.read()) == [Listing(day=None), Listing(), uncategorized]
    assert files_before < list_data_files(table)
