from datetime import datetime

import pyarrow.parquet as pq
import pytest

from driftload import filesystem
from driftload.operators.history import LoadHistory, replaced_table_as_of
from driftload.plans.history import (
    HISTORY_TABLE,
    expire_loads,
    restore_table,
    store_history,
    read_history,
    write_with_run_schemas,
)
from driftload.schema import FEED_COLUMNS
from tests.feed import Listing, list_data_files, make_dataset, jan, values


def jan_datetime(day):
    return datetime(2024, 1, day)


@pytest.fixture
def history(spark):
    """Return a history where run n is on day n, run 3 reloads day 1 and run 6 is not logged."""
    runs = [
        (1, "20240101", jan_datetime(1), "SUCCEEDED", FEED_COLUMNS),
        (2, "20240102", jan_datetime(2), "SUCCEEDED", FEED_COLUMNS[:2]),
        (3, "20240101", jan_datetime(3), "SUCCEEDED", FEED_COLUMNS),
        (4, "20240104", jan_datetime(4), "SUCCEEDED", FEED_COLUMNS),
        (5, "20240104", jan_datetime(5), "FAILED", FEED_COLUMNS),
    ]
    rows = [(run_id, *Listing()[:7]) for run_id in range(1, 7)]
    return LoadHistory(
        make_dataset(spark, "job_runs", runs), make_dataset(spark, "load_rows", rows)
    )


def test_rollback_affects_only_changed_partitions_and_is_reversible(history, warehouse):
    table = warehouse.table()
    restore_table(history, table)
    files_before = list_data_files(table, jan(2))
    assert restore_table(history, table, jan_datetime(2)) == {jan(1), jan(4)}
    assert restore_table(history, table, jan_datetime(2)) == set()
    assert values(table.read(), "run_id") == [1, 2]
    restore_table(history, table)
    assert values(table.read(), "run_id") == [2, 3, 4]
    assert list_data_files(table, jan(2)) == files_before


def test_each_partition_is_written_with_its_run_schema(history, warehouse):
    table = warehouse.table()
    write_with_run_schemas(history, table)
    (path,) = list_data_files(table, jan(2))
    assert pq.read_schema(path.removeprefix("file:")).names == [
        "video_title",
        "views",
        "run_id",
    ]
    assert values(table.read(), "run_id", "likes") == [(2, None), (3, 1), (4, 1)]


def test_expiry_retains_loads_needed_for_time_travel_from_cutoff(history, warehouse):
    store_history(history, warehouse)
    retained = [(2, "kept", 1, 1), (3, "kept", 1, 1), (4, "kept", 1, 1)]
    removed = [(1, "expired", 1, 0), (5, "failed", 1, 0), (6, "orphan", 1, 0)]
    assert values(expire_loads(warehouse, jan_datetime(3))) == sorted(
        retained + removed
    )
    rerun_df = expire_loads(warehouse, jan_datetime(3))
    assert values(rerun_df.where("rows_before > 0")) == retained
    stored_history = read_history(warehouse)
    assert [
        values(replaced_table_as_of(stored_history, jan_datetime(day)), "run_id")
        for day in (3, 9)
    ] == [[3], [4]]


@pytest.mark.parametrize(("same_run", "files", "listed"), [(True, 3, 0), (False, 6, 3)])
def test_expiry_deletes_files_from_current_run_and_lists_others_as_unused(
    history, warehouse, tmp_path, monkeypatch, same_run, files, listed
):
    store_history(history, warehouse)
    if not same_run:
        monkeypatch.setattr(filesystem, "_made", set())
    expire_loads(warehouse, jan_datetime(3))
    assert len(list(tmp_path.rglob("run_id=*/*.parquet"))) == files
    assert len(warehouse.table(HISTORY_TABLE).unused_folders()) == listed
