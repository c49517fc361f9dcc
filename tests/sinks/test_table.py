from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from driftload.errors import DriftloadError, SchemaMismatchError
from driftload.session import session_settings
from driftload.sinks import table as table_module
from driftload.sinks.registration import CatalogEntry
from tests.faults import INJECTED_FAULT_MESSAGE, broken
from tests.feed import Listing, list_data_files, jan, make_listings, values

ROWS = Listing("none", day=None), Listing("one", day=jan(1)), Listing("two", day=jan(2))


def read_titles(table):
    return values(table.read(), "video_title")


def test_table_is_date_partitioned_snappy_parquet_and_preserves_column_order(
    spark, table_of
):
    table = table_of(*ROWS)
    assert values(spark.sql(f"SELECT * FROM {table.full_name}")) == list(ROWS)
    assert table.partitions() == [jan(1), jan(2), None]
    (file,) = list_data_files(table, jan(1))
    assert "/partition_date=2024-01-01/" in file
    footer = pq.read_metadata(file.removeprefix("file:"))
    assert footer.row_group(0).column(0).compression == "SNAPPY"


def test_replace_overwrites_schema(spark, table_of):
    table = table_of(*ROWS)
    table.replace(spark.range(1).select(F.lit(jan(9)).alias("partition_date"), "id"))
    assert values(table.read()) == [(jan(9), 0)]


def test_replace_partitions_preserves_files_in_other_partitions(spark, table_of):
    table = table_of(*ROWS)
    files_before = list_data_files(table, jan(2))
    table.replace_partitions(
        make_listings(spark, Listing("new", day=jan(1))), cleared=[None]
    )
    assert read_titles(table) == ["new", "two"]
    assert list_data_files(table, jan(2)) == files_before


def test_append_and_replace_can_read_from_target_table(table_of):
    table = table_of(*ROWS)
    table.append(table.read())
    table.replace(table.read().where("video_title = 'one'"))
    assert read_titles(table) == ["one", "one"]


def test_failed_write_leaves_table_unchanged_and_no_orphan_folders(table_of):
    table = table_of(*ROWS)
    failing_expr = F.when(
        F.col("video_title") == "two", F.raise_error(INJECTED_FAULT_MESSAGE)
    ).otherwise("changed")
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        staged = table.stage(
            table.read().withColumn("video_title", failing_expr), rebalance=False
        )
        table.replace(staged, {"progress": 1})
    assert values(table.read()) == list(ROWS)
    assert (table.notes(), table.unused_folders()) == ({}, [])


def test_snapshot_remains_readable_after_next_publish(spark, table_of):
    table = table_of(*ROWS)
    snapshot_df = table.read()
    table.replace(make_listings(spark, Listing("new")))
    assert values(snapshot_df) == list(ROWS)


def test_table_is_recovered_when_catalog_is_empty(spark, warehouse, table_of):
    table_of(*ROWS).append(make_listings(spark), {"progress": 1})
    spark.sql(f"DROP VIEW {warehouse.table().full_name}")
    for entry in spark.catalog.listTables(warehouse.database):
        spark.sql(f"DROP TABLE {warehouse.database}.{entry.name}")
    (table,) = warehouse.published_tables()
    assert (values(table.read()), table.notes()) == (list(ROWS), {"progress": 1})


def test_publish_interrupted_before_catalog_update_is_recovered(
    spark, warehouse, table_of
):
    table = table_of(*ROWS)
    with broken(CatalogEntry, "show"):
        table.replace(make_listings(spark, Listing("new")))
    assert values(spark.table(table.full_name)) == list(ROWS)
    assert read_titles(warehouse.table()) == ["new"]


def test_append_rejects_column_type_mismatch(table_of):
    table = table_of(*ROWS)
    with pytest.raises(SchemaMismatchError, match="views"):
        table.append(table.read().withColumn("views", F.lit("many")))
    assert values(table.read()) == list(ROWS)


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    table = warehouse.table("taken", partition_by=None)
    spark.range(2).write.saveAsTable(table.full_name)
    with pytest.raises(DriftloadError, match="managed table"):
        table.create_if_absent(spark.range(1).schema)
    assert spark.table(table.full_name).count() == 2


def test_files_from_previous_runs_are_listed_as_unused_but_not_deleted(table_of):
    (first_file,) = list_data_files(table_of(Listing("first")))
    table_of(Listing("second"))
    table = table_of(Listing("third"))
    unused_dirs = tuple(table.unused_folders())
    (current_file,) = list_data_files(table)
    assert (
        len(unused_dirs) == 2
        and first_file.startswith(unused_dirs)
        and not current_file.startswith(unused_dirs)
    )
    assert Path(first_file.removeprefix("file:")).exists()


def test_external_data_is_read_in_place_and_never_deleted(spark, warehouse, tmp_path):
    df = make_listings(spark, *ROWS)
    location = str(tmp_path / "old")
    table = warehouse.table()
    df.write.parquet(location)
    table.adopt(location, df.schema)
    assert all(location in file for file in list_data_files(table))
    with pytest.raises(DriftloadError, match="no partitions"):
        table.drop_partitions([jan(1)])
    for _ in range(3):
        table.replace(table.read())
    assert values(table.read()) == values(spark.read.parquet(location)) == list(ROWS)


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    skewed_date = F.when(F.col("id") % 100 == 0, jan(2)).otherwise(jan(1))
    table = warehouse.table()
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.replace(
            spark.range(0, 200_000, 1, 8).withColumn("partition_date", skewed_date)
        )
    assert len(list_data_files(table, jan(1))) >= 4
    assert len(list_data_files(table, jan(2))) == 1


def test_metadata_overhead_per_append_stays_constant(spark, warehouse, table_of):
    table = table_of(*ROWS)
    staged = table.stage(make_listings(spark, Listing("more")))
    registered_partition_counts = []
    for _ in range(200):
        with patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
            table.append(staged)
        registered_partition_counts.append(
            sum(call.args[0].count("PARTITION (") for call in sql_spy.call_args_list)
        )
    assert set(registered_partition_counts) == {1}
    registration_files = sorted(
        Path(str(table.folder).removeprefix("file:")).glob("_registrations/*.json")
    )
    assert registration_files[-1].stat().st_size == registration_files[1].stat().st_size
    assert warehouse.table()._current() == table._current()


def test_repeated_partition_overwrites_do_not_affect_active_readers(
    spark, warehouse, table_of, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_CONDITIONS", 1)
    table, previous_title = table_of(*ROWS), "one"
    for title in "abcde":
        snapshot_df = table.read()
        table.replace_partitions(make_listings(spark, Listing(title)))
        assert values(snapshot_df, "video_title") == sorted(
            [previous_title, "none", "two"]
        )
        assert read_titles(warehouse.table()) == [title, "none", "two"]
        previous_title = title
    assert len(spark.catalog.listTables(warehouse.database)) == 3


def test_column_readded_by_append_does_not_restore_old_values(spark, table_of):
    table = table_of(Listing("old", likes=1))
    table.redeclare(table.read().drop("likes").schema, added=[])
    table.append(make_listings(spark, Listing("new", likes=2)))
    assert values(table.read()) == [Listing("new", likes=2), Listing("old", likes=None)]
