import pytest

from driftload.errors import ChangesetError, DailyFileNotFoundError
from driftload.plans.evolution import (
    read_changeset_log,
    evolve_table,
    rebuild_from_raw,
    replay_changesets,
)
from driftload.schema import FEED_SCHEMA, add_column, delete_column
from driftload.sinks.table import PublishedTable
from tests.faults import broken
from tests.feed import (
    Listing,
    Upload,
    list_data_files,
    make_dataset,
    key,
    line,
    make_listings,
    values,
)


def test_adding_and_deleting_column_does_not_rewrite_data_files(table_of):
    table = table_of(Listing())
    files_before = list_data_files(table)
    evolve_table(table, [add_column("comment_count", "LongType", after="views")])
    assert values(table.read()) == [(*Listing()[:2], None, *Listing()[2:])]
    evolve_table(table, [delete_column("comment_count")])
    assert (values(table.read()), list_data_files(table)) == ([Listing()], files_before)


def test_changeset_with_invalid_step_leaves_table_unchanged(table_of):
    table = table_of(Listing())
    with pytest.raises(ChangesetError, match="step 2"):
        evolve_table(table, [delete_column("likes"), delete_column("partition_date")])
    assert values(table.read()) == [Listing()]


def test_re_added_column_is_null_in_existing_rows_and_can_change_type(spark, table_of):
    table = table_of(Listing("old", likes=7))
    evolve_table(table, [delete_column("likes")])
    evolve_table(table, [add_column("likes", "StringType")])
    new_df = make_listings(spark, Listing("new"))
    table.append(new_df.withColumn("likes", new_df.video_category))
    assert values(table.read(), "video_title", "likes") == [
        ("new", "Music"),
        ("old", None),
    ]
    evolve_table(table, [delete_column("likes"), add_column("likes", "StringType")])
    assert values(table.read(), "likes") == [None, None]


def test_replay_logs_every_outcome_and_skips_processed_changesets(spark, table_of):
    table = table_of(Listing())
    changes = [
        (1, 1, "add", "b", "LongType", "a"),
        (2, 1, "add", "a", "LongType", None),
        (3, 1, "delete", "likes", None, None),
    ]
    for steps in (changes[:2], changes):
        replay_changesets(make_dataset(spark, "schema_changes", steps), table)
    assert values(
        read_changeset_log(table), "changeset_id", "schema_version", "refusal"
    ) == [
        (1, 0, "step 1: there is no source column 'a' to go after"),
        (2, 1, None),
        (3, 2, None),
    ]
    assert {"a", "b", "likes"} & set(table.schema().names) == {"a"}


def test_failed_rebuild_preserves_rows_and_declared_schema(
    archive, table_of, warehouse
):
    table = table_of(Listing())
    daily_files = archive(Upload(key(1), [line("new")])).daily()
    with pytest.raises(DailyFileNotFoundError):
        rebuild_from_raw(
            daily_files.in_bucket("mistyped"), warehouse, [delete_column("likes")]
        )
    with broken(PublishedTable, "stage"):
        rebuild_from_raw(daily_files, warehouse, [delete_column("likes")])
    assert (values(table.read()), warehouse.declared_schema()) == (
        [Listing()],
        FEED_SCHEMA,
    )
