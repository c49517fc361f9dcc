import pytest
from hypothesis import given
from hypothesis import strategies as st

from driftload.errors import ChangesetError
from driftload.schema import (
    COLUMN_TYPES,
    FEED_COLUMNS,
    FEED_SCHEMA,
    ChangeStep,
    add_column,
    delete_column,
    plan_change,
    get_source_schema,
    add_metadata_columns,
)


def test_metadata_columns_are_appended_after_feed_columns():
    table_schema = add_metadata_columns(FEED_SCHEMA)
    assert table_schema.simpleString() == (
        "struct<video_title:string,views:bigint,channel_name:string,channel_subscribers:bigint,"
        "likes:bigint,video_duration_minutes:double,video_category:string,"
        "partition_date:date,processed_at:string>"
    )
    assert all(field.nullable for field in table_schema)
    assert get_source_schema(table_schema) == FEED_SCHEMA


def test_add_column_inserts_after_given_column_or_appends():
    steps = [add_column("a", "LongType", after="views"), add_column("b", "DateType")]
    column_names = plan_change(FEED_SCHEMA, steps).schema.names
    assert column_names == [*FEED_COLUMNS[:2], "a", *FEED_COLUMNS[2:], "b"]


def test_recreated_column_is_reported_as_deleted_and_added():
    change = plan_change(
        FEED_SCHEMA, [delete_column("likes"), add_column("likes", "LongType")]
    )
    assert change.added == change.deleted == {"likes"}


@pytest.mark.parametrize(
    "step, reason",
    [
        (add_column("views", "LongType"), "is taken"),
        (add_column("partition_date", "DateType"), "is taken"),
        (add_column("Region", "StringType"), "does not match"),
        (add_column("region\n", "StringType"), "does not match"),
        (add_column(None, "StringType"), "does not match"),
        (add_column("price", "DecimalType"), "is not one of"),
        (add_column("price", "LongType", after="likes"), "no source column"),
        (delete_column("likes"), "not a source column"),
        (delete_column("processed_at"), "not a source column"),
        (ChangeStep("rename", "views"), "neither add nor delete"),
    ],
)
def test_step_is_validated_after_applying_previous_steps(step, reason):
    with pytest.raises(ChangesetError, match=reason) as exc_info:
        plan_change(FEED_SCHEMA, [delete_column("likes"), step])
    assert exc_info.value.step_index == 1


@given(st.sampled_from(list(COLUMN_TYPES)), st.sampled_from([None, *FEED_COLUMNS]))
def test_adding_then_deleting_column_is_noop(type_name, after):
    change = plan_change(
        FEED_SCHEMA, [add_column("x", type_name, after), delete_column("x")]
    )
    assert (change.schema, change.added, change.deleted) == (FEED_SCHEMA, set(), set())
