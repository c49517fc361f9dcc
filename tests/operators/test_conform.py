from datetime import datetime

from driftload.control import create_local_df
from driftload.functions.dates import utc
from driftload.operators.conform import (
    conform_to_schema,
    stamp_processed_at,
    stamp_run_lineage,
)
from driftload.schema import FEED_SCHEMA
from tests.feed import Listing, collect_multiset, make_listings, values


def test_conform_applies_target_schema_and_is_idempotent(spark):
    rows = [("x", "7", 25, "a"), ("y", "many", None, "b")]
    source_schema = "surplus string, views string, video_duration_minutes bigint, video_title string"
    conformed_df = conform_to_schema(
        create_local_df(spark, rows, source_schema), FEED_SCHEMA
    )
    assert conformed_df.schema == FEED_SCHEMA
    assert values(conformed_df) == [
        ("a", 7, None, None, None, 25.0, None),
        ("b", *[None] * 6),
    ]
    assert collect_multiset(
        conform_to_schema(conformed_df, FEED_SCHEMA)
    ) == collect_multiset(conformed_df)


def test_processed_at_defaults_to_same_current_timestamp_for_all_rows(spark):
    start_time = utc()
    (processed_at,) = collect_multiset(
        stamp_processed_at(spark.range(100)), "processed_at"
    )
    assert start_time <= datetime.fromisoformat(processed_at) <= utc()


def test_stamp_run_lineage_is_idempotent(spark):
    stamped_df = stamp_run_lineage(
        make_listings(spark, Listing(), Listing(day=None)), "run-7"
    )
    assert values(stamped_df, "job_run_id", "ver_date") == [
        ("run-7", None),
        ("run-7", "20240101"),
    ]
    assert collect_multiset(stamp_run_lineage(stamped_df, "run-7")) == collect_multiset(
        stamped_df
    )
