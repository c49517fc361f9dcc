"""Tests for the physical plan properties that determine how a job scales."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from driftload.operators.binding import BindingMode, typed_columns, read_rows
from driftload.operators.events import requested_runs
from driftload.operators.raw_audits import validate_records
from driftload.schema import FEED_SCHEMA
from driftload.session import session_settings
from driftload.sources.archive import open_archive
from driftload.sources.datasets import read_dataset
from tests.feed import Listing, Upload, jan, key, values
from tests.queries.ready_made import QUERIES


def explain_plan(df, mode="simple"):
    explain_settings = {"spark.sql.maxMetadataStringLength": "1000"}
    with redirect_stdout(StringIO()) as output, session_settings(
        df.sparkSession, explain_settings
    ):
        df.explain(mode)
    return output.getvalue()


def count_shuffles(df):
    return len(re.findall(r"\bExchange\b", explain_plan(df)))


@pytest.mark.parametrize("binding", BindingMode)
def test_single_day_read_pushes_down_file_filter_without_shuffle(
    spark, odd_folder, binding
):
    df = read_rows(open_archive(spark, odd_folder).of_day(jan(2)), FEED_SCHEMA, binding)
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(file_id,5\)", explain_plan(df))
    assert count_shuffles(df) == 0 and "Python" not in explain_plan(df)


def test_daily_file_lines_are_not_shuffled_when_auto_broadcast_is_disabled(
    spark, archive
):
    daily_files = archive(Upload(key(1), ["x"]), Upload(key(2), ["y"])).daily()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for files in (
            daily_files,
            daily_files.in_bucket("ads-raw").ids_only(),
            daily_files.numbered_once(),
        ):
            assert count_shuffles(files.lines()) == count_shuffles(files.records()) == 0
            assert values(files.records(), "file_id", "line_text") == [
                (1, "x"),
                (2, "y"),
            ]


def test_stored_manifest_above_threshold_is_not_broadcast(spark, archive):
    files = archive(Upload("a", ["x"]), Upload("b", ["y"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        for records_df in (files.records(), files.current().records()):
            assert "Broadcast" not in explain_plan(records_df)
            assert values(records_df, "object_key", "line_text") == [
                ("a", "x"),
                ("b", "y"),
            ]


def test_published_table_supports_partition_and_column_pruning(table_of):
    views_df = (
        table_of(Listing())
        .read()
        .where("partition_date = '2024-01-01'")
        .select("views")
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2024-01-01", explain_plan(views_df))
    assert "ReadSchema: struct<views:bigint>" in explain_plan(views_df)


@pytest.mark.parametrize(
    "name, count",
    {
        "top_by_views": 0,
        "read_across_type_change": 0,
        "evolve_readd_column": 0,
        "table_diff": 1,
        "load_change_feed": 1,
        "trigger_dispatch": 1,
    }.items(),
)
def test_number_of_shuffles(spark, odd_folder, name, count):
    assert count_shuffles(QUERIES[name](spark, odd_folder)) == count


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, odd_folder):
    ranked_df = QUERIES["top_videos_per_date_category"](spark, odd_folder)
    assert re.search(r"WindowGroupLimit .* Partial", explain_plan(ranked_df))


def test_payload_is_parsed_once_despite_downstream_filters(spark, odd_folder):
    runs_df = requested_runs(read_dataset(spark, odd_folder, "trigger_events"))
    assert explain_plan(runs_df).count("parseJson") == 1


def test_validation_and_cast_codegen_stays_below_jit_method_size_limit(
    spark, odd_folder
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        validated_df = validate_records(open_archive(spark, odd_folder), FEED_SCHEMA)
        code = explain_plan(
            validated_df.select(*typed_columns(FEED_SCHEMA), "reason", "column_name"),
            "codegen",
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
