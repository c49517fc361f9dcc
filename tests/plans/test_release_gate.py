import pytest

from driftload.errors import DailyFileNotFoundError
from driftload.functions.routing import TEST
from driftload.plans.release_gate import (
    run_release_gate,
    release_decisions,
    read_expected_rows_by_name,
)
from driftload.schema import FEED_COLUMNS, FEED_SCHEMA, add_column, delete_column
from tests.feed import HEADER, Listing, Upload, list_data_files, jan, key, line, values

ADD_SPEND = add_column("spend", "DoubleType")


@pytest.fixture
def delivered(archive):
    lines = [
        line("a") + ",12.50",
        line("a") + ",12.50",
        line("b") + ",3",
        line("c") + ",",
        "d",
    ]
    return archive(Upload(key(1), lines, f"{HEADER},spend")).daily()


@pytest.fixture
def expected(delivered):
    return read_expected_rows_by_name(delivered, [*FEED_COLUMNS, "spend"])


def test_releases_only_schema_change_that_matches_source_file(
    warehouse, table_of, delivered, expected
):
    production_table = table_of(Listing("live"), Listing("live"))
    files_before = list_data_files(production_table)
    wrong_type = add_column("spend", "LongType")
    wrong_position = add_column("spend", "DoubleType", after="views")
    for step in (wrong_type, wrong_position, ADD_SPEND, ADD_SPEND):
        run_release_gate([step], delivered, jan(1), expected, warehouse)
    decisions_df = release_decisions(warehouse)
    assert values(decisions_df.drop("reason")) == [
        (1, "blocked", 0, 2, HEADER, 2),
        (2, "blocked", 4, 0, HEADER, 2),
        (3, "released", 0, 0, f"{HEADER},spend", 2),
        (4, "invalid", None, None, f"{HEADER},spend", 2),
    ]
    reasons = dict(values(decisions_df, "change_no", "reason"))
    assert "2 values of spend" in reasons[1] and "4 rows missing" in reasons[2]
    assert "is taken" in reasons[4]
    assert warehouse.declared_schema()["spend"].dataType.simpleString() == "double"
    assert list_data_files(production_table) == files_before


def test_invalid_change_skips_test_load(warehouse, delivered, expected):
    decision = run_release_gate(
        [delete_column("spend")], delivered, jan(1), expected, warehouse
    )
    assert decision.verdict == "invalid"
    assert not warehouse.for_environment(TEST).table().exists()


def test_unexpected_rows_block_release(warehouse, delivered, expected):
    partial_expected_df = expected.where("video_title <> 'b'")
    decision = run_release_gate(
        [ADD_SPEND], delivered, jan(1), partial_expected_df, warehouse
    )
    assert (decision.verdict, decision.missing_count) == ("blocked", 0)
    test_warehouse = warehouse.for_environment(TEST)
    assert (
        test_warehouse.declared_schema() == warehouse.declared_schema() == FEED_SCHEMA
    )
    assert values(test_warehouse.table().read(), "spend") == [
        None,
        None,
        3.0,
        12.5,
        12.5,
    ]


def test_missing_test_file_raises_and_leaves_schemas_unchanged(
    warehouse, delivered, expected
):
    with pytest.raises(DailyFileNotFoundError):
        run_release_gate([ADD_SPEND], delivered, jan(2), expected, warehouse)
    assert warehouse.for_environment(TEST).declared_schema() == FEED_SCHEMA
    assert warehouse.declared_schema() == FEED_SCHEMA
