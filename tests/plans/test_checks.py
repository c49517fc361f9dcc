from math import sqrt

import pytest

from driftload.functions.routing import TEST
from driftload.plans.acceptance import run_acceptance_check
from driftload.plans.quarantine import quarantine_malformed
from driftload.plans.rehearsal import dry_run_schema_change
from driftload.plans.sampling import sample_into_bucket
from driftload.schema import FEED_SCHEMA, add_column, delete_column
from driftload.sources.archive import open_archive
from tests.feed import (
    NOW,
    Listing,
    Upload,
    append_to_dataset,
    make_dataset,
    key,
    line,
    values,
    write_csv,
    read_upload_text,
)


def make_expected_rows(spark, *titles):
    defaults = "10", "c", "100", "1", "2.50", "Music", "yyyy-mm-dd", "<any>"
    return make_dataset(spark, "check_rows", [(title, *defaults) for title in titles])


def test_acceptance_check_counts_mismatches_without_modifying_production(
    spark, tmp_path, warehouse, table_of
):
    production_table = table_of(Listing("live"))
    write_csv(tmp_path / "raw" / key(1), line("a"), line("b"))
    locations = (str(tmp_path / "raw"), warehouse.location)
    expected_df = make_expected_rows(spark, *"aaa")
    report = run_acceptance_check(
        spark, *locations, "20240101", expected_df, database=warehouse.database
    )
    assert str(report) == "failed: 2 rows missing, 1 unexpected"
    assert values(production_table.read(), "video_title") == ["live"]


def test_dry_run_applies_change_to_test_schema_file_and_expected_rows(
    spark, tmp_path, warehouse, archive
):
    source = archive(Upload(key(1), [line('"a,b"')]))
    output_dir = tmp_path / "changed"
    steps = [delete_column("views"), add_column("rank", "LongType", after="likes")]
    expected_df = make_expected_rows(spark, "a,b")
    change_args = steps, {"rank": "7"}, warehouse, str(output_dir)
    assert dry_run_schema_change(source, "20240101", expected_df, *change_args).passed
    assert (
        read_upload_text(output_dir / key(1)).splitlines()[1]
        == '"a,b",c,100,1,7,2.5,Music'
    )
    assert "rank" in warehouse.for_environment(TEST).declared_schema().names
    assert warehouse.declared_schema() == FEED_SCHEMA


def test_every_record_is_either_clean_or_quarantined(archive, warehouse):
    # The malformed records are synthetic.
    lines = ["1,2,a", ",-1,", "x,y,a", "x,2", "1,2,a,b", " "]
    result = quarantine_malformed(
        archive(Upload("a", lines, "likes,views,other")), warehouse
    )
    assert values(result.clean.read(), "line_no", "views", "likes") == [
        (2, 2, 1),
        (3, -1, None),
    ]
    assert values(result.quarantine.read(), "line_text", "reason", "column_name") == [
        ("1,2,a,b", "too_many_fields", None),
        ("x,2", "too_few_fields", None),
        ("x,y,a", "bad_number", "views"),
    ]


def test_clean_table_is_empty_when_all_records_are_quarantined(archive, warehouse):
    result = quarantine_malformed(archive(Upload("a", ["short"])), warehouse)
    assert (result.clean.read().count(), result.quarantine.read().count()) == (0, 1)


def test_sample_is_uniform_and_independent_of_input_layout(spark, tmp_path):
    lines = [(1, i, "same" if i % 2 else f"line {i}") for i in range(2, 20_002)]
    blank_lines = [(1, i, " ") for i in range(20_002, 21_000)]

    def run_sampling(name, batches, seed):
        append_to_dataset(
            tmp_path / name, "feed_files", [(1, "ads-raw", key(1), NOW, "head")]
        )
        for batch in batches:
            append_to_dataset(tmp_path / name, "feed_lines", batch)
        daily_files = open_archive(spark, str(tmp_path / name)).daily()
        sampled_df = sample_into_bucket(
            daily_files, str(tmp_path / name / "out"), 0.05, seed
        )
        return values(sampled_df, "file_id", "line_no", "line_text")

    sampled_rows = run_sampling("whole", [lines + blank_lines], seed=1)
    assert set(sampled_rows) < set(lines)
    for subset in (lines, lines[::2], lines[1::2], lines[:10_000]):
        expected_count = 0.05 * len(subset)
        assert abs(len(set(sampled_rows) & set(subset)) - expected_count) < 4 * sqrt(
            expected_count
        )
    output_lines = read_upload_text(tmp_path / "whole" / "out" / key(1)).splitlines()
    assert output_lines == ["head", *(text for *_, text in sampled_rows)]
    assert run_sampling("dealt", [lines[::-2], lines[::2]], seed=1) == sampled_rows
    assert run_sampling("reseeded", [lines], seed=2) != sampled_rows


def test_sampling_rejects_out_of_range_fraction(archive, tmp_path):
    with pytest.raises(ValueError, match="fraction"):
        sample_into_bucket(archive().daily(), str(tmp_path), 5)
