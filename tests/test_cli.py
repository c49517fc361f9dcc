import re

import pytest

from driftload import cli
from driftload.sinks.export import read_export
from driftload.sources.datasets import dataset_path
from tests.feed import HEADER, key, line, storage_event, values, write_csv


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys):
    """Run a CLI command in the test Spark session, check its exit status and return its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args, status=0):
        assert cli.main(["--database", warehouse.database, *map(str, args)]) == status
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def raw(tmp_path):
    write_csv(tmp_path / "ads-raw" / key(1), line("first"))
    write_csv(tmp_path / "ads-raw" / key(2), line("second"))
    return tmp_path / "ads-raw"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "ads-processed"


def test_load_change_schema_and_query(run, raw, out):
    run("load", raw, out, status=1)
    run("load", raw, out, "--ver-date", "20240101")
    change_args = (
        "change-schema",
        out,
        "--delete",
        "likes",
        "--add",
        "rank:LongType:views",
    )
    assert "values lost in: likes" in run(*change_args)
    run(*change_args, "--apply", "now", status=1)
    assert "likes" in run("report", out, "preview")
    run(*change_args, "--apply", "now", "--unrehearsed")
    run(*change_args, "--apply", "now", "--unrehearsed", status=1)
    run(
        "trigger",
        raw.parent,
        out.parent,
        "--accumulate",
        "--event",
        storage_event(("a", key(2))),
    )
    stdout = run(
        "query", out, "SELECT video_title FROM video_advertisement WHERE rank IS NULL"
    )
    assert "first" in stdout and "second" in stdout
    run("query", out, "SELECT likes FROM video_advertisement", status=1)


def test_archive_backfill_and_export_report(spark, run, raw, out, tmp_path):
    run("archive", raw, tmp_path / "archive")
    run("backfill", tmp_path / "archive" / "ads-raw", out)
    run("report", out, "count-by-date", "--results", tmp_path / "results")
    report_df = read_export(spark, str(tmp_path / "results"))
    assert values(report_df) == [("20240101", 1), ("20240102", 1)]
    assert run("unused", out) == ""
    assert [
        run("report", out, "preview", "--rows", n).count("Music") for n in (1, 100)
    ] == [1, 2]


def test_load_history_supports_time_travel_until_expired(run, raw, out):
    def load_with_history(ver_date, now):
        run("load", raw, out, "--ver-date", ver_date, "--now", now, "--keep-history")

    def get_titles_as_of(*args):
        return set(re.findall("first|second|north", run("as-of", out, *args)))

    load_with_history("20240101", "2024-01-01T06:00")
    run(
        "change-schema",
        out,
        "--add",
        "region:StringType",
        "--apply",
        "next-load",
        "--unrehearsed",
    )
    write_csv(raw / key(2), "second,north", header="video_title,region")
    load_with_history("20240102", "2024-01-02T06:00")
    assert get_titles_as_of("2024-01-02T14:59+09:00") == {"first"}
    assert get_titles_as_of("2024-01-02T06:00") == {"second", "north"}
    load_with_history("20240101", "2024-01-03T06:00")
    assert "expired" in run("expire", out, "2024-01-04")
    assert get_titles_as_of("2024-01-01T12:00") == set()
    assert get_titles_as_of("2024-01-04", "--accumulate") == {
        "first",
        "second",
        "north",
    }


@pytest.mark.parametrize(
    "name, table",
    {
        "catch-up": "video_advertisement",
        "publish-audited": "video_advertisement",
        "merge": "video_advertisement",
        "rebuild": "video_advertisement",
        "resume": "uploaded_rows",
        "stream": "streamed_listings",
        "quarantine": "clean_records",
    }.items(),
)
def test_load_commands_work_on_empty_warehouse(run, raw, out, name, table):
    run(name, raw, out)
    stdout = run("query", out, f"SELECT video_title FROM {table}")
    assert "first" in stdout and "second" in stdout


def test_migrate_repair_and_compact(run, out, odd_folder):
    run("migrate", dataset_path(odd_folder, "legacy_videos"), out)
    run("deduplicate", out)
    run("fill-column", out, "video_category")
    run("fill-column", out, "channel_name", status=1)
    assert "2023-10-20" in run("compact", out)


def test_sample_and_audit(run, raw, out, tmp_path):
    write_csv(raw / key(3), "third,1.5", header="video_title,spend")
    run("sample", raw, tmp_path / "sampled", "--fraction", "1")
    assert "DoubleType" in run("audit", tmp_path / "sampled", out, "new-columns")


@pytest.mark.parametrize("title, status", [("first", 0), ("other", 1)])
def test_check_exit_status_reflects_validation_result(
    run, raw, out, tmp_path, title, status
):
    expected_path = tmp_path / "expected.csv"
    write_csv(
        expected_path, line(title) + ",yyyy-mm-dd", header=HEADER + ",partition_date"
    )
    run(
        "check",
        raw,
        out,
        "--ver-date",
        "20240101",
        "--expected",
        expected_path,
        status=status,
    )


def test_release_changes_production_only_after_test_load_passes(
    run, raw, out, tmp_path
):
    def run_release(title, column_spec, *sample_args, status):
        expected_path = tmp_path / f"{title}.csv"
        write_csv(
            expected_path,
            line(title) + ",yyyy-mm-dd",
            header=HEADER + ",partition_date",
        )
        test_load_args = raw, out, "--ver-date", "20240101", "--expected", expected_path
        run(
            "release",
            *test_load_args,
            "--add",
            column_spec,
            *sample_args,
            status=status,
        )
        return "spend" in run("report", out, "preview")

    run("load", raw, out, "--ver-date", "20240102")
    assert not run_release("first", "spend:DoubleType", status=1)
    assert not run_release(
        "first", "spend:LongType", "--sample", "spend=12.50", status=1
    )
    assert not run_release(
        "other", "spend:DoubleType", "--sample", "spend=12.50", status=1
    )
    assert run_release("first", "spend:DoubleType", "--sample", "spend=12.50", status=0)


def test_gate_accepts_only_column_type_matching_source_file(run, raw, out, tmp_path):
    write_csv(raw / key(3), line("third") + ",12.50", header=HEADER + ",spend")
    expected_path = tmp_path / "expected.csv"
    write_csv(
        expected_path,
        line("third") + ",12.5,yyyy-mm-dd",
        header=HEADER + ",spend,partition_date",
    )
    gate_args = (
        "gate",
        raw,
        out,
        "--ver-date",
        "20240103",
        "--expected",
        expected_path,
        "--add",
    )
    run(*gate_args, "spend:LongType", status=1)
    assert "spend" not in run("report", out, "preview")
    assert "spend" in run(*gate_args, "spend:DoubleType")
    assert run("load-uploads", raw, out).count("SUCCEEDED") == 3
    assert "SUCCEEDED" not in run("load-uploads", raw, out)
    assert run("trace", out).count("SUCCEEDED") == 3
    assert "12.5" in run("report", out, "preview")


@pytest.mark.parametrize("name", ["backfill", "catch-up", "publish-audited", "merge"])
def test_multi_day_load_commands_apply_pending_schema_change(run, raw, out, name):
    run("load", raw, out, "--ver-date", "20240101")
    run(
        "change-schema",
        out,
        "--add",
        "region:StringType",
        "--apply",
        "next-load",
        "--unrehearsed",
    )
    write_csv(raw / key(3), line("third") + ",north", header=HEADER + ",region")
    run(name, raw, out)
    assert "north" in run("report", out, "preview")
