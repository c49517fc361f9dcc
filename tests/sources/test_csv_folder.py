import os

import pytest

from driftload.errors import DriftloadError
from driftload.filesystem import StoragePath
from driftload.operators.binding import BindingMode, read_rows
from driftload.schema import FEED_SCHEMA
from driftload.session import session_settings
from driftload.sources.csv_folder import open_csv_folder
from driftload.sources.locations import open_bucket
from tests.feed import Upload, collect_multiset, key, line, values, write_csv
from tests.odd_tables import MALFORMED_LINES


def test_csv_file_matches_archived_copy(spark, tmp_path, archive):
    write_csv(tmp_path / "raw" / key(1), *MALFORMED_LINES)
    original = open_csv_folder(spark, str(tmp_path / "raw"))
    archived = archive(Upload(key(1), MALFORMED_LINES))
    assert collect_multiset(original.records(), "line_text") == collect_multiset(
        archived.records(), "line_text"
    )
    columns = "line_no", "line_text"
    assert collect_multiset(original.lines(), *columns) == collect_multiset(
        archived.lines(), *columns
    )


def test_positional_binding_matches_spark_csv_reader(spark, tmp_path):
    write_csv(tmp_path / key(1), *MALFORMED_LINES)
    df = read_rows(
        open_csv_folder(spark, str(tmp_path)), FEED_SCHEMA, BindingMode.POSITION
    )
    assert collect_multiset(df) == collect_multiset(
        spark.read.csv(str(tmp_path), FEED_SCHEMA, header=True, escape='"')
    )


def test_reads_hidden_files_and_names_with_glob_characters(spark, tmp_path):
    keys = ["_20240101.csv", "a b[1]*.csv", "100%25.csv", "in/_old/a.csv", "notes.txt"]
    for name in keys:
        write_csv(tmp_path / name, name, header="a.b,`c`,*")
    records_df = open_csv_folder(spark, str(tmp_path)).records()
    assert values(records_df, "object_key", "line_text") == [
        (name, name) for name in sorted(keys)
    ]


def test_handles_empty_files_blank_headers_and_crlf(spark, tmp_path):
    contents = {
        "none.csv": b"",
        "bare.csv": b"h",
        "blank.csv": b"\nx\n",
        "dos.csv": b"h\r\ny\r\nh",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = open_csv_folder(spark, str(tmp_path))
    headers = dict(values(files.manifest, "object_key", "header_line"))
    assert headers == {
        "none.csv": None,
        "bare.csv": "h",
        "blank.csv": "",
        "dos.csv": "h",
    }
    records = values(files.records(), "object_key", "line_text")
    assert records == [("blank.csv", "x"), ("dos.csv", "h"), ("dos.csv", "y")]


def test_large_file_is_split_across_partitions_and_keeps_line_numbers(spark, tmp_path):
    write_csv(tmp_path / "_20240101.csv", *map(str, range(2, 3000)))
    files = open_csv_folder(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert files.records().selectExpr("spark_partition_id()").distinct().count() > 5
        assert files.records().count() == 2998
        numbered_lines = values(files.lines(), "line_no", "line_text")
    assert numbered_lines == [(line_no, str(line_no)) for line_no in range(2, 3000)]


def test_directory_of_part_files_is_read_as_one_upload(spark, tmp_path):
    write_csv(tmp_path / key(1) / "part-0.csv", "a", "b")
    write_csv(tmp_path / key(1) / "part-1.csv", "c")
    (tmp_path / key(1) / "_SUCCESS").touch()
    lines_df = open_csv_folder(spark, str(tmp_path)).daily().lines()
    assert values(lines_df, "line_no", "line_text") == [(2, "a"), (3, "b"), (4, "c")]


def test_file_id_is_stable_until_reupload(spark, tmp_path):
    def get_file_ids():
        return values(open_csv_folder(spark, str(tmp_path)).manifest, "file_id")

    write_csv(tmp_path / key(1), line("a"))
    original_ids = get_file_ids()
    assert get_file_ids() == original_ids
    os.utime(tmp_path / key(1), (0, 0))
    assert get_file_ids() != original_ids


def test_empty_bucket_has_no_records_and_missing_bucket_raises(spark, tmp_path):
    assert open_bucket(spark, str(tmp_path)).records().count() == 0
    with pytest.raises(DriftloadError, match="neither a folder"):
        open_bucket(spark, str(tmp_path / "nowhere"))


def test_headers_are_read_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(StoragePath, "first_line")
    for day in range(1, 6):
        write_csv(
            tmp_path / key(day), *["filler"] * 10**day, header=f"\ufeffheader {day}"
        )
    headers = values(
        open_csv_folder(spark, str(tmp_path)).manifest, "object_key", "header_line"
    )
    assert headers == [(key(day), f"header {day}") for day in range(1, 6)]
