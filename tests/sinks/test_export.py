import csv
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from driftload import filesystem
from driftload.control import create_local_df
from driftload.errors import DriftloadError
from driftload.sinks.export import export_query, export_result, read_export
from tests.feed import collect_multiset, values

EDGE_CASE_FRAGMENTS = [
    " ",
    ",",
    '"',
    "\\",
    "\t",
    "\n",
    "\r",
    "\x00",
    "#",
    "null",
    "\ufeff",
    "\U0001f600",
]


def round_trip(df, export_dir):
    export_result(df, str(export_dir))
    return read_export(df.sparkSession, str(export_dir))


def test_round_trip_preserves_special_character_combinations(spark, tmp_path):
    texts = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(EDGE_CASE_FRAGMENTS, repeat=size)
    ]
    df = create_local_df(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    assert collect_multiset(round_trip(df, tmp_path)) == collect_multiset(df)


def test_round_trip_preserves_extreme_values_and_all_null_rows(spark, tmp_path):
    rows = [
        (-(2**63), 5e-324, date.min),
        (2**63 - 1, float("-inf"), date.max),
        (0, float("nan"), date(1582, 10, 10)),
        (None, None, None),
    ]
    df = create_local_df(spark, rows, "count bigint, minutes double, day date")
    assert set(map(repr, collect_multiset(round_trip(df, tmp_path)))) == set(
        map(repr, rows)
    )


def test_round_trip_converts_empty_string_to_null_and_keeps_row(spark, tmp_path):
    df = create_local_df(spark, [("",), (None,), ("a",)], "text string")
    assert values(round_trip(df, tmp_path), "text") == [None, None, "a"]


def test_each_exported_file_is_standard_csv_with_header(spark, tmp_path):
    export_dir = export_query(
        spark, """SELECT 'a,"b"' AS text FROM range(0, 2, 1, 2)""", str(tmp_path)
    )
    files = Path(export_dir.removeprefix("file:")).glob("*.csv")
    contents = [list(csv.reader(file.read_text().splitlines())) for file in files]
    assert contents == [[["text"], ['a,"b"']]] * 2


def test_second_export_overwrites_first(spark, tmp_path):
    with pytest.raises(DriftloadError, match="nothing has been exported"):
        read_export(spark, str(tmp_path))
    export_result(spark.range(5), str(tmp_path))
    assert values(round_trip(spark.sql("SELECT 'new' AS text"), tmp_path)) == [("new",)]


@pytest.mark.parametrize(("same_run", "set_aside"), [(True, 0), (False, 3)])
def test_spark_csv_reader_sees_only_latest_export(
    spark, tmp_path, monkeypatch, same_run, set_aside
):
    export_result(spark.range(0, 3, 1, 3), str(tmp_path))
    if not same_run:
        monkeypatch.setattr(filesystem, "_made", set())
    export_result(spark.range(7, 9), str(tmp_path))
    for recursive in (False, True):
        exported_df = spark.read.csv(
            str(tmp_path), header=True, recursiveFileLookup=recursive
        )
        assert values(exported_df, "id") == ["7", "8"]
    assert len(list(tmp_path.glob("*/*.csv"))) == set_aside


def test_empty_export_succeeds_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "export-notes.csv").write_text("id\n1\n")
    assert values(round_trip(spark.range(0), tmp_path)) == []
    assert (tmp_path / "export-notes.csv").exists()
