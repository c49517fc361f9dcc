import pytest

from driftload.errors import ConcurrentWriteError
from driftload.sinks import archive as archive_sink
from driftload.sinks.archive import archive_uploads
from driftload.sinks.raw_bucket import assign_tasks, write_daily_files
from driftload.sources.archive import open_archive
from driftload.sources.csv_folder import open_csv_folder
from tests.faults import broken
from tests.feed import (
    Upload,
    append_to_dataset,
    append_uploads,
    key,
    count_lines_by_task,
    values,
    write_csv,
    read_upload_text,
)


def test_daily_files_are_written_with_original_names_and_headers(archive, tmp_path):
    uploads = Upload(key(1), ["b", "", '"a'], "x,y"), Upload("_20240102.csv", [], "z")
    daily_files = archive(*uploads).daily()
    write_daily_files(daily_files, daily_files.lines(), str(tmp_path / "copy"))
    contents = {
        file.name: read_upload_text(file) for file in (tmp_path / "copy").glob("[!.]*")
    }
    assert contents == {key(1): 'x,y\nb\n\n"a\n', "_20240102.csv": "z\n"}


def test_large_file_is_split_into_parts_preserving_line_order(spark, archive, tmp_path):
    daily_files = archive(Upload(key(1), [str(number) for number in range(24)])).daily()
    write_daily_files(
        daily_files, daily_files.lines(), str(tmp_path / "copy"), lines_per_part=2
    )
    assert len(list((tmp_path / "copy" / key(1)).glob("part-*"))) == 12
    copied_df = open_csv_folder(spark, str(tmp_path / "copy")).lines()
    assert values(copied_df, "line_no", "line_text") == values(
        daily_files.lines(), "line_no", "line_text"
    )


def test_each_task_writes_at_most_one_part_regardless_of_file_count(archive, tmp_path):
    uploads = [Upload(key(day), list("abcd"), f"h{day}") for day in range(1, 32)]
    daily_files = archive(*uploads).daily()
    write_daily_files(
        daily_files, daily_files.lines(), str(tmp_path / "copy"), lines_per_part=2
    )
    assert list(count_lines_by_task(tmp_path / "copy").values()) == [2] * 62
    for upload in uploads:
        parts = sorted((tmp_path / "copy" / upload.key).glob("part-*"))
        contents = [part.read_text().splitlines() for part in parts]
        assert contents == [[upload.header, "a", "b"], [upload.header, "c", "d"]]


def test_line_number_gaps_create_no_extra_tasks(spark, tmp_path):
    append_uploads(tmp_path, [Upload(key(1), ["a"], "h")])
    append_to_dataset(
        tmp_path, "feed_lines", [(1, 201, "c"), (1, 200, "b"), (1, 200, "b")]
    )
    daily_files = open_archive(spark, str(tmp_path)).daily()
    write_daily_files(
        daily_files, daily_files.lines(), str(tmp_path / "copy"), lines_per_part=2
    )
    parts = sorted((tmp_path / "copy" / key(1)).glob("part-*"))
    assert [part.read_text() for part in parts] == ["h\na\n", "h\nb\nb\nc\n"]
    assert count_lines_by_task(tmp_path / "copy") == {0: 1, 1: 3}


def test_part_names_stay_sorted_when_task_ids_exceed_five_digits():
    tasks = list(assign_tasks([(1, list(range(99_999))), (2, [7, 0, 3])]))
    assert tasks[-4:] == [
        (1, 99_998, 99_998),
        (2, 0, 100_000),
        (2, 3, 100_001),
        (2, 7, 100_002),
    ]


def test_headers_are_written_when_all_files_are_empty(archive, tmp_path):
    daily_files = archive(Upload(key(1), [], "h"), Upload(key(2), [], None)).daily()
    write_daily_files(daily_files, daily_files.lines(), str(tmp_path / "copy"))
    assert [read_upload_text(tmp_path / "copy" / key(day)) for day in (1, 2)] == [
        "h\n",
        "\n",
    ]


def test_existing_bucket_file_is_not_overwritten(archive, tmp_path):
    write_csv(tmp_path / "copy" / key(1), "kept", header="h")
    daily_files = archive(Upload(key(1), ["new"])).daily()
    with pytest.raises(ConcurrentWriteError):
        write_daily_files(daily_files, daily_files.lines(), str(tmp_path / "copy"))
    assert (tmp_path / "copy" / key(1)).read_text() == "h\nkept\n"


def test_archive_stores_each_version_exactly_once_after_crash(spark, tmp_path):
    bucket_dir = tmp_path / "ads-raw"
    archive_dir = str(tmp_path / "archive")

    def archive_bucket():
        return archive_uploads(open_csv_folder(spark, str(bucket_dir)), archive_dir)

    write_csv(bucket_dir / key(1), "first")
    with broken(archive_sink, "_append", lambda df, folder, name: name == "feed_files"):
        archive_bucket()
    assert (archive_bucket(), archive_bucket()) == (1, 0)
    write_csv(bucket_dir / key(1), "corrected")
    assert archive_bucket() == 1
    uploads = open_archive(spark, archive_dir)
    assert values(uploads.records(), "line_text") == ["corrected", "first"]
    assert values(uploads.daily().records(), "line_text") == ["corrected"]
