"""Write raw lines as daily CSV files to a folder that the load jobs can read."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.control import create_local_df
from driftload.filesystem import StoragePath, move_all
from driftload.sources.raw_files import RawFiles

LINES_PER_PART = 2_000_000
PART_COLUMNS = "file_id bigint, part_no bigint, task int, header_line string"


def write_daily_files(
    daily_files: RawFiles,
    lines_df: DataFrame,
    location: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write each daily file under its object key, with its header followed by its lines in order.

    `lines_df` holds rows from `daily_files.lines()`. Each key becomes a folder of part files that
    each include the header and span `lines_per_part` line numbers. Existing keys raise an error.
    Each part is sorted in its own task, so task size stays bounded as file count and size grow.
    """
    spark = lines_df.sparkSession
    bucket = StoragePath(spark, location)
    staging_dir = bucket.new_folder(".staging")
    files = {f"file_id={file.file_id}": file for file in daily_files.manifest.collect()}
    headers = {file.file_id: file.header_line or "" for file in files.values()}
    part_no = F.expr(f"greatest(line_no, 0) div {lines_per_part}")
    file_parts = (
        daily_files.lines().groupBy("file_id").agg(F.collect_set(part_no)).collect()
    )
    assignments = list(assign_tasks(file_parts))
    task_count = 1 + max((task_id for *_, task_id in assignments), default=0)
    parts_df = create_local_df(
        spark, [(*row, headers[row[0]]) for row in assignments], PART_COLUMNS
    )
    is_first = (
        F.row_number().over(Window.partitionBy("file_id", "task").orderBy("line_no"))
        == 1
    )
    header = F.when(F.col("is_first"), F.col("header_line"))
    # Join the header after the sort to avoid buffering a copy of it for every line.
    output_df = (
        lines_df.withColumn("part_no", part_no)
        .join(F.broadcast(parts_df), ["file_id", "part_no"])
        .select("file_id", "task", "line_no", "line_text")
        .repartitionById(task_count, "task")
        .withColumn("is_first", is_first)
        .join(F.broadcast(parts_df.select("task", "header_line")), "task")
        .withColumn("text", F.concat_ws("\n", header, "line_text"))
        .sortWithinPartitions("file_id", "task", "line_no")
    )
    try:
        output_df.select("file_id", "text").write.partitionBy("file_id").text(
            str(staging_dir)
        )
        for empty_partition in files.keys() - staging_dir.names():
            (staging_dir / empty_partition / "part-00000.txt").write_line(
                files[empty_partition].header_line or ""
            )
        move_all(
            (staging_dir / partition, bucket / file.object_key)
            for partition, file in files.items()
        )
    finally:
        staging_dir.remove()


def assign_tasks(
    file_parts: Iterable[tuple[int, list[int]]],
) -> Iterator[tuple[int, int, int]]:
    """Yield `(file_id, part_no, task_id)` for every part, given each file's ID and part numbers.

    A file's parts get consecutive task IDs, so Spark's output file names sort in part order. Spark
    zero-pads IDs to only five digits, so a file's IDs must all have the same padded width.
    """
    task_id = 0
    for file_id, part_nos in sorted(file_parts):
        width_boundary = 10 ** len(f"{task_id:05d}")
        if task_id + len(part_nos) > width_boundary:
            task_id = width_boundary
        for part_no in sorted(part_nos):
            yield file_id, part_no, task_id
            task_id += 1
