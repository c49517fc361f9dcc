"""Compact the small files left by frequent appends into a few files per date partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.control import is_in, create_local_df, cache_small_table
from driftload.errors import VerificationError
from driftload.functions.aggregates import multiset_hash, row_count
from driftload.sinks.table import PartitionValue, PublishedTable

ROWS_PER_FILE = 1_000_000


def compact(table: PublishedTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact partitions to at most `rows_per_file` rows per file and twice the minimum file count.

    Partitions already within these limits are skipped. New files are published only after each
    partition's row count and checksum match the originals, so an interruption never loses data.
    Returns each partition's row count and its file counts before and after compaction.
    """
    layout_df = cache_small_table(_file_layout(table))
    slice_counts = {}
    for partition in layout_df.collect():
        min_files = -(-partition.record_count // rows_per_file)
        if partition.files > 2 * min_files or partition.largest_file > rows_per_file:
            slice_counts[partition.partition_date] = min_files
    if slice_counts:
        _rewrite_partitions(table, slice_counts, rows_per_file)
    files_before_df = layout_df.select("partition_date", "files").toDF(
        "day", "files_before"
    )
    return cache_small_table(
        _file_layout(table)
        .withColumnRenamed("files", "files_after")
        .join(files_before_df, F.col("partition_date").eqNullSafe(F.col("day")))
        .select("partition_date", "record_count", "files_before", "files_after")
    )


def _rewrite_partitions(
    table: PublishedTable, slice_counts: dict[PartitionValue, int], rows_per_file: int
) -> None:
    """Rewrite partitions with one slice per target file, so large ones are written in parallel.

    Rows are assigned to slices by file path and row index rather than by value, so duplicate rows
    spread evenly and task retries are deterministic.
    """
    partition_filter = is_in("partition_date", slice_counts)
    # Safe to broadcast: there is only one row per date.
    slice_counts_df = F.broadcast(
        create_local_df(table.spark, slice_counts.items(), "_day date, _slices bigint")
    )
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    num_tasks = max(
        sum(slice_counts.values()) - len(slice_counts),
        table.spark.sparkContext.defaultParallelism,
    )
    sliced_df = (
        table.read_with_files()
        .where(partition_filter)
        .join(slice_counts_df, F.col("partition_date").eqNullSafe(F.col("_day")))
        .select(*table.schema().names, F.pmod(position_hash, "_slices").alias("_slice"))
        .repartition(num_tasks, "partition_date", "_slice")
    )
    staged = table.stage(
        sliced_df.drop("_slice"), rebalance=False, rows_per_file=rows_per_file
    )
    if _partition_checksums(staged.read()) != _partition_checksums(
        table.read().where(partition_filter)
    ):
        staged.discard()
        raise VerificationError(
            f"the compacted files of {table.full_name} hold other rows"
        )
    table.replace_partitions(staged)


def _file_layout(table: PublishedTable) -> DataFrame:
    files_df = (
        table.read_with_files().groupBy("partition_date", "_metadata.file_path").count()
    )
    return files_df.groupBy("partition_date").agg(
        F.sum("count").alias("record_count"),
        row_count().alias("files"),
        F.max("count").alias("largest_file"),
    )


def _partition_checksums(df: DataFrame) -> set:
    checksum = multiset_hash(*map(F.col, df.columns))
    return set(df.groupBy("partition_date").agg(row_count(), checksum).collect())
