"""Detect duplicate uploads, regardless of record order or file name."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.functions.aggregates import multiset_hash, row_count
from driftload.scratch import materialize
from driftload.sources.raw_files import RawFiles


def find_duplicate_files(files: RawFiles) -> DataFrame:
    """Map each file with records to the earliest upload with the same records, and count copies.

    Per-file checksums identify candidate groups in one scan. Only the candidates' lines are then
    shuffled, to verify that they are equal. On a checksum collision the search is retried with a
    new seed, so the result is exact.
    """
    for seed in count():
        groups = materialize(_group_by_checksum(files, seed))
        if _are_exact_duplicates(
            files.with_manifest(groups.where(F.col("copies") > 1))
        ):
            return groups


def _group_by_checksum(files: RawFiles, seed: int) -> DataFrame:
    content_key = ["record_count", "checksum"]
    checksums = materialize(
        files.records()
        .groupBy("file_id", "uploaded_at")
        .agg(
            row_count().alias("record_count"),
            multiset_hash(F.lit(seed), F.col("line_text")).alias("checksum"),
        )
    )
    originals = checksums.groupBy(*content_key).agg(
        F.min_by("file_id", F.struct("uploaded_at", "file_id")).alias(
            "original_file_id"
        ),
        row_count().alias("copies"),
    )
    groups = checksums.join(originals, content_key)
    return groups.select("file_id", "record_count", "original_file_id", "copies")


def _are_exact_duplicates(candidates: RawFiles) -> bool:
    """Check that each line occurs the same number of times in every file of its group."""
    line_key = ["original_file_id", "copies", "line_text"]
    counts = (
        candidates.records()
        .groupBy(*line_key, "file_id")
        .agg(row_count().alias("repeats"))
    )
    file_counts = counts.groupBy(*line_key, "repeats").agg(row_count().alias("files"))
    return file_counts.where(F.col("files") != F.col("copies")).isEmpty()
