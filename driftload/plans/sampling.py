"""Deterministic sampling of production files, to test changes on real headers and dirty data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.functions.fields import is_record
from driftload.scratch import materialize
from driftload.sinks.raw_bucket import LINES_PER_PART, write_daily_files
from driftload.sources.raw_files import RawFiles

SAMPLE_HASH_BITS = 53


def sample_into_bucket(
    daily_files: RawFiles, location: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Write a sample of one bucket's daily files to `location`, preserving file names and headers.

    Records are selected by hashing the seed, file ID and line number, so sampling is uniform and
    unaffected by input partitioning or task retries. Returns the sampled records.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    daily_files = daily_files.settled()
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "file_id", "line_no"), 64 - SAMPLE_HASH_BITS
    )
    is_sampled = (sample_hash < int(fraction * 2**SAMPLE_HASH_BITS)) & is_record(
        F.col("line_text")
    )
    columns = ["file_id", "line_no", "partition_date", "line_text"]
    sample_df = materialize(
        daily_files.lines().where(is_sampled).select(*columns, "header_line")
    )
    write_daily_files(daily_files, sample_df, location, int(LINES_PER_PART / fraction))
    return sample_df.select(*columns)
