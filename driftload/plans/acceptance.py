"""End-to-end acceptance check: load a known file into the test database and verify the table."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftload.functions.dates import parse_batch_date
from driftload.functions.routing import TEST
from driftload.operators.binding import BindingMode
from driftload.operators.conform import conform_to_schema
from driftload.operators.diff import MISSING, UNEXPECTED, diff_rows
from driftload.plans.daily_load import LoadOptions, load_day_with_retry
from driftload.sinks.warehouse import DATABASE, Warehouse
from driftload.sources.locations import open_bucket
from driftload.sources.raw_files import RawFiles, get_daily_keys

log = logging.getLogger(__name__)

# Placeholder in the expected rows, replaced with the batch date when the check runs.
DATE_PLACEHOLDER = "yyyy-mm-dd"
DIFFERENCES_TABLE = "acceptance_differences"


@dataclass(frozen=True)
class AcceptanceReport:
    differences: DataFrame
    missing_count: int
    unexpected_count: int

    @property
    def passed(self) -> bool:
        return not (self.missing_count or self.unexpected_count)

    def __str__(self) -> str:
        status = "passed" if self.passed else "failed"
        return f"{status}: {self.missing_count} rows missing, {self.unexpected_count} unexpected"


def cast_expected_rows(
    expected_df: DataFrame, schema: StructType, day: date
) -> DataFrame:
    """Cast manually maintained rows to the loaded schema, so that `25` and `25.0` compare equal."""
    dated_df = expected_df.replace(DATE_PLACEHOLDER, day.isoformat(), "partition_date")
    return conform_to_schema(dated_df.replace("", None), schema)


def run_acceptance_check(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    ver_date: str,
    expected_df: DataFrame,
    binding: BindingMode = BindingMode.NAME,
    database: str = DATABASE,
) -> AcceptanceReport:
    """Run `check_daily_load` for `ver_date` using the given raw bucket and warehouse locations."""
    day = parse_batch_date(ver_date)
    bucket = open_bucket(spark, input_location, get_daily_keys(day))
    return check_daily_load(
        bucket, Warehouse(spark, output_location, database), day, expected_df, binding
    )


def check_daily_load(
    bucket: RawFiles,
    warehouse: Warehouse,
    day: date,
    expected_df: DataFrame,
    binding: BindingMode,
) -> AcceptanceReport:
    """Load a day and compare the table with `expected_df` (all strings), ignoring the load time.

    Always writes to the test database, regardless of the location names.
    """
    test_warehouse = warehouse.for_environment(TEST)
    load_report = load_day_with_retry(
        bucket, test_warehouse, day, LoadOptions(binding, allow_empty=True)
    )
    actual_df = load_report.table.read()
    diff_table = test_warehouse.table(DIFFERENCES_TABLE, partition_by=None)
    observation = Observation()
    diff_df = diff_rows(
        cast_expected_rows(expected_df, actual_df.schema, day), actual_df
    )
    observed_df = diff_df.observe(
        observation, _count_diff_rows(MISSING), _count_diff_rows(UNEXPECTED)
    )
    diff_table.replace(diff_table.stage(observed_df, rebalance=False))
    report = AcceptanceReport(
        diff_table.read(), observation.get[MISSING], observation.get[UNEXPECTED]
    )
    log.info("the acceptance check %s", report)
    return report


def _count_diff_rows(side: str) -> Column:
    return F.zeroifnull(F.sum(F.when(F.col("side") == side, F.col("row_count")))).alias(
        side
    )
