"""Shared setup for the built-in queries: a fixed timestamp and an isolated warehouse per run."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from driftload.functions.routing import ENVIRONMENT_BUCKETS, PRODUCTION, TEST
from driftload.operators.binding import BindingMode
from driftload.plans.daily_load import LoadOptions
from driftload.scratch import create_scratch_folder
from driftload.sinks.table import PublishedTable
from driftload.sinks.warehouse import Warehouse
from driftload.sources.archive import open_archive
from driftload.sources.datasets import dataset_path, read_dataset
from driftload.sources.raw_files import RawFiles

FIXED_NOW = datetime(2024, 2, 1, 6)
# Date of the supplier's full listing, which is the largest file.
FULL_LISTING_DATE = "20240115"
RAW_BUCKET = ENVIRONMENT_BUCKETS[PRODUCTION].raw
TEST_BUCKET = ENVIRONMENT_BUCKETS[TEST].raw
# Bind columns by position, ignoring header names, and overwrite even if the file is empty.
POSITIONAL_LOAD_OPTIONS = LoadOptions(BindingMode.POSITION, allow_empty=True)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark, str(create_scratch_folder(spark, "warehouse")), f"ads_{uuid4().hex[:12]}"
    )


def read_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "video_stats")


def production_days(spark: SparkSession, sf_dir: str) -> RawFiles:
    """Return the daily files from the production bucket."""
    return open_archive(spark, sf_dir).in_bucket(RAW_BUCKET).daily()


def create_feed_table(warehouse: Warehouse, sf_dir: str) -> PublishedTable:
    """Publish the listings as the warehouse's date-partitioned feed table."""
    table = warehouse.table()
    table.replace(read_listings(warehouse.spark, sf_dir))
    return table


def register_listings(warehouse: Warehouse, sf_dir: str) -> PublishedTable:
    """Register the listings in place as the feed table, for jobs that only change the schema."""
    table = warehouse.table()
    table.adopt(
        dataset_path(sf_dir, "video_stats"),
        read_listings(warehouse.spark, sf_dir).schema,
    )
    return table


def create_external_feed_table(spark: SparkSession, sf_dir: str) -> PublishedTable:
    return register_listings(create_scratch_warehouse(spark), sf_dir)


def publish_and_read(
    df: DataFrame, table_name: str, partition_by: str | None = "partition_date"
) -> DataFrame:
    """Publish `df` as a new table and read it back."""
    table = create_scratch_warehouse(df.sparkSession).table(table_name, partition_by)
    table.replace(df)
    return table.read()
