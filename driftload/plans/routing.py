"""Load files from multiple buckets, routing each to its environment's database."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.concurrency import run_concurrently
from driftload.functions.routing import PRODUCTION, TEST, bucket_environment
from driftload.operators.binding import BindingMode
from driftload.plans.evolution import sync_table_schema
from driftload.plans.staging import stage_files
from driftload.session import use_parsing_settings
from driftload.sinks.table import PublishedTable
from driftload.sinks.warehouse import Warehouse
from driftload.sources.raw_files import RawFiles


def load_by_environment(
    daily_files: RawFiles,
    warehouse: Warehouse,
    binding: BindingMode = BindingMode.NAME,
    now: datetime | None = None,
    keep: Sequence[str] = (),
) -> dict[str, PublishedTable]:
    """Load daily files from test buckets into the test table, and all others into production.

    Each loaded partition is overwritten with the combined files from all of the environment's
    buckets, so reruns are idempotent. `keep` lists manifest columns to store, such as
    `bucket_name`. The two tables load concurrently, and each is published even if the other fails.
    """
    daily_files = daily_files.settled()

    def load_environment(environment: str) -> tuple[str, PublishedTable]:
        env_files = daily_files.where(
            bucket_environment(F.col("bucket_name")) == environment
        )
        env_warehouse = warehouse.for_environment(environment)
        table = env_warehouse.table()
        if table.exists():
            table = sync_table_schema(env_warehouse)
        staged = stage_files(
            env_files, table, env_warehouse.declared_schema(), binding, now, keep
        )
        table.replace_partitions(staged, cleared=env_files.days())
        return environment, table

    with use_parsing_settings(warehouse.spark):
        return dict(
            run_concurrently(warehouse.spark, load_environment, (PRODUCTION, TEST))
        )


def union_environment_tables(tables: Mapping[str, PublishedTable]) -> DataFrame:
    """Union the tables by column name, with a leading `environment` column.

    Missing columns are allowed because the test table may be a schema version ahead.
    """
    tagged_dfs = [
        table.read().select(F.lit(environment).alias("environment"), "*")
        for environment, table in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
