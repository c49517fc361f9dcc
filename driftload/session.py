"""SparkSession creation and default configuration tuned for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# The JVM won't JIT-compile larger methods, so wide schemas run faster without whole-stage codegen.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
SPLITS_PER_CORE = 8
MIN_SPLIT_SIZE = "1m"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LOCAL_STARTUP_SETTINGS = {
    # Batch jobs favor throughput over short GC pauses. Spark's classes fill the default metaspace.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=256m",
    # The planner, tasks and streams run in one JVM, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SQL_SETTINGS = CODEGEN_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    # AQE splits oversized date partitions on write and skewed keys in joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tasks that write only a few date partitions use concurrent writers instead of sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
CLUSTER_SETTINGS = {
    # AQE coalesces an aggregation's small shuffle partitions but cannot split its large ones.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16384",
}
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Keep every core busy when writing a few megabytes across many date partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing local folders on the driver is faster than launching a partition discovery job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it is taken from spark-submit.

    SQL settings from `settings`, spark-submit or the cluster defaults override this module's.
    """
    builder = SparkSession.builder.appName("driftload")
    if master:
        builder = builder.master(master)
        if _is_local_master(master):
            builder = builder.config(map=LOCAL_STARTUP_SETTINGS)
    spark = builder.config(map=STARTUP_SETTINGS | dict(settings or {})).getOrCreate()
    apply_default_settings(spark, SQL_SETTINGS)
    apply_default_settings(
        spark, LOCAL_SETTINGS if is_local(spark) else CLUSTER_SETTINGS
    )
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply SQL settings for the rest of the session, skipping any that are already set."""
    for key, value in _get_unset_settings(spark, settings).items():
        spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    return _is_local_master(spark.sparkContext.master)


def use_parsing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply settings for parsing raw lines, skipping any that are already set.

    Parsing a line costs far more than scanning it, and a load reads only a few archived uploads.
    With Spark's default of one split per core, all the parsing would run on one or two cores.
    """
    num_splits = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = CODEGEN_SETTINGS | {
        "spark.sql.files.minPartitionNum": str(num_splits),
        "spark.sql.files.openCostInBytes": MIN_SPLIT_SIZE,
    }
    return session_settings(spark, _get_unset_settings(spark, settings))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"


def _get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
