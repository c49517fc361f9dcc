"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from driftload.errors import DriftloadError
from driftload.filesystem import OwnedDirectory, StoragePath
from driftload.session import is_local

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise DriftloadError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="driftload-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedDirectory:
    """Create a folder under the scratch root. It persists unless created in a `scratch_scope`."""
    folder = StoragePath(spark, get_scratch_root(spark)).new_folder(
        f"driftload-{purpose}"
    )
    if exit_stack := _cleanup_stack.get():
        exit_stack.callback(folder.remove)
    return folder


def materialize(
    df: DataFrame, folder: StoragePath | None = None, partition_by: str | None = None
) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it as Parquet and reading it back.

    Unlike a checkpoint, the result is compressed, supports pruning and has a known size. Filters on
    `partition_by`, which should be the last column, read only the matching partitions.
    """
    spark = df.sparkSession
    location = str(folder or create_scratch_folder(spark, "step"))
    df.write.parquet(location, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. They must not be read later."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield
