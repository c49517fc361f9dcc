"""Helpers for shipping Python code to executors and running it with bounded memory."""

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path
from sys import getsizeof
from typing import Any
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import driftload
from driftload.filesystem import StoragePath
from driftload.scratch import get_scratch_root
from driftload.session import apply_default_settings

type Batches = Iterable[pa.RecordBatch]
type Rows = Iterable[dict[str, Any]]

# Limits on how much of a batch is converted to Python objects at a time.
SLICE_BYTES = 4 * 1024 * 1024
SLICE_ROWS = 256
# Keep Arrow batches small: a task holds several at once, all outside Spark-managed memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Prepare a session to run this library's Python UDFs."""
    apply_default_settings(spark, SMALL_BATCH_CONF)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package once per SparkContext, so executors do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(driftload.__file__).parent
    # A package imported from an archive was already shipped with the job.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        staging_dir = StoragePath(spark, get_scratch_root(spark)).new_folder(
            "driftload-code"
        )
        zip_path = staging_dir / f"{staging_dir.name}.zip"
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's rows through `func`, preserving their order."""

    def process_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), SLICE_ROWS)
            for row in batch.slice(start, SLICE_ROWS).to_pylist()
        )
        for chunk in batched(func(rows), SLICE_ROWS):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)

    return map_batches(df, process_partition, schema)


def map_values(
    spark: SparkSession,
    func: Callable[[Any], Any],
    column: Column,
    return_type: pa.DataType,
) -> Column:
    """Apply `func` to each value of a non-null string or binary column."""

    def evaluate(batch: pa.Array) -> pa.Array:
        parts = [
            pa.array(map(func, part.to_pylist()), return_type)
            for part in iter_slices(batch)
        ]
        return pa.chunked_array(parts, return_type).combine_chunks()

    prepare_session(spark)
    return F.arrow_udf(evaluate, from_arrow_type(return_type))(column)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `SLICE_BYTES`. Oversized values are never split."""
    sizes = pc.binary_length(values).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(values)], strict=False):
        yield values[start:end]


class BoundedCache(dict):
    """A cache of `compute` results that evicts all entries when it reaches about `max_bytes`.

    A cache hit is a plain dict lookup, which matters when every word in a corpus is looked up.
    """

    SLOT_BYTES = 56

    def __init__(self, max_bytes: int):
        super().__init__()
        self._max_bytes = max_bytes
        self._bytes = 0

    def compute(self, key: Any) -> Any:
        raise KeyError(key)

    def __missing__(self, key: Any) -> Any:
        value = self.compute(key)
        self.remember(key, value)
        return value

    def remember(self, key: Any, value: Any) -> None:
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        self[key] = value
        self._bytes += self.SLOT_BYTES + getsizeof(key) + getsizeof(value)
