"""Helpers for running Arrow functions inside Spark tasks, on slices of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recallgap.llm.arrays import RaggedArray, run_start_mask

# Intermediate arrays are many times larger than the input text, so tasks process it in slices.
SLICE_BYTES = 2**20
# Each Arrow batch sent to a Python worker is held in several off-heap copies, so limit its size.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def configure_worker_path(spark: SparkSession) -> None:
    """Add the library's location on the driver to the Python workers' `PYTHONPATH`.

    This works for a checkout on a single machine or a shared mount. Otherwise, use `--py-files`.
    Also limits the Arrow batch size, unless the session has already configured one.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    root = str(Path(__file__).parents[2])
    environment = spark.sparkContext.environment
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, root])


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused and would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_utf8_bytes(text: str | Column) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def slice_by_bytes(column: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split a binary column into row slices, each at most `size` bytes plus one row."""
    end_offsets = np.cumsum(compute.binary_length(column).to_numpy(), dtype=np.int64)
    boundaries = [
        *np.flatnonzero(run_start_mask(end_offsets // size)).tolist(),
        len(column),
    ]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def make_batch_builder(schema: str | StructType) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a record batch with the given Spark schema from named columns."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    sized_by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of `df` holding about `size` bytes of the binary column `sized_by`."""
    configure_worker_path(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[sized_by], size):
                yield build_batch(func(batch[row_slice]))
        release_memory()

    return df.mapInArrow(run, schema)


def map_bytes(
    column: Column,
    func: Callable[[RaggedArray], pa.Array],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of a non-null binary column, producing a column of `return_type`."""
    configure_worker_path(SparkSession.active())

    @F.arrow_udf(return_type)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, size):
                yield func(RaggedArray.from_binary(batch[row_slice]))
        release_memory()

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF a second time.
    return run.asNondeterministic()(column)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to tables that each hold many complete groups, sorted by the integer `key`.

    Intended for millions of small groups, where the overhead of one call per group would dominate.
    """
    configure_worker_path(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield from map(
                    build_batch,
                    func(pa.Table.from_batches([*buffered, batch[:last_group_start]])),
                )
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from map(build_batch, func(pa.Table.from_batches(buffered)))
        release_memory()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
