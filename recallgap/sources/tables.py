"""Read input tables from a data directory and clone them into a scratch store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recallgap import folders
from recallgap.frames.scratch import new_scratch_path
from recallgap.schemas import INPUT_TABLES
from recallgap.session import run_concurrently
from recallgap.sources.store import BASE_TABLE_KEYS, Store
from recallgap.sources.versions import AppendTable

_RAW_FEED_TABLES = ("complaint_responses", "recall_responses", "complaint_file_lines")
_TASKS_PER_SPLIT = 16


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan to increase parallelism if it has fewer splits than cores.

    Splits are sized by compressed bytes, which underestimates the cost of parsing text. Large
    inputs already have enough splits and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.select().rdd.getNumPartitions()
    return (
        df.repartition(min(num_cores, _TASKS_PER_SPLIT * num_splits))
        if 0 < num_splits < num_cores
        else df
    )


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of the input table `name`."""
    df = spark.read.schema(INPUT_TABLES[name]).parquet(path)
    return repartition_small_scan(df) if name in _RAW_FEED_TABLES else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    `data_dir` either contains `<name>.parquet` (a file or directory) or is the root of a store.
    In a store, a base table that has not been written yet reads as empty.
    """
    path = f"{data_dir}/{name}.parquet"
    if folders.exists(spark, path):
        return read_parquet(spark, path, name)
    if name in BASE_TABLE_KEYS and is_store(spark, data_dir):
        return Store(spark, data_dir).base_table(name).read()
    raise FileNotFoundError(f"{data_dir} holds no table {name}")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def is_store(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the directory contains any of a store's base tables."""
    return any(folders.exists(spark, f"{data_dir}/{name}") for name in BASE_TABLE_KEYS)


def create_scratch_store(spark: SparkSession, data_dir: str, *names: str) -> Store:
    """Create a store in scratch space containing copies of the named base tables.

    State tables are copied in full. Complaints and recalls have immutable rows, so they are shallow
    clones regardless of size: they reference the source files and accept their own appends.
    """
    clone = Store(spark, new_scratch_path(spark, "store"))
    source = Store(spark, data_dir)

    def copy_table(name: str) -> None:
        table = clone.base_table(name)
        path = f"{data_dir}/{name}.parquet"
        if not isinstance(table, AppendTable):
            table.publish(read_table(spark, data_dir, name), "copy")
        elif folders.exists(spark, path):
            table.link(path)
        elif is_store(spark, data_dir):
            table.link_all(source.base_table(name))
        else:
            raise FileNotFoundError(f"{data_dir} holds no table {name}")

    run_concurrently(spark, (partial(copy_table, name) for name in names))
    clone.seen_ids.link_all(source.seen_ids)
    return clone
