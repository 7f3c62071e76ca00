"""Join strategy selection based on measured sizes rather than optimizer estimates.

Spark estimates sizes from compressed bytes and ignores `explode`, so it can be far off for
derived DataFrames. Measuring triggers a job, so pass a DataFrame that is cheap to recompute.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark config key for the maximum broadcast size in bytes, and its default.
BROADCAST_LIMIT_KEY = "spark.recallgap.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def hash_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the approximate hash table size of the rows, in bytes."""
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    return F.zeroifnull(
        F.sum(F.octet_length(row_text).cast("long") + _ROW_OVERHEAD_BYTES)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Measure the DataFrame and return whether it fits within the broadcast limit."""
    return df.agg(hash_table_bytes(df)).first()[0] <= get_broadcast_limit(
        df.sparkSession
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, otherwise a sort-merge join hint.

    In a sort-merge join, adaptive query execution splits the other side's skewed partitions, but
    only if both sides come directly from a shuffle. The rebalance hint forces that shuffle, at the
    cost of discarding an aggregate's existing partitioning.
    """
    return F.broadcast(df) if can_broadcast(df) else df.hint("rebalance").hint("merge")


def prefilter_by_keys(large_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table with a broadcast semi-join on `keys` to reduce a later shuffle.

    This is only an optimization: if the keys are too large to broadcast, no rows are filtered.
    """
    if not can_broadcast(keys):
        return large_df
    return large_df.join(F.broadcast(keys), keys.columns, "left_semi")
