"""Top-n selection and row numbering, always under a total order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallgap.frames.scratch import materialize


def descending_order(metric: str, *tie_breakers: str) -> list[Column]:
    """Return a sort order: `metric` descending, then tie-breakers ascending with nulls last.

    Null metrics sort first so that they surface for review instead of being dropped by a limit.
    """
    return [F.desc_nulls_first(metric), *map(F.asc_nulls_last, tie_breakers)]


def add_position_single_partition(
    df: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Prepend a 1-based `position` column. Runs in one partition, so limit the input first."""
    return df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def compute_block_offsets(df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Compute each block's `_shift`, the offset from its `_row` ids to 1-based global positions.

    `_row` must be consecutive within a block. Blocks are ordered by `block_cols`, and only the
    per-block aggregates are shuffled to a single partition.
    """
    preceding_count = F.sum("_size").over(Window.orderBy(*block_cols)) - F.col("_size")
    return (
        df.groupBy(*block_cols)
        .agg(F.count("*").alias("_size"), F.min("_row").alias("_first"))
        .select(*block_cols, (preceding_count - F.col("_first") + 1).alias("_shift"))
    )


def add_global_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Prepend a consecutive, 1-based `position` column to a DataFrame of any size.

    Rows are range-partitioned by the sort and numbered within each partition. Range boundaries
    come from sampling, so the sorted rows are materialized to keep the partitioning stable.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_offsets = compute_block_offsets(sorted_df, ["_range"])
    return sorted_df.join(F.broadcast(partition_offsets), "_range").select(
        (F.col("_row") + F.col("_shift")).alias("position"), *df.columns
    )


def top(
    df: DataFrame, n: int | None, order_by: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows overall or in each `per` group, with `position` prepended.

    Each task limits its rows to `n` (per group) before the shuffle, so skewed groups add no
    extra cost. With `n=None`, all rows are kept.
    """
    if per:
        position = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
        ranked = df.select(position.alias("position"), "*")
        return ranked if n is None else ranked.where(F.col("position") <= n)
    if n is None:
        return add_global_position(df, order_by)
    return add_position_single_partition(df.orderBy(*order_by).limit(n), order_by)
