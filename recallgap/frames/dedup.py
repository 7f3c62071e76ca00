"""Deduplication by key, both within a batch and against existing records."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.frames.columns import alias_columns
from recallgap.frames.joins import get_broadcast_limit, hash_table_bytes
from recallgap.frames.scratch import materialize

# Up to _LISTED_KEYS keys are pushed down as an IN list. Larger sets use one min/max range per key
# length, with all lengths of _KEY_LENGTHS or more sharing a single range.
_LISTED_KEYS, _KEY_LENGTHS = 100, 20


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduped = df.groupBy(*key_cols).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduped.select(*key_cols, "_row.*").select(*df.columns)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` value for each key.

    Partial aggregation deduplicates within each task before the shuffle, so hot keys cause no skew.
    """
    return _deduplicate_by_key(df, key_cols, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `order_by` value for each key. Supports streaming input."""
    return _deduplicate_by_key(df, key_cols, order_by, F.max_by)


def _build_pushdown_filter(keys: DataFrame) -> tuple[Column, bool]:
    """Return a Parquet pushdown filter covering all keys, and whether the keys can be broadcast."""
    leading_col = F.col(keys.columns[0])
    length_bucket = F.least(F.length(leading_col.cast("string")), F.lit(_KEY_LENGTHS))
    bucket_stats = (
        keys.groupBy(length_bucket)
        .agg(
            F.min(leading_col).alias("least"),
            F.max(leading_col).alias("greatest"),
            F.count("*").alias("rows"),
            hash_table_bytes(keys).alias("bytes"),
        )
        .collect()
    )
    if sum(row["rows"] for row in bucket_stats) <= _LISTED_KEYS:
        predicates = [
            leading_col.isin(
                [value for value, in keys.select(leading_col).dropna().collect()]
            )
        ]
    else:
        predicates = [
            leading_col.between(row["least"], row["greatest"]) for row in bucket_stats
        ]
    is_broadcastable = sum(row["bytes"] for row in bucket_stats) <= get_broadcast_limit(
        keys.sparkSession
    )
    return reduce(or_, predicates, leading_col.isNull()), is_broadcastable


def anti_join_known(
    batch: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `existing`, using null-safe equality.

    An incremental batch is usually tiny compared to the history, but a plain anti-join would
    shuffle every stored key. Instead, the batch is materialized and its key statistics are used to
    push a filter down to the scan of `existing`, which skips non-matching pages if it is sorted.
    If the batch keys fit the broadcast limit, a broadcast semi-join finds the matching keys, which
    cannot outnumber the batch keys and are broadcast for the anti-join. Otherwise, both sides are
    shuffled for a sort-merge join.
    """
    batch = materialize(batch)
    batch_keys = batch.select(*key_cols)
    pushdown_filter, is_broadcastable = _build_pushdown_filter(batch_keys)
    existing_key_cols = [f"_known_{name}" for name in key_cols]
    existing = existing.where(pushdown_filter).select(
        *alias_columns(key_cols, existing_key_cols)
    )
    join_condition = [
        F.col(left).eqNullSafe(F.col(right))
        for left, right in zip(key_cols, existing_key_cols)
    ]
    if not is_broadcastable:
        return batch.join(existing.hint("merge"), join_condition, "left_anti")
    matched_keys = existing.join(
        F.broadcast(batch_keys), join_condition, "left_semi"
    ).distinct()
    return batch.join(F.broadcast(matched_keys), join_condition, "left_anti")


def get_new_rows(
    batch: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first row by `order_by` for each key in `batch` that is not in `existing`."""
    return anti_join_known(first_per_key(batch, key_cols, order_by), existing, key_cols)


def require_unique_key(df: DataFrame, key_col: str) -> None:
    """Raise `ValueError` if the key column contains nulls or duplicates."""
    violations = (
        df.groupBy(key_col)
        .count()
        .where((F.col("count") > 1) | F.col(key_col).isNull())
    )
    example = violations.first()
    if example is not None:
        raise ValueError(
            f"{key_col} must be filled and unique, but {example['count']} rows have {example[key_col]!r}"
        )
