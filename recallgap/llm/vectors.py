"""Helpers shared by both vector searches: validation, matrix conversion and top-k selection."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.frames.ranking import top
from recallgap.llm.arrays import index_within_run


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` where both are non-null and all components are finite."""
    has_invalid_component = F.exists(
        "embedding", lambda x: x.isNull() | ~(F.abs(x) < float("inf"))
    )
    return (
        df.select(F.col("vec_id").cast("long"), "embedding")
        .dropna()
        .where(~has_invalid_component)
    )


def get_embedding_dim(*tables: pa.Table | pa.RecordBatch) -> int:
    """Return the length of the longest `embedding`, with a minimum of 1."""
    lengths = (
        compute.max(compute.list_value_length(table["embedding"])) for table in tables
    )
    return max(1, *(length.as_py() or 0 for length in lengths))


def to_embedding_matrix(table: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """Convert the `embedding` column to a float64 matrix, zero-padding shorter vectors."""
    lengths = np.asarray(compute.list_value_length(table["embedding"]))
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = compute.list_flatten(table["embedding"])
    return matrix


def select_candidate_rows(ids: np.ndarray, matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the rows that can appear in a query's top `k`, sorted by id.

    Among identical vectors, keep the `k` smallest ids plus one, since one may be the query itself.
    """
    row_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    rows = np.unique(np.column_stack([group_ids, ids]), axis=0, return_index=True)[1]
    rows = rows[index_within_run(group_ids[rows]) <= k]
    return rows[np.argsort(ids[rows], kind="stable")]


class Matches(NamedTuple):
    """Scored pairs of query row index and candidate id."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def none(cls, score_dtype: type) -> Self:
        return cls(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_dtype)
        )

    def best_with(self, other: Self, k: int) -> Self:
        """Merge with `other`, keeping the top `k` ids per query by descending score, then by id."""
        query, vec_id, score = map(np.concatenate, zip(self, other))
        order = np.lexsort((vec_id, -score, query))
        pairs = np.column_stack([query, vec_id])[order].view("V16").ravel()
        order = order[np.sort(np.unique(pairs, return_index=True)[1])]
        order = order[index_within_run(query[order]) < k]
        return type(self)(query[order], vec_id[order], score[order])

    def floors(self, num_queries: int, k: int) -> np.ndarray:
        """Return each query's k-th best score, or -inf if it has none. Call after `best_with`."""
        thresholds = np.full(num_queries, -np.inf)
        is_kth = index_within_run(self.query) == k - 1
        thresholds[self.query[is_kth]] = self.score[is_kth]
        return thresholds

    def to_table(self, query_ids: np.ndarray) -> pa.Table:
        return pa.table(
            [query_ids[self.query], *self[1:]], ["query_id", "vec_id", "score"]
        )


def merge_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    """Merge per-block matches into the global top `k` for each query."""
    deduplicated_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k_df = top(
        deduplicated_df, k, [F.desc("score"), F.asc("vec_id")], per=["query_id"]
    )
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )
