"""Exact top-k search with coarse-to-fine pruning on segment means and standard deviations.

Split two vectors into segments of length l, each with mean m and standard deviation s. Their
squared distance is at least the sum of l((m1 - m2)^2 + (s1 - s2)^2) (Hwang, Han and Ahn, "A fast
nearest neighbor search algorithm by nonlinear embedding", 2012). These statistics preserve a
vector's norm, so equivalently the inner product is at most the sum of l(m1 m2 + s1 s2). Shorter
segments give a tighter bound, and only candidates that pass the finest level are scored exactly.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.llm.tasks import configure_worker_path
from recallgap.llm.vectors import (
    Matches,
    select_candidate_rows,
    to_embedding_matrix,
    merge_top_k,
    filter_valid_vectors,
    get_embedding_dim,
)

SEGMENT_LENGTHS = (16, 4, 2)
_INT64_MAX = 2**63 - 1
# Batch sizes: vector components gathered at a time, and candidates per score threshold update.
_MAX_BATCH_ELEMENTS = 2**17
_CANDIDATE_BATCH_SIZE = 512


def segment_statistics(matrix: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so row inner products give the bound."""
    padded = np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % length)])
    segments = padded.reshape(len(matrix), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


def _quantize(table: pa.Table, dim: int, scale: int) -> np.ndarray:
    return np.floor(
        np.clip(
            to_embedding_matrix(table, dim), -_INT64_MAX / scale, _INT64_MAX / scale
        )
        * scale
    )


def _cast_to_narrowest_dtype(
    query_matrix: np.ndarray, corpus_matrix: np.ndarray
) -> list[np.ndarray]:
    """Cast both matrices to the narrowest integer type in which no inner product can overflow."""
    score_bound = (
        (np.abs(query_matrix).max() + 1)
        * (np.abs(corpus_matrix).max() + 1)
        * query_matrix.shape[1]
    )
    if score_bound >= 2**62:
        return [
            np.frompyfunc(int, 1, 1)(matrix) for matrix in (query_matrix, corpus_matrix)
        ]
    return [
        matrix.astype(np.int32 if score_bound < 2**31 else np.int64)
        for matrix in (query_matrix, corpus_matrix)
    ]


class _Tile:
    """A query block and a corpus block, with their statistics for every segment length."""

    def __init__(self, query_matrix: np.ndarray, corpus_matrix: np.ndarray):
        self._levels = [
            (
                segment_statistics(query_matrix, length),
                segment_statistics(corpus_matrix, length),
            )
            for length in SEGMENT_LENGTHS
        ]
        self._asked, self._offered = _cast_to_narrowest_dtype(
            query_matrix, corpus_matrix
        )
        max_norm = np.linalg.norm(corpus_matrix, axis=1).max()
        self._rounding = 1e-9 * np.linalg.norm(query_matrix, axis=1) * max_norm

    def survivors(
        self, rows: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) pairs whose upper bounds all meet the query's score threshold."""
        queries = np.arange(len(thresholds))
        thresholds = thresholds - self._rounding
        is_candidate = np.ones((len(queries), len(rows)), bool)
        for query_stats, corpus_stats in self._levels:
            queries = queries[is_candidate.any(axis=1)]
            rows = rows[is_candidate.any(axis=0)]
            is_candidate = (
                query_stats[queries] @ corpus_stats[rows].T >= thresholds[queries, None]
            )
        query_indices, row_indices = np.nonzero(is_candidate)
        return queries[query_indices], rows[row_indices]

    def scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the exact inner product of each (query, row) pair."""
        scores = np.empty(len(queries), np.int64)
        batch_size = ceil(_MAX_BATCH_ELEMENTS / self._asked.shape[1])
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            products = np.einsum(
                "ij,ij->i", self._asked[queries[batch]], self._offered[rows[batch]]
            )
            scores[batch] = (
                products.clip(-_INT64_MAX, _INT64_MAX)
                if products.dtype == object
                else products
            )
        return scores


def _search_tile(queries: pa.Table, corpus: pa.Table, k: int, scale: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    top_k = Matches.none(np.int64)
    if not (len(queries) and len(corpus)):
        return top_k.to_table(query_ids)
    dim = get_embedding_dim(queries, corpus)
    corpus_ids = corpus["vec_id"].to_numpy()
    corpus_matrix = _quantize(corpus, dim, scale)
    tile = _Tile(_quantize(queries, dim, scale), corpus_matrix)
    pending = select_candidate_rows(corpus_ids, corpus_matrix, k)
    batch_size = 2 * k
    while len(pending):
        thresholds = top_k.floors(len(query_ids), k)
        query_rows, corpus_rows = tile.survivors(pending[:batch_size], thresholds)
        scores = tile.scores(query_rows, corpus_rows)
        is_match = (scores >= thresholds[query_rows]) & (
            corpus_ids[corpus_rows] != query_ids[query_rows]
        )
        top_k = top_k.best_with(
            Matches(
                query_rows[is_match],
                corpus_ids[corpus_rows[is_match]],
                scores[is_match],
            ),
            k,
        )
        pending = pending[batch_size:]
        batch_size = min(2 * batch_size, _CANDIDATE_BATCH_SIZE)
    return top_k.to_table(query_ids)


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    scale: int = 256,
    block_queries: int = 4096,
    block_components: int = 2**21,
) -> DataFrame:
    """Return the top `k` corpus rows per query as `query_id`, `rank`, `vec_id` and `score`.

    Both DataFrames must have `vec_id` and `embedding` columns. Each component x is quantized to
    floor(`scale` * x), and the score is the exact inner product, clamped to the range of a long.
    Ties are broken by the smaller ID, and a query never matches its own ID. Every query block is
    compared with every corpus block in a task of bounded size; neither side is broadcast or
    collected.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Shorter or
    empty vectors are zero-padded. Duplicate IDs count once, with their highest score. Other
    columns are ignored. The result is empty if there are no queries or no candidates.
    """
    configure_worker_path(corpus.sparkSession)
    queries = filter_valid_vectors(queries)
    corpus = filter_valid_vectors(corpus)

    def count_blocks(df: DataFrame, min_row_size: float) -> int:
        total_size = F.sum(F.greatest(F.size("embedding"), F.lit(min_row_size)))
        return max(1, ceil((df.agg(total_size).first()[0] or 0) / block_components))

    num_query_blocks = count_blocks(queries, block_components / block_queries)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_corpus_blocks = max(
        count_blocks(corpus, 1.0), ceil(parallelism / num_query_blocks)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def replicate_to_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def group_by_tile(df: DataFrame, query_block: Column, corpus_block: Column):
        tiled_df = df.select(
            query_block.alias("across"), corpus_block.alias("down"), "*"
        )
        return tiled_df.toDF(*tiled_df.columns).groupBy("across", "down")

    def search(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, corpus_table, k, scale)

    matches_df = (
        group_by_tile(
            queries,
            hash_to_block(num_query_blocks),
            replicate_to_blocks(num_corpus_blocks),
        )
        .cogroup(
            group_by_tile(
                corpus,
                replicate_to_blocks(num_query_blocks),
                hash_to_block(num_corpus_blocks),
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    return merge_top_k(matches_df, k)
