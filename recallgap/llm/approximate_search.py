"""Approximate nearest neighbour search by cosine similarity, using a k-means tree.

The tree is fitted to a bounded sample, and every row is assigned to a leaf. Sample queries are
evaluated by brute force to calibrate how many leaves must be probed to reach the target recall.
Each query then probes that many leaves in best-bin-first order.

For the shuffle, adjacent leaves are packed into a *cell* of bounded size, and an oversized leaf is
split across several cells. A query is replicated once per cell it probes, and the queries of a hot
cell are split into blocks. Cells and blocks are sized by element count, so task memory is
independent of both corpus size and embedding dimension.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallgap.frames.joins import with_join_hint
from recallgap.frames.ranking import top
from recallgap.frames.scratch import materialize
from recallgap.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from recallgap.llm.kmeans_tree import KMeansTree, normalize_rows, rescale_rows
from recallgap.llm.tasks import configure_worker_path
from recallgap.llm.vectors import (
    Matches,
    select_candidate_rows,
    to_embedding_matrix,
    merge_top_k,
    filter_valid_vectors,
    get_embedding_dim,
)

# Cosines from a matrix product are subject to rounding error, so all near ties are rescored.
_EPSILON = 1e-12
_MAX_BATCH_ELEMENTS = 2**18
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def _filter_searchable_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(df).where(F.exists("embedding", lambda x: x != 0))


def _to_unit_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalize_rows(to_embedding_matrix(table, get_embedding_dim(table)))


def _sample_by_hash(df: DataFrame, max_rows: int, max_components: int) -> pa.Table:
    """Sample rows deterministically by id hash, bounded by `max_rows` and `max_components`."""
    num_rows, dim = df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample_size = max(1, min(max_rows, max_components // (dim or 1)))
    unit_hash = F.xxhash64("vec_id", F.lit("sample")) / 2.0**64 + 0.5
    return (
        df.where(unit_hash <= 2 * (sample_size + 8) / max(num_rows, 1))
        .orderBy(unit_hash)
        .limit(sample_size)
        .toArrow()
    )


def _iter_batch_slices(count: int, elements_per_item: int) -> Iterator[slice]:
    """Split `count` items into slices of up to roughly `_MAX_BATCH_ELEMENTS` elements each."""
    batch_size = ceil(_MAX_BATCH_ELEMENTS / elements_per_item)
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def _group_by_leaf(leaves: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaves, kind="stable")
    starts = np.flatnonzero(run_start_mask(leaves[order]))
    return dict(zip(leaves[order[starts]].tolist(), np.split(rows[order], starts[1:])))


def _search_top_k(
    queries: pa.Table, corpus: pa.Table, k: int, queries_by_leaf: dict | None = None
) -> pa.Table:
    """Return each query's top `k` in a bounded corpus, restricted by `queries_by_leaf` if given."""
    query_ids = queries["vec_id"].to_numpy()
    top_k = Matches.none(np.float64)
    if not (len(queries) and len(corpus)):
        return top_k.to_table(query_ids)
    dim = get_embedding_dim(queries, corpus)
    corpus_ids = corpus["vec_id"].to_numpy()
    query_vecs = rescale_rows(to_embedding_matrix(queries, dim))
    corpus_vecs = rescale_rows(to_embedding_matrix(corpus, dim))
    query_norms, corpus_norms = (
        np.sqrt((m * m).sum(axis=1)) for m in (query_vecs, corpus_vecs)
    )
    candidate_rows = select_candidate_rows(corpus_ids, corpus_vecs, k)
    if queries_by_leaf is None:
        search_groups = [(np.arange(len(queries)), candidate_rows)]
    else:
        rows_by_leaf = _group_by_leaf(
            corpus["leaf"].to_numpy()[candidate_rows], candidate_rows
        )
        search_groups = [
            (queries_by_leaf[leaf], rows_by_leaf[leaf])
            for leaf in queries_by_leaf.keys() & rows_by_leaf.keys()
        ]

    top_scores = np.full((len(queries), k), -2.0)
    shortlist = [top_k]
    unit_queries = query_vecs / query_norms[:, None]
    # Duplicate ids occupy one top-k slot, so only one row per id may raise the score threshold.
    is_first_for_id = np.zeros(len(corpus_ids), bool)
    is_first_for_id[candidate_rows] = run_start_mask(corpus_ids[candidate_rows])
    for query_rows, corpus_rows in search_groups:
        unit_corpus = corpus_vecs[corpus_rows].T / corpus_norms[corpus_rows]
        for batch_slice in _iter_batch_slices(len(query_rows), len(corpus_rows)):
            query_batch = query_rows[batch_slice]
            cosines = unit_queries[query_batch] @ unit_corpus
            cosines[query_ids[query_batch, None] == corpus_ids[corpus_rows]] = -3
            merged_scores = np.hstack(
                [
                    top_scores[query_batch],
                    cosines.compress(is_first_for_id[corpus_rows], axis=1),
                ]
            )
            top_scores[query_batch] = np.partition(merged_scores, -k, axis=1)[:, -k:]
            query_idx, corpus_idx = np.nonzero(
                cosines >= top_scores[query_batch, :1] - _EPSILON
            )
            shortlist.append(
                (
                    query_batch[query_idx],
                    corpus_rows[corpus_idx],
                    cosines[query_idx, corpus_idx],
                )
            )
    query_idx, corpus_idx, approx_scores = map(np.concatenate, zip(*shortlist))
    rescore_idx = np.flatnonzero(approx_scores >= top_scores[query_idx, 0] - _EPSILON)
    for batch_slice in _iter_batch_slices(len(rescore_idx), dim):
        pair_idx = rescore_idx[batch_slice]
        dot_products = (
            query_vecs[query_idx[pair_idx]] * corpus_vecs[corpus_idx[pair_idx]]
        ).sum(axis=1)
        exact_scores = dot_products / (
            query_norms[query_idx[pair_idx]] * corpus_norms[corpus_idx[pair_idx]]
        )
        top_k = top_k.best_with(
            Matches(
                query_idx[pair_idx], corpus_ids[corpus_idx[pair_idx]], exact_scores
            ),
            k,
        )
    return top_k.to_table(query_ids)


def tune_probe_count(probe_ranks: list[np.ndarray], recall: float) -> int:
    """Increase the probe count until mean recall minus two standard errors reaches `recall`.

    `probe_ranks` holds, for each sample query, the probe at which each true neighbour is found.
    """
    num_probes = 1
    while probe_ranks:
        recalls = np.array([np.mean(ranks <= num_probes) for ranks in probe_ranks])
        if recalls.mean() - 2 * recalls.std() / sqrt(len(recalls)) >= recall:
            break
        num_probes = ceil(1.05 * num_probes)
    return num_probes


@dataclass(frozen=True)
class TreeIndex:
    """A broadcast k-means tree, the corpus rows with their `leaf`, and the size of each node."""

    tree: Broadcast
    rows: DataFrame
    sizes: np.ndarray

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, trials: int = 256
    ) -> int:
        """Estimate how many leaves to probe, using brute-force results for up to `trials` queries."""
        if not 0 < recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")
        sample_queries = _sample_by_hash(
            _filter_searchable_vectors(queries), trials, 2**20
        )

        def search_brute_force(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                corpus = pa.Table.from_batches([batch])
                matches = _search_top_k(sample_queries, corpus, k)
                yield from matches.join(
                    corpus.select(["vec_id", "leaf"]), "vec_id"
                ).to_batches()

        matches = self.rows.mapInArrow(
            search_brute_force, f"{_MATCH_SCHEMA}, leaf long"
        )
        ground_truth = top(
            matches, k, [F.desc("score"), F.asc("vec_id")], per=["query_id"]
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        probe_ranks = [
            self.tree.value.visit_numbers(vector, true_leaves[query_id])
            for query_id, vector in zip(
                sample_queries["vec_id"].to_pylist(), _to_unit_vectors(sample_queries)
            )
            if query_id in true_leaves
        ]
        return tune_probe_count(probe_ranks, recall)

    def _cells(self, rows_per_cell: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's first cell and cell count. A cell holds up to 3x `rows_per_cell` rows."""
        cell_counts = np.where(
            self.sizes > 0, np.maximum(self.sizes // rows_per_cell, 1), 0
        )
        return lengths_to_offsets(self.sizes)[:-1] // rows_per_cell, cell_counts

    def _probes(
        self, queries: DataFrame, k: int, num_probes: int, rows_per_cell: int
    ) -> DataFrame:
        """Return one row per query and probed `cell`, with the `leaves` to search in that cell."""
        tree, sizes, (first_cell, cell_counts) = (
            self.tree,
            self.sizes.tolist(),
            self._cells(rows_per_cell),
        )

        def select_leaves(vector: np.ndarray) -> np.ndarray:
            leaves, num_rows = [], 0
            for leaf in tree.value.best_bins(vector):
                leaves.append(leaf)
                num_rows += sizes[leaf]
                if len(leaves) >= num_probes and num_rows > k:
                    break
            return np.sort(leaves)

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx, vector in enumerate(_to_unit_vectors(batch)):
                    leaves = select_leaves(vector)
                    cells = concat_ranges(first_cell[leaves], cell_counts[leaves])
                    leaves = np.repeat(leaves, cell_counts[leaves])
                    starts = np.flatnonzero(run_start_mask(cells))
                    leaves_per_cell = RaggedArray(
                        leaves, np.append(starts, len(leaves))
                    ).to_list()
                    for batch_slice in _iter_batch_slices(len(starts), len(vector)):
                        cell_ids = pa.array(cells[starts[batch_slice]])
                        probes = batch.take(
                            np.full(len(cell_ids), row_idx)
                        ).append_column("cell", cell_ids)
                        yield probes.append_column(
                            "leaves", leaves_per_cell[batch_slice]
                        )

        probe_fields = StructType.fromDDL("cell long, leaves array<long>")
        num_partitions = queries.sparkSession.sparkContext.defaultParallelism
        repartitioned = queries.repartition(num_partitions, "vec_id")
        return repartitioned.mapInArrow(
            route_queries, StructType([*queries.schema, *probe_fields])
        )

    def search(
        self, queries: DataFrame, k: int, num_probes: int, block_components: int = 2**20
    ) -> DataFrame:
        """Return each query's top `k` from `num_probes` leaves, or more if they have too few rows.

        `block_components` sets the size of cells and query blocks without affecting the result.
        Larger values use more memory per task but shuffle fewer copies of each vector.
        """
        spark = queries.sparkSession
        dim = self.tree.value.centres.shape[1]
        rows_per_core = int(self.sizes.sum()) / spark.sparkContext.defaultParallelism
        rows_per_cell = max(1, ceil(min(block_components / dim, rows_per_core)))
        probes = materialize(
            self._probes(
                _filter_searchable_vectors(queries), k, num_probes, rows_per_cell
            )
        )
        num_blocks = F.ceil(
            F.sum(F.size("embedding") + F.size("leaves")) / block_components
        )
        blocks_per_cell = with_join_hint(
            probes.groupBy("cell").agg(num_blocks.alias("blocks"))
        )
        query_blocks = probes.join(blocks_per_cell, "cell").withColumn(
            "block", F.pmod(F.hash("vec_id"), "blocks")
        )

        layout = [np.arange(len(self.sizes)), *self._cells(rows_per_cell)]
        layout_df = spark.createDataFrame(
            pa.table(layout, ["leaf", "first_cell", "cells"])
        )
        corpus_blocks = (
            self.rows.join(F.broadcast(layout_df.where("cells > 0")), "leaf")
            .withColumn(
                "cell", F.col("first_cell") + F.pmod(F.xxhash64("vec_id"), "cells")
            )
            .join(blocks_per_cell.toDF("cell", "copies"), "cell")
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        )

        def search_cell(query_block: pa.Table, corpus: pa.Table) -> pa.Table:
            leaf_lists = query_block["leaves"].combine_chunks()
            leaves = leaf_lists.flatten().to_numpy()
            query_idx = leaf_lists.value_parent_indices().to_numpy()
            return _search_top_k(
                query_block, corpus, k, _group_by_leaf(leaves, query_idx)
            )

        group_keys = ["cell", "block"]
        matches = (
            query_blocks.select(*group_keys, "vec_id", "embedding", "leaves")
            .groupBy(*group_keys)
            .cogroup(
                corpus_blocks.select(
                    *group_keys, "vec_id", "embedding", "leaf"
                ).groupBy(*group_keys)
            )
            .applyInArrow(search_cell, _MATCH_SCHEMA)
        )
        return merge_top_k(matches, k)


def build_index(
    corpus: DataFrame,
    branching: int = 64,
    leaf_size: int = 16,
    sample_rows: int = 65_536,
    sample_components: int = 2**23,
) -> TreeIndex:
    """Fit a k-means tree to a sample of the corpus and assign every row to a leaf.

    The sample has at most `sample_rows` rows and `sample_components` vector components, which also
    bounds the size of the broadcast tree. Each leaf holds up to `leaf_size` sampled rows.
    """
    configure_worker_path(corpus.sparkSession)
    corpus = _filter_searchable_vectors(corpus)
    sample = _to_unit_vectors(_sample_by_hash(corpus, sample_rows, sample_components))
    tree = KMeansTree.fit(sample, branching, leaf_size)
    broadcast_tree = corpus.sparkSession.sparkContext.broadcast(tree)

    def assign_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf",
                pa.array(broadcast_tree.value.leaves_of(_to_unit_vectors(batch))),
            )

    schema = StructType([*corpus.schema]).add("leaf", "long")
    indexed_rows = materialize(corpus.mapInArrow(assign_leaves, schema))
    leaf_counts = (
        indexed_rows.groupBy("leaf")
        .agg(F.count_distinct("vec_id").alias("size"))
        .toArrow()
    )
    sizes = np.zeros(len(tree.centres), np.int64)
    sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["size"].to_numpy()
    return TreeIndex(broadcast_tree, indexed_rows, sizes)


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and cosine `score`.

    Both DataFrames must have `vec_id` and `embedding` columns. Scores are exact in double
    precision, ties are broken by the smaller id, and self-matches are excluded.

    Rows with a null id, a null, empty or zero vector, or a null or non-finite component are
    dropped. Shorter vectors are zero-padded. Duplicate ids are returned once, with their best
    score. Other columns are ignored. The result is empty if there are no queries or no
    candidates.
    """
    index = build_index(corpus)
    return index.search(queries, k, index.calibrate(queries, k, recall))
