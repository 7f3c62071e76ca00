"""Tests for exact and approximate vector search against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallgap.llm import queries, queries_sql
from recallgap.llm.approximate_search import build_index, nearest_neighbours
from recallgap.llm.exact_search import (
    SEGMENT_LENGTHS,
    segment_statistics,
    top_inner_products,
)
from recallgap.llm.kmeans_tree import KMeansTree, normalize_rows
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_matches_sql, make_df, sorted_rows, sample_data_dir

INVALID_VECTORS = [
    (50, None),
    (51, [1.0, None]),
    (52, [np.nan, 1.0]),
    (53, [-np.inf, 1.0]),
    (None, [1.0]),
]


def make_vectors_df(spark, rows):
    rows = list(enumerate(rows.tolist())) if isinstance(rows, np.ndarray) else rows
    return make_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)


def brute_force_top_k(matrix: np.ndarray, every: int, k: int = 5) -> list[tuple]:
    top_k = []
    for query_id in range(0, len(matrix), every):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        top_k += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return top_k


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    return len(hits) / len(expected)


def generate_clustered_vectors(num_vectors: int, dim: int) -> np.ndarray:
    """Generate vectors around random cluster centres, with a third of the rows identical."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, dim))[np.arange(num_vectors) % 40]
    points += 0.3 * rng.normal(size=points.shape)
    points[::3] = points[0]
    return points


def test_upper_bounds_hold_and_tighten_with_finer_segments():
    points = generate_clustered_vectors(90, 37)
    bounds = [
        segment_statistics(points, n) @ segment_statistics(points, n).T
        for n in SEGMENT_LENGTHS
    ]
    assert (np.diff([*bounds, points @ points.T], axis=0) <= 1e-9).all()


def test_exact_search_over_multiple_blocks_matches_brute_force(spark):
    points = generate_clustered_vectors(900, 21)
    corpus_df = make_vectors_df(spark, points)
    result_df = top_inner_products(
        corpus_df.where("vec_id % 7 = 0"), corpus_df, 5, 256, 50, 4000
    )
    assert sorted_rows(result_df) == brute_force_top_k(np.floor(256 * points), every=7)


def test_exact_search_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, []),
        (2, [0.0, 0.0]),
        (3, [0.5]),
        (3, [0.5]),
        (3, [0.25, 0.0]),
    ]
    corpus_df = add_conflicting_columns(
        make_vectors_df(
            spark, [*rows, (4, [1e300, 0.0]), (5, [-1.0, 1.0]), *INVALID_VECTORS]
        )
    )
    assert sorted_rows(
        top_inner_products(corpus_df.where("vec_id % 50 = 0"), corpus_df, 9)
    ) == [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 3, 32768),
        (0, 3, 1, 0),
        (0, 4, 2, 0),
        (0, 5, 5, -65792),
    ]


def test_exact_neighbours_match_sql_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.1")
    result_df = queries.exact_neighbours(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_NEIGHBOURS, data_dir)


def test_best_bin_first_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = normalize_rows(generate_clustered_vectors(600, 8))
    tree = KMeansTree.fit(points, branching=3, leaf_size=10)
    assigned_leaves = tree.leaves_of(points)
    for point, leaf in zip(points[:20], assigned_leaves):
        visited_leaves = list(tree.best_bins(point))
        assert visited_leaves[0] == leaf and sorted(visited_leaves) == sorted(
            set(assigned_leaves)
        )


def test_index_reaches_target_recall_with_few_probes_and_full_scan_is_exact(spark):
    points = generate_clustered_vectors(3000, 16)
    corpus_df = make_vectors_df(spark, points)
    expected = brute_force_top_k(normalize_rows(points), every=5)
    index = build_index(corpus_df, 8, sample_rows=1500)
    query_df = corpus_df.where("vec_id % 5 = 0")
    num_probes = index.calibrate(query_df, 5, recall=0.95, trials=100)
    assert index.sizes.sum() == 3000 and num_probes < np.count_nonzero(index.sizes) / 5
    assert (
        compute_recall(sorted_rows(index.search(query_df, 5, num_probes)), expected)
        >= 0.9
    )

    full_scan_rows = sorted_rows(
        index.search(query_df, 5, 10**6, block_components=300 * 16)
    )
    assert [row[:3] for row in full_scan_rows] == [row[:3] for row in expected]
    assert [row[3] for row in full_scan_rows] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_approximate_search_handles_edge_case_vectors(spark):
    rows = [
        (0, [3.0, 4.0]),
        (1, []),
        (2, [0.0, -0.0]),
        (3, [2.0]),
        (3, [2.0]),
        (3, [-1.0, 0.0]),
    ]
    extreme_rows = [(4, [0.0, 1e300]), (5, [0.0, 1e-300]), (100, [0.0])]
    corpus_df = add_conflicting_columns(
        make_vectors_df(spark, [*rows, *extreme_rows, *INVALID_VECTORS])
    )
    result_df = nearest_neighbours(corpus_df.where("vec_id % 50 = 0"), corpus_df, 5)
    result_df = result_df.withColumn("score", F.round("score", 12))
    assert sorted_rows(result_df, "query_id", "vec_id", "score") == [
        (0, 3, 0.6),
        (0, 4, 0.8),
        (0, 5, 0.8),
    ]


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_search_deduplicates_neighbours_by_id(spark, search):
    duplicate_id_rows = [(1, [1.0, n / 100]) for n in range(6)]
    corpus_df = make_vectors_df(
        spark, [(0, [1.0, 0.0]), *duplicate_id_rows, (2, [0.9, 0.5]), (3, [0.8, 0.9])]
    )
    distant_df = make_vectors_df(spark, [(n, [-1.0, n / 1000]) for n in range(4, 200)])
    result_df = search(corpus_df.where("vec_id = 0"), corpus_df.union(distant_df), 3)
    assert sorted_rows(result_df, "rank", "vec_id") == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_search_returns_no_rows_without_queries_or_candidates(spark, search):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(0, [1.0])])
    for query_df, corpus_df in [
        (empty_df, empty_df),
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert search(query_df, corpus_df, 5).collect() == []


def test_approximate_search_recall_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.1")
    embeddings_pdf = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    assert embeddings_pdf["vec_id"].tolist() == list(range(len(embeddings_pdf)))
    expected = brute_force_top_k(
        normalize_rows(np.stack(embeddings_pdf["embedding"]).astype(float)), every=50
    )
    actual = sorted_rows(queries.approximate_neighbours(spark, data_dir))
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
