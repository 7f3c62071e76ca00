"""Tests for the leaf visit order of best-bin-first search on a hand-built k-means tree."""

import numpy as np

from recallgap.llm.kmeans_tree import KMeansTree


def unit_vectors(*degrees: int) -> np.ndarray:
    return np.column_stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))])


# The root has children 1 to 3. Node 1 has leaves 4 and 5, and node 2 has leaves 6 and 7.
TREE = KMeansTree(
    unit_vectors(0, 20, 50, 90, 70, 10, 100, 5),
    [1, 4, 6, 0, 0, 0, 0, 0],
    [4, 6, 8, 0, 0, 0, 0, 0],
)


def test_each_descent_starts_from_nearest_queued_branch():
    assert list(TREE.best_bins(unit_vectors(0)[0])) == [5, 7, 4, 3, 6]


def test_search_and_leaf_assignment_break_ties_by_lowest_node_index():
    assert list(TREE.best_bins(np.zeros(2))) == [4, 6, 3, 5, 7]
    assert TREE.leaves_of(np.zeros((1, 2))).tolist() == [4]


def test_visit_numbers_match_search_order_and_allow_duplicates():
    assert TREE.visit_numbers(unit_vectors(0)[0], [3, 5, 3]).tolist() == [4, 1, 4]
