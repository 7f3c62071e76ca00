"""Test HyperMinHash estimates and check near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from recallgap.llm import hyperminhash, queries, queries_sql
from recallgap.llm.arrays import RaggedArray, lengths_to_offsets, splitmix64
from recallgap.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from recallgap.llm.set_links import IntersectionCounter
from recallgap.llm.words import shingles, split_words
from tests.llm.corpus import documents, replace_words, prose, add_conflicting_columns
from tests.support import assert_matches_sql, sorted_rows, sample_data_dir


def make_shingles(text: str, size: int) -> list[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return [
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    ]


def to_hashed_sets(rows) -> RaggedArray:
    values = np.array([value for row in rows for value in row], np.int64)
    return RaggedArray(
        splitmix64(values), lengths_to_offsets([len(row) for row in rows])
    ).distinct()


def brute_force_components(texts: list[list[str]]) -> list[int]:
    sets = [set(make_shingles(" ".join(text), 3)) for text in texts]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@given(
    st.lists(
        st.lists(st.sampled_from([*"aA \n\x00é\x1c", "b" * 8, "c" * 70])).map("".join)
    )
)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts):
    packed = RaggedArray.from_binary(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    hashes = shingles(split_words(packed).hashes, 3)
    raw_shingles = [make_shingles(t, 3) for t in texts]
    assert hashes.lengths.tolist() == list(map(len, raw_shingles))
    pairs = set(
        zip(
            hashes.values.tolist(),
            (shingle for text in raw_shingles for shingle in text),
        )
    )
    assert len(pairs) == len(dict(pairs)) == len({shingle for _, shingle in pairs})


@given(st.lists(st.sets(st.integers(0, 150), max_size=12), min_size=1, max_size=70))
def test_intersection_counts_are_exact(sets):
    counts = IntersectionCounter(to_hashed_sets(sets)).between(
        0, np.arange(1, len(sets))
    )
    assert counts.tolist() == [len(sets[0] & other) for other in sets[1:]]


@pytest.mark.parametrize("size", [20, 300, 20_000])
def test_estimates_and_band_collision_rate_match_jaccard_similarity(size):
    pairs = [
        (range(n, n + size), range(n + size // 10, n + size))
        for n in range(0, 60 * size, size)
    ]
    sets = to_hashed_sets([side for pair in pairs for side in pair])
    registers = hyperminhash.sketch(sets)
    probs = hyperminhash.leading_zero_probabilities(sets.lengths)
    estimates = [
        hyperminhash.estimate_jaccard(registers, probs, n, [n + 1])
        for n in range(0, 120, 2)
    ]
    assert np.mean(estimates) == pytest.approx(0.9, abs=0.01)
    assert np.min(estimates) > hyperminhash.estimate_lower_bound(0.9)
    bands = hyperminhash.compute_band_keys(registers, 4)
    assert np.mean(bands[::2] == bands[1::2]) == pytest.approx(0.9**4, abs=0.04)
    assert not (bands[2:] == bands[:-2]).any()


def test_collision_correction_reduces_bias_for_disjoint_sets():
    sets = to_hashed_sets([range(n, n + 3000) for n in range(0, 600_000, 3000)])
    registers = hyperminhash.sketch(sets)
    probs = hyperminhash.leading_zero_probabilities(sets.lengths)

    def mean_estimate(probs):
        others = np.arange(100, 200)
        return np.mean(
            [
                hyperminhash.estimate_jaccard(registers, probs, n, others)
                for n in range(100)
            ]
        )

    assert abs(mean_estimate(probs)) < mean_estimate(0 * probs) / 5


@pytest.mark.parametrize("block_shingles", [2**21, 1500])
def test_clusters_chains_and_borderline_pairs_match_brute_force(spark, block_shingles):
    rng = random.Random(0)
    texts = [prose(seed, 60) for seed in range(20)]
    texts += [texts[0]] * 100
    texts += [
        replace_words(prose(50, 100), *rng.sample(range(100), n % 3 + 1), mark=n)
        for n in range(90)
    ]
    texts += [replace_words(prose(51, 100), *range(0, 2 * n, 2)) for n in range(40)]
    texts += [prose(52, 22), prose(52, 19), prose(53, 21), prose(53, 18)]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), 3, 0.85, block_shingles=block_shingles
    )
    assert [
        label for _, label in sorted_rows(groups_df, "doc_id", "component_id")
    ] == brute_force_components(texts)


def test_handles_edge_case_documents(spark):
    long_text = prose(1, 250_000)
    texts = [None, "", " \n", "One TWO", "one\ttwo\n", "É", "é", "a a a a a a"]
    texts += [long_text, replace_words(long_text, 7)]
    docs_df = add_conflicting_columns(
        documents(spark, [*texts, (3, "One TWO"), (8, "short"), (None, "one two")])
    )
    sizes = [0, 0, 0, 1, 1, 1, 1, 1, 249_996, 249_996]
    components = [0, 1, 2, 3, 3, 5, 6, 7, 8, 8]
    assert sorted_rows(find_near_duplicate_groups(docs_df)) == [
        (n, size, label, n == label)
        for n, (size, label) in enumerate(zip(sizes, components))
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [n for n, in sorted_rows(deduplicated_df, "doc_id")] == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        None,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_groups_match_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    groups_df = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(groups_df, queries_sql.NEAR_DUPLICATE_GROUPS, data_dir)
