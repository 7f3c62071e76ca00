"""Test that sequence packing preserves all tokens, respects capacity and needs little padding."""

import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from recallgap.llm import packing, packing_plan, queries
from recallgap.llm.queries import BYTE_TOKENIZER
from recallgap.llm.tokenization import TOKEN_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    unpack_token_ids,
    add_conflicting_columns,
)
from tests.support import make_df, sorted_rows, sample_data_dir

HISTOGRAMS = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 500]), min_size=1, max_size=30
).map(lambda counts: np.array([0, *counts]))


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_pieces_df(spark, lengths):
    return make_df(
        spark, "doc_id long, piece int, length long", [(7, 0, n) for n in lengths]
    )


@given(HISTOGRAMS)
def test_repeat_count_fit_is_optimal_within_tolerance(histogram):
    patterns = packing_plan.enumerate_full_patterns(histogram)
    selected_patterns, repeat_counts = packing_plan.fit_repeat_counts(
        patterns, histogram
    )
    residual = histogram - packing_plan.compute_usage_histogram(
        selected_patterns, repeat_counts, len(histogram) - 1
    )
    assert (repeat_counts >= 0).all() and (residual[patterns].sum(axis=1) <= 0.1).all()
    assert np.allclose(residual[selected_patterns].sum(axis=1), 0, atol=1e-6)


@given(HISTOGRAMS)
def test_plan_assigns_one_slot_per_piece(histogram):
    slot_counts = np.zeros_like(histogram)
    sequence_lengths = np.zeros(histogram.sum() + 1, int)
    for (
        size,
        first_id,
        num_sequences,
        slots_per_sequence,
    ) in packing_plan.plan_sequences(histogram):
        slot_counts[size] += num_sequences * slots_per_sequence
        sequence_lengths[first_id : first_id + num_sequences] += (
            size * slots_per_sequence
        )
    assert (slot_counts == histogram).all() and sequence_lengths.max() < len(histogram)


def test_pattern_packing_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = np.array([0, 0, 0, 2, 1, 0, 0, 0, 0, 0, 0]) * 6 * 10**9
    assert (
        packing_plan.sequence_count(packing_plan.plan_sequences(histogram)) == 6 * 10**9
    )
    assert (
        packing_plan.sequence_count(packing_plan.best_fit_decreasing(histogram))
        == 7 * 10**9
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31, "on and " * 20_000]
    docs_df = add_conflicting_columns(documents(spark, texts))
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(
            docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), 16, 2
        ),
        16,
    )
    rows = packed_df.orderBy("doc_id", "piece").collect()
    sequences = dict(
        packing.sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert count_gapless_sequences(rows, 16) == len(sequences)
    reconstructed = defaultdict(list)
    for row in rows:
        assert row["start"] == len(reconstructed[row["doc_id"]])
        assert row["piece"] == 0 or row["length"] == 16
        ids = unpack_token_ids(sequences[row["sequence_id"]])
        reconstructed[row["doc_id"]] += ids[
            row["offset"] : row["offset"] + row["length"]
        ]
    assert list(reconstructed.values()) == [
        [*reference_token_ids(BYTE_TOKENIZER, text), 2] for text in texts
    ]


def test_packs_rows_with_null_and_duplicate_ids(spark):
    docs_df = documents(spark, [(None, "a"), (None, None), (1, "a"), (1, "a")])
    layout_df = queries.build_packing_layout(docs_df)
    assert sorted_rows(layout_df, "doc_id", "length") == [
        (1, 2),
        (1, 2),
        (None, 1),
        (None, 2),
    ]
    assert count_gapless_sequences(layout_df.collect(), 1024) == 1
    assert queries.build_packing_layout(documents(spark, [])).collect() == []


def test_long_sequences_use_quantized_lengths_and_preserve_extra_columns(spark):
    lengths = [5001, 4999, 2500, 2500, *range(1, 3000, 37)]
    rows = packing.pack_pieces(
        add_conflicting_columns(make_pieces_df(spark, lengths)), 5001
    ).collect()
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    assert {row["row"] for row in rows} == {"extra"}
    assert count_gapless_sequences(rows, 5001) <= ceil(sum(lengths) / 5001) + 1


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        packing.pack_pieces(make_pieces_df(spark, [3, length]), 8)


def test_sample_documents_pack_with_minimal_padding(spark):
    data_dir = sample_data_dir("sf0.01")
    texts = queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    ids = {
        n: np.array([*reference_token_ids(BYTE_TOKENIZER, text), 2], TOKEN_DTYPE)
        for n, text in texts
    }
    rows = queries.packed_documents(spark, data_dir).collect()
    for row in rows:
        assert row["ids_crc32"] == zlib.crc32(
            ids[row["doc_id"]][row["start"] :][: row["length"]]
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(row["length"] for row in rows) == total_tokens
    assert count_gapless_sequences(rows, 1024) <= 1.01 * total_tokens / 1024
