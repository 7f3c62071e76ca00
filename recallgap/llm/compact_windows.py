"""Compact windows: represent the min-hashes of all subsequences of a text as a few intervals.

Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation" (2023). The token with the smallest hash is the min-hash of every
subsequence that contains it. All other subsequences lie entirely to its left or right, and
recursing on both sides yields the text's Cartesian tree. A *run* is a subsequence of the minimum
match length, which is given by the `run` parameter.
"""

from typing import NamedTuple

import numpy as np

from recallgap.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    splitmix64,
    run_start_mask,
)

# Break hash ties by hashed position. Otherwise a frequently repeated token would make the tree
# depth linear in the length of the text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
# Tolerance for floating-point bounds.
EPSILON = 1e-6


class Windows(NamedTuple):
    """Compact windows: in text `owner`, runs starting in `[first, last]` have their min-hash at `centre`."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    key: np.ndarray


def _find_tree_nodes(
    tokens: RaggedArray, hashes: np.ndarray, tiebreakers: np.ndarray, run: int
) -> list[Windows]:
    """Find the Cartesian tree nodes spanning at least `run` tokens, level by level for all texts."""
    priorities = np.append(
        hashes & np.uint64(0xFFFFFFFF << 32) | tiebreakers, np.uint64(0)
    )
    row_ids = np.arange(len(tokens))
    left = np.zeros(len(tokens), np.int64)
    right = tokens.lengths
    levels = []
    while (is_long_enough := right - left >= run).any():
        row_ids = row_ids[is_long_enough]
        left = left[is_long_enough]
        right = right[is_long_enough]
        offsets = tokens.bounds[row_ids]
        edges = np.column_stack([offsets + left, offsets + right]).ravel()
        min_priority = np.minimum.reduceat(priorities[: edges[-1] + 1], edges)[::2]
        centre = (
            min_priority.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        first = np.maximum(left, centre - run + 1)
        last = np.minimum(centre, right - run)
        levels.append(Windows(row_ids, first, last, centre, hashes[offsets + centre]))
        row_ids = np.repeat(row_ids, 2)
        left = np.column_stack([left, centre + 1]).ravel()
        right = np.column_stack([centre, right]).ravel()
    return levels


def build_compact_windows(tokens: RaggedArray, num_hashes: int, run: int) -> Windows:
    """Build windows for `num_hashes` hash functions. Each run is in exactly one window per function."""
    positions = np.arange(len(tokens.values)) - np.repeat(
        tokens.bounds[:-1], tokens.lengths
    )
    tiebreakers = (positions.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER)).astype(
        np.uint64
    )
    levels = [Windows(*np.empty((4, 0), np.int64), np.empty(0, np.uint64))]
    for seed in range(num_hashes):
        levels += _find_tree_nodes(
            tokens, splitmix64(tokens.values, seed), tiebreakers, run
        )
    return Windows(*map(np.concatenate, zip(*levels)))


def find_overlap_intervals(
    group: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the maximal ranges where at least `depth` of a group's half-open intervals overlap.

    Implements the interval join as a single sweep-line pass. A depth of 1 merges intervals.
    """
    # Pack the group, the position and an end-of-interval flag into one sort key.
    group_bits = group.astype(np.int64) << 34
    events = np.sort(np.concatenate([group_bits + 2 * start, group_bits + 2 * end + 1]))
    is_end = (events & 1).astype(bool)
    coverage = np.cumsum(np.where(is_end, -1, 1))
    opens = events[~is_end & (coverage == depth)]
    closes = events[is_end & (coverage == depth - 1)]
    starts = (opens & 2**34 - 1) >> 1
    ends = (closes & 2**34 - 1) >> 1
    non_empty = ends > starts
    return opens[non_empty] >> 34, starts[non_empty], ends[non_empty]


def find_similar_spans(
    target: np.ndarray, source: np.ndarray, run: int, similarity: float
) -> list[tuple[int, int]]:
    """Find spans of `target` with Jaccard similarity of at least `similarity` to a `source` span.

    Spans are at least `run` tokens long and may overlap. Tokens that are consecutive in both texts
    form blocks, and blocks are chained across gaps. Starting from each block, this selects the
    longest span that ends with a block in the same chain and whose token set is similar enough to
    the source span between the same two tokens. A gap of `run` or more tokens absent from the
    source counts as new text rather than an edit, so it breaks the chain and is not matched.
    """
    if min(len(target), len(source)) < run:
        return []
    if source.tobytes().find(target.tobytes()) % target.itemsize == 0:
        return [(0, len(target))]
    order = source.argsort()
    sorted_source = source[order]
    indices = np.arange(len(source))
    # A token's code is the index of its first occurrence in the sorted source.
    codes = np.minimum(sorted_source.searchsorted(target), len(source) - 1)
    matched = sorted_source[codes] == target
    if np.count_nonzero(matched) / run < similarity:
        return []
    indices[1:] *= sorted_source[1:] != sorted_source[:-1]
    # Pack each source (token code, position) pair into one integer key and sort the keys.
    source_codes = np.maximum.accumulate(indices)
    source_keys = np.sort(source_codes * len(source) + order)
    order = source_keys - source_codes * len(source)
    linked = np.zeros(len(target) + 1, bool)
    linked[1:-1] = matched[:-1] & matched[1:]
    first_pos = order[codes]
    if len(
        ambiguous := np.flatnonzero(
            linked[1:-1] & (first_pos[1:] != first_pos[:-1] + 1)
        )
    ):
        bigram_hashes = splitmix64(target[ambiguous]) + target[ambiguous + 1]
        linked[ambiguous + 1] = isin_sorted(
            bigram_hashes, np.sort(splitmix64(source[:-1]) + source[1:])
        )
    starts = np.flatnonzero(matched & ~linked[:-1])
    ends = np.flatnonzero(matched & ~linked[1:]) + 1
    chain_ids = lengths_to_offsets(starts[1:] - ends[:-1] >= run)
    is_unused_code, is_source_only = np.ones((2, len(source)), bool)
    is_unused_code[codes[matched]] = False
    is_source_only[order] = is_unused_code[source_codes]
    cum_matched = lengths_to_offsets(matched)
    cum_source_only = lengths_to_offsets(is_source_only)
    end_token_keys = codes[ends - 1] * len(source)
    prefix_sums = np.append(np.uint64(0), np.cumsum(source))

    def find_span_end(start: int, source_start: int, blocks: np.ndarray) -> int:
        """Return the farthest block end that yields a similar span, or 0 if there is none."""
        aligned_pos = np.minimum(
            source_start + ends[blocks] - 1 - start, len(source) - 1
        )
        insertion_points = np.searchsorted(
            source_keys, end_token_keys[blocks] + aligned_pos
        )
        # If a token repeats in the source, try its occurrences on both sides of the aligned position.
        nearest = (insertion_points[:, None] - (1, 0)).ravel()
        blocks = blocks.repeat(2)
        source_end = source_keys.take(nearest, mode="clip") - end_token_keys[blocks] + 1
        in_range = (source_start < source_end) & (source_end <= len(source))
        end = ends[blocks][in_range]
        source_end = source_end[in_range]
        upper_bound = (cum_matched[end] - cum_matched[start]) / (
            end - start + cum_source_only[source_end] - cum_source_only[source_start]
        )
        for i in np.flatnonzero(upper_bound >= similarity)[::-1]:
            if (
                _jaccard(target[start : end[i]], source[source_start : source_end[i]])
                >= similarity
            ):
                return int(end[i])
        return 0

    # Bound the farthest end reachable from each block, assuming best-case positions in the source.
    low = codes[starts]
    high = sorted_source.searchsorted(target[starts], "right")
    start_scores = cum_matched[starts] - similarity * (
        starts + cum_source_only[order[high - 1]]
    )
    end_scores = cum_matched[ends] - similarity * (
        ends + cum_source_only[first_pos[ends - 1]]
    )
    num_pruned = np.maximum.accumulate(end_scores[::-1]).searchsorted(
        start_scores - EPSILON
    )
    stops = np.minimum(
        len(ends) - num_pruned, chain_ids.searchsorted(chain_ids, "right")
    )

    spans, max_end = [], 0
    for block, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist())):
        if stop <= block or ends[stop - 1] < max(start + run, max_end + 1):
            continue
        blocks, source_starts = np.arange(block, stop), order[low[block] : high[block]]
        # Skip repeats where the source is periodic, since they add nothing to the token set.
        if len(source_starts) > 1:
            source_starts = source_starts[
                run_start_mask(
                    np.diff(prefix_sums[np.append(source_starts, len(source))])
                )
            ]
        for source_start in source_starts:
            blocks = blocks[ends[blocks] >= max(start + run, max_end + 1)]
            if len(blocks) and (end := find_span_end(start, source_start, blocks)):
                spans.append((start, end))
                max_end = end
    return spans


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return whether each value occurs in `sorted_values`, which must be in ascending order."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    def count_distinct(tokens: np.ndarray) -> int:
        sorted_tokens = np.sort(tokens)
        return 1 + np.count_nonzero(sorted_tokens[1:] != sorted_tokens[:-1])

    union_size = count_distinct(np.concatenate([left, right]))
    return (count_distinct(left) + count_distinct(right) - union_size) / union_size
