"""Upper bounds on a candidate copy's similarity to many sources, based on their shared pieces.

A *piece* is a sequence of tokens that is contiguous in both texts. Two variants of a passage share
hundreds of tokens but only about one piece per edit, and only piece endpoints are looked up.
"""

from typing import NamedTuple, Self

import numpy as np

from recallgap.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from recallgap.llm.compact_windows import EPSILON


class SharedPieces(NamedTuple):
    """Candidate token ranges [`start`, `end`) that occur in `source`, sorted by source and start.

    The source has at most `before` distinct tokens before a piece, and at least `through` up to
    its end. These counts are only meaningful as differences within one source.
    """

    source: np.ndarray
    start: np.ndarray
    end: np.ndarray
    before: np.ndarray
    through: np.ndarray

    def of(self, sources: np.ndarray) -> Self:
        """Return the pieces of the given sources, which must be in ascending order."""
        low, high = (
            self.source.searchsorted(sources, side) for side in ("left", "right")
        )
        rows = concat_ranges(low, high - low)
        return self._make(column[rows] for column in self)

    def useful_sources(
        self, latest_start: np.ndarray, distinct_counts: np.ndarray, similarity: float
    ) -> np.ndarray:
        """Return the sources that could reach `similarity` on a span from a piece start to a piece end.

        For each candidate token, `latest_start` is the latest allowed start of a span ending at it,
        and `distinct_counts` is the number of distinct tokens before it.
        """
        if not len(self.source):
            return self.source
        key_base = self.source * (len(distinct_counts) + 1)
        latest_key = key_base + np.maximum(latest_start, -1)[self.end - 1]
        start_piece = (key_base + self.start).searchsorted(latest_key, "right") - 1
        end_piece = np.flatnonzero(
            (start_piece >= 0) & (self.source[start_piece] == self.source)
        )
        cum_shared = lengths_to_offsets(self.end - self.start)
        # Check two bounds: Jaccard similarity of the spans, and coverage of the candidate's positions.
        for weight, at_start, at_end in (
            (
                1 + similarity,
                distinct_counts[self.start] + self.before,
                distinct_counts[self.end] + self.through,
            ),
            (1, self.start, self.end),
        ):
            start_score = weight * cum_shared[:-1] - similarity * at_start
            # Shift each source below all earlier ones so that one running minimum resets per source.
            shift = self.source * np.ceil(np.ptp(start_score) + 1)
            min_score = (
                np.minimum.accumulate(start_score - shift)[start_piece[end_piece]]
                + shift[end_piece]
            )
            end_score = (
                weight * cum_shared[end_piece + 1] - similarity * at_end[end_piece]
            )
            end_piece = end_piece[
                end_score + EPSILON + 4 * np.spacing(shift[-1]) >= min_score
            ]
        sources = self.source[end_piece]
        return sources[run_start_mask(sources)]


class _NeighbourIndex(NamedTuple):
    """The tokens of all sources, sorted by token code and then by the neighbour's code on one side."""

    pairs: np.ndarray
    source: np.ndarray
    rank: np.ndarray


class PieceIndex:
    """An index of possible piece endpoints in a block of sources, with token codes below `vocab_size`.

    A token that occurs more than once in a source is treated as a single-token piece.
    """

    def __init__(self, codes: RaggedArray, vocab_size: int):
        values = codes.values.astype(np.int64)
        source_ids = codes.owners
        order = np.sort(values * len(values) + np.arange(len(values))) % len(values)
        group_starts = run_start_mask(values[order], source_ids[order])
        first = order[group_starts]
        last = order[np.append(group_starts[1:], True)]
        is_first, is_unique = np.zeros((2, len(values)), bool)
        is_first[first], is_unique[first[first == last]] = True, True
        linked = np.zeros(len(values) + 1, bool)
        distinct_counts = lengths_to_offsets(is_first).astype(np.int32)
        linked[1:-1] = is_unique[:-1] & is_unique[1:]
        linked[codes.bounds] = False
        source = source_ids[first].astype(np.min_scalar_type(len(codes)))

        def build_index(
            has_neighbour: np.ndarray, neighbour_pos: np.ndarray, rank: np.ndarray
        ) -> _NeighbourIndex:
            neighbour = np.where(
                has_neighbour, values.take(neighbour_pos, mode="clip"), vocab_size
            )
            pairs = values[first] * (vocab_size + 1) + neighbour
            pair_order = np.argsort(pairs, kind="stable")
            return _NeighbourIndex(
                pairs[pair_order], source[pair_order], rank[pair_order]
            )

        self._kinds = vocab_size
        self._postings = lengths_to_offsets(
            np.bincount(values[first], minlength=vocab_size)
        )
        self._starts = build_index(linked[first], first - 1, distinct_counts[last])
        self._ends = build_index(
            linked[first + 1], first + 1, distinct_counts[first + 1]
        )

    def shared_with(
        self, codes: np.ndarray, allowed: np.ndarray, limit: int
    ) -> SharedPieces | None:
        """Return the pieces a candidate shares with the `allowed` sources, or None if over `limit`.

        Tokens that occur in no source must be encoded as -1 in `codes`.
        """
        positions = np.flatnonzero(codes >= 0)
        padded = np.concatenate(([-1], codes, [-1]))
        low = self._postings[codes[positions]]
        high = self._postings[codes[positions] + 1]
        endpoints = []
        for index, neighbour in (
            (self._starts, padded[positions]),
            (self._ends, padded[positions + 2]),
        ):
            pairs = codes[positions] * (self._kinds + 1) + np.maximum(neighbour, 0)
            skip_start, skip_end = index.pairs.searchsorted(
                [pairs, pairs + (neighbour >= 0)]
            )
            lengths = np.column_stack([skip_start - low, high - skip_end]).ravel()
            rows = concat_ranges(np.column_stack([low, skip_end]).ravel(), lengths)
            source = index.source[rows]
            selected = np.flatnonzero(allowed.take(source))
            if len(selected) > limit:
                return None
            selected = selected[np.argsort(source[selected], kind="stable")]
            position = np.repeat(positions.repeat(2), lengths)[selected]
            endpoints.append((source[selected], position, index.rank[rows[selected]]))
        (source, start, before), (_, last, through) = endpoints
        return SharedPieces(source.astype(np.int64), start, last + 1, before, through)
