"""Task-local search of one block of sources for matches that remove more words from a candidate.

Every filter here is conservative: it prunes only sources for which `find_similar_spans` could not
remove any remaining word. The result is therefore independent of source order and grouping.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import ceil

import numpy as np

from recallgap.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from recallgap.llm.compact_windows import EPSILON, find_similar_spans
from recallgap.llm.shared_pieces import PieceIndex, SharedPieces

# Approximate cost of verifying one pair, in postings scanned. Affects performance, not results.
_PAIR_COST = 1000
# The oldest sources resolve most candidates, so scan their postings first, then grow the step size.
_FIRST_HOLDERS, _GROWTH = 16, 16
_CELLS_AT_ONCE = 2**18
# Remaining postings above which piece matching is used, and the cost of one piece in postings.
_CROWD, _PIECE_COST = 2**13, 3
# Approximate cost of sending a candidate to one more shard, in postings scanned.
_VISIT_COST = 50


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of each row, followed by the row total."""
    sums = np.zeros((len(values), values.shape[1] + 1), np.int32)
    np.cumsum(values, axis=1, out=sums[:, 1:])
    return sums


@dataclass
class CandidateCopy:
    """A span of `tokens` that may duplicate a source. `uncut` masks the words not yet removed."""

    tokens: np.ndarray
    uncut: np.ndarray
    run: int
    similarity: float

    @property
    def overhang(self) -> int:
        """The number of words a token covers after its first word."""
        return len(self.uncut) - len(self.tokens)

    @cached_property
    def _has_repeats(self) -> bool:
        sorted_tokens = np.sort(self.tokens)
        return (sorted_tokens[1:] == sorted_tokens[:-1]).any()

    @cached_property
    def _recurrences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token masks: first occurrence, no repeat in the previous `run` tokens, none in the next."""
        order = np.argsort(self.tokens, kind="stable")
        is_first = run_start_mask(self.tokens[order])
        is_first_in_window = is_first | (np.diff(order, prepend=0) > self.run)
        masks = np.empty((3, len(order)), bool)
        masks[:, order] = (
            is_first,
            is_first_in_window,
            np.append(is_first_in_window[1:], True),
        )
        return tuple(masks)

    @property
    def is_first_of_kind(self) -> np.ndarray:
        return self._recurrences[0]

    def near(self, num_words: int) -> np.ndarray:
        """Return a mask of tokens that cover a remaining word or start within `num_words` before one."""
        cum_uncut = lengths_to_offsets(self.uncut)
        positions = np.arange(len(self.tokens))
        window_ends = np.minimum(
            positions + max(num_words, self.overhang + 1), len(self.uncut)
        )
        return cum_uncut[window_ends] > cum_uncut[positions]

    def standing(self) -> np.ndarray:
        """Return a mask of tokens of which a source must contain at least one to remove more words.

        This holds because a match never bridges a gap of `run` tokens.
        """
        return self.near(self.run)

    def would_gain(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return whether each span is removable: long enough, and covering a remaining word."""
        cum_uncut = lengths_to_offsets(self.uncut)
        return (end - start >= self.run) & (
            cum_uncut[end + self.overhang] > cum_uncut[start]
        )

    def latest_starts(self) -> np.ndarray:
        """Return the latest start of a removable span ending at each token; negative if none."""
        last_uncut = np.maximum.accumulate(
            np.where(self.uncut, np.arange(len(self.uncut)), -1)
        )
        ends = np.arange(1, len(self.tokens) + 1)
        return np.minimum(ends - self.run, last_uncut[self.overhang :])

    def could_lose_to(self, matched: np.ndarray) -> np.ndarray:
        """Return, per row of the `matched` mask, whether its tokens cover enough of a removable span.

        Coverage must reach the similarity threshold both by position and by distinct token.
        """
        size = len(self.tokens)
        threshold = self.similarity
        latest_start = self.latest_starts()

        def meets_threshold(at_start: np.ndarray, at_end: np.ndarray) -> np.ndarray:
            running_min = np.minimum.accumulate(
                np.where(matched, at_start[:, :-1], np.inf), axis=1
            )
            return (
                at_end[:, 1:] + EPSILON >= running_min[:, np.maximum(latest_start, 0)]
            )

        surplus = _prefix_sums(matched) - threshold * np.arange(size + 1)
        valid_ends = matched & (latest_start >= 0) & meets_threshold(surplus, surplus)
        if self._has_repeats and valid_ends.any():
            is_first, first_in_window, last_in_window = self._recurrences
            penalty = threshold * _prefix_sums(is_first & ~matched)
            bounds = (
                (1 - threshold) * _prefix_sums(matched & mask) - penalty
                for mask in (last_in_window, first_in_window)
            )
            valid_ends &= meets_threshold(*bounds)
        return valid_ends.any(axis=1)

    def cut(self, source: np.ndarray) -> bool:
        """Remove the spans that duplicate `source`, and return whether any new word was removed."""
        count_before = np.count_nonzero(self.uncut)
        for start, end in find_similar_spans(
            self.tokens, source, self.run, self.similarity
        ):
            self.uncut[start : end + self.overhang] = False
        return np.count_nonzero(self.uncut) < count_before


def find_required_origins(
    candidate: CandidateCopy, origin: np.ndarray, doc_freq: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return a few origins, and how many distinct tokens of one of them a matching source must have.

    Each token has an `origin` and a `doc_freq`, the number of sources that contain it (0 if none
    precedes the candidate). The tokens of all other origins combined cannot cover enough of a span,
    so their postings need not be scanned.
    """
    matched = doc_freq > 0
    if not candidate.could_lose_to(matched[None])[0]:
        return origin[:0], 0
    origin_ids, origin_index, token_counts = np.unique(
        origin[matched], return_inverse=True, return_counts=True
    )
    cost = np.zeros(len(origin_ids), np.int64)
    np.maximum.at(cost, origin_index, doc_freq[matched] + _VISIT_COST)

    def mask_other_origins(selected: np.ndarray) -> np.ndarray:
        is_other = np.ones(len(origin_ids), bool)
        mask = matched.copy()
        is_other[selected] = False
        mask[matched] = is_other[origin_index]
        return mask

    def find_shortest_prefix(order: np.ndarray) -> np.ndarray:
        def is_sufficient(count: int) -> bool:
            mask = mask_other_origins(order[:count])
            too_few = (
                np.count_nonzero(mask) < candidate.similarity * candidate.run - EPSILON
            )
            return too_few or not candidate.could_lose_to(mask[None])[0]

        return order[
            : (
                1
                if is_sufficient(1)
                else bisect_left(range(len(order)), True, 2, key=is_sufficient)
            )
        ]

    prefixes = (
        find_shortest_prefix(np.argsort(sort_key))
        for sort_key in (-token_counts, cost / token_counts)
    )
    selected = min(prefixes, key=lambda prefix: cost[prefix].sum())
    assumed_matched = mask_other_origins(selected)
    latest_start = candidate.latest_starts()
    deficit = candidate.similarity * np.arange(len(matched) + 1) - lengths_to_offsets(
        assumed_matched
    )
    min_deficit = (deficit[1:] - np.maximum.accumulate(deficit)[latest_start])[
        latest_start >= 0
    ].min()
    _, term_freq = np.unique(
        candidate.tokens[matched & ~assumed_matched], return_counts=True
    )
    min_matches = (
        np.cumsum(np.sort(term_freq)[::-1]).searchsorted(min_deficit - EPSILON) + 1
    )
    return origin_ids[selected], ceil(min_matches / len(selected))


def select_probe_tokens(
    offset: np.ndarray,
    standing: np.ndarray,
    doc_freq: np.ndarray,
    run: int,
    similarity: float,
    anchor_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, int]:
    """Return a mask of a span's tokens to look up, and how many of them a matching source must have.

    A matching source must contain a token in the `standing` mask. Even if it contains every token
    with a high `doc_freq`, it also needs some of the rarer ones to cover a span around that token.
    The cheapest of these filters is selected. `anchor_mask` optionally marks a smaller set of
    tokens, at least one of which lies in every removable span.
    """
    probe_mask = standing
    min_matches = 1
    best_cost = doc_freq[standing].sum() * (1 + _PAIR_COST)
    size = offset[-1] + 1
    last_anchor = np.full(size, -1)
    anchors = offset[standing if anchor_mask is None else anchor_mask]
    last_anchor[anchors] = anchors
    ends = np.arange(1, size + 1)
    latest_start = np.minimum(ends - run, np.maximum.accumulate(last_anchor))
    ends = ends[latest_start >= 0]
    latest_start = latest_start[latest_start >= 0]
    freq_buckets = np.frexp(doc_freq)[1]
    for bucket in np.unique(freq_buckets):
        is_rare = freq_buckets <= bucket
        assumed_matched = np.zeros(size, bool)
        assumed_matched[offset[~is_rare]] = True
        deficit = similarity * np.arange(size + 1) - lengths_to_offsets(assumed_matched)
        required = ceil(
            (deficit[ends] - np.maximum.accumulate(deficit)[latest_start]).min()
            - EPSILON
        )
        if (
            required > 0
            and (cost := doc_freq[is_rare].sum() * (1 + _PAIR_COST / required**2))
            < best_cost
        ):
            probe_mask = is_rare
            min_matches = required
            best_cost = cost
    return probe_mask, min_matches


class SourceIndex:
    """An inverted index from token to sources, for a block of sources ordered oldest first."""

    def __init__(self, sources: RaggedArray):
        self._sources = sources
        self._known, codes = np.unique(sources.values, return_inverse=True)
        self._codes = RaggedArray(codes.astype(np.int32), sources.bounds)
        entries = np.sort(codes * len(sources) + sources.owners)
        self._entries = entries[run_start_mask(entries)]
        self._postings = lengths_to_offsets(np.bincount(self._entries // len(sources)))
        self._column = np.zeros(len(self._known), np.int32)

    @cached_property
    def _pieces(self) -> PieceIndex:
        return PieceIndex(self._codes, len(self._known))

    def cut_from(self, candidate: CandidateCopy, allowed: np.ndarray) -> None:
        """Remove every span of the candidate that duplicates a source in the `allowed` mask."""
        codes = np.minimum(
            np.searchsorted(self._known, candidate.tokens), len(self._known) - 1
        )
        key_base = codes * len(self._sources)
        known = self._known[codes] == candidate.tokens
        end = np.flatnonzero(allowed).max(initial=-1) + 1
        low = self._postings[codes]
        last = self._before(key_base + end, low, self._postings[codes + known])
        step = _FIRST_HOLDERS
        max_step = max(4 * _CELLS_AT_ONCE // len(codes), _FIRST_HOLDERS)
        stop, tried_pieces = 0, False
        while (has_postings := low < last).any() and candidate.could_lose_to(
            has_postings[None]
        )[0]:
            if (
                not tried_pieces
                and step > _FIRST_HOLDERS
                and (last - low).sum() > _CROWD
            ):
                tried_pieces = True
                piece_budget = (last - low).sum() // _PIECE_COST
                unscanned = allowed & (np.arange(len(allowed)) >= stop)
                limit = min(piece_budget, 4 * _CELLS_AT_ONCE)
                pieces = self._pieces.shared_with(
                    np.where(known, codes, -1), unscanned, limit
                )
                if pieces is not None:
                    return self._try_by_pieces(candidate, pieces, codes, known)
            exceeds_step = last - low > step
            stop = (
                self._entries[low[exceeds_step] + step] - key_base[exceeds_step]
            ).min(initial=end)
            high = last if stop == end else self._before(key_base + stop, low, last)
            position = np.repeat(np.arange(len(codes)), high - low)
            source = self._entries[concat_ranges(low, high - low)] - key_base[position]
            is_allowed = allowed[source]
            source_ids = _filter_candidate_sources(
                candidate, source[is_allowed], position[is_allowed]
            )
            for batch in self._in_batches(source_ids, len(codes)):
                self._try(candidate, batch, codes, known)
            low, step = high, min(step * _GROWTH, max_step)

    def _before(
        self, upper_bound: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the end of each [`low`, `high`) range, truncated to entries below `upper_bound`."""
        exceeds_bound = (low < high) & (self._entries[high - 1] >= upper_bound)
        ends = high.copy()
        ends[exceeds_bound] = self._entries.searchsorted(upper_bound[exceeds_bound])
        return ends

    def _in_batches(self, sources: np.ndarray, width: int) -> Iterator[np.ndarray]:
        bounds = self._sources.bounds
        cum_cells = np.cumsum(bounds[sources + 1] - bounds[sources] + width)
        starts = np.flatnonzero(run_start_mask(cum_cells // _CELLS_AT_ONCE)).tolist()
        return (sources[low:high] for low, high in pairwise([*starts, len(sources)]))

    def _try_by_pieces(
        self,
        candidate: CandidateCopy,
        pieces: SharedPieces,
        codes: np.ndarray,
        known: np.ndarray,
    ) -> None:
        """Verify the sources whose pieces could cover a removable span. Each removal prunes more."""
        distinct_counts = lengths_to_offsets(candidate.is_first_of_kind)
        step = 1
        while len(
            source_ids := pieces.useful_sources(
                candidate.latest_starts(), distinct_counts, candidate.similarity
            )
        ):
            for batch in self._in_batches(source_ids[:step], len(codes)):
                self._try(candidate, batch, codes, known)
            pieces = pieces.of(source_ids[step:])
            step = 2 * step

    def _try(
        self,
        candidate: CandidateCopy,
        sources: np.ndarray,
        codes: np.ndarray,
        known: np.ndarray,
    ) -> None:
        """Verify the sources that pass the similarity bounds one at a time, removing their matches."""
        source_codes = self._codes.take(sources)
        self._column[codes[known]] = np.flatnonzero(known) + 1
        columns = self._column[source_codes.values]
        candidate_columns = self._column[codes] * known
        self._column[codes] = 0
        positions = np.flatnonzero(columns)
        flat_indices = (
            source_codes.owners[positions] * (len(codes) + 1) + columns[positions]
        )
        first, last = (
            np.full(len(sources) * (len(codes) + 1), fill_value)
            for fill_value in (len(columns), -1)
        )
        np.minimum.at(first, flat_indices, positions)
        np.maximum.at(last, flat_indices, positions)
        first, last = (
            flat.reshape(len(sources), -1)[:, candidate_columns]
            for flat in (first, last)
        )
        cum_unmatched, pending = lengths_to_offsets(columns == 0), np.arange(
            len(sources)
        )
        while len(pending) and len(
            pending := pending[candidate.could_lose_to(last[pending] >= 0)]
        ):
            pending = pending[
                _has_aligned_endpoints(
                    candidate, first[pending], last[pending], cum_unmatched
                )
            ]
            hits = (
                i
                for i, row in enumerate(pending)
                if candidate.cut(self._sources[sources[row]])
            )
            pending = pending[next(hits, len(pending)) + 1 :]


def _filter_candidate_sources(
    candidate: CandidateCopy, source: np.ndarray, place: np.ndarray
) -> np.ndarray:
    """Return the sources with enough matching tokens around a remaining word.

    `source` and `place` are parallel arrays of source ids and matched candidate token positions.
    """
    match_counts = np.bincount(source)
    doc_freq = np.bincount(place, minlength=len(candidate.tokens))
    first = np.full(len(match_counts), len(doc_freq))
    last = np.zeros(len(match_counts), np.int64)
    np.minimum.at(first, source, place)
    np.maximum.at(last, source, place)
    source_ids = np.flatnonzero(
        match_counts >= max(candidate.similarity * candidate.run - EPSILON, 1)
    )
    source_ids = source_ids[
        candidate.would_gain(first[source_ids], last[source_ids] + 1)
    ]
    if len(source_ids) <= _FIRST_HOLDERS:
        return source_ids
    probe_mask, min_matches = select_probe_tokens(
        np.arange(len(doc_freq)),
        candidate.standing(),
        doc_freq,
        candidate.run,
        candidate.similarity,
        candidate.near(0),
    )
    return source_ids[
        np.bincount(source[probe_mask[place]], minlength=len(match_counts))[source_ids]
        >= min_matches
    ]


def _has_aligned_endpoints(
    candidate: CandidateCopy,
    first: np.ndarray,
    last: np.ndarray,
    cum_unmatched: np.ndarray,
) -> np.ndarray:
    """Return whether each source has both endpoints of a removable span, in order and close enough.

    `first` and `last` are the first and last position of each token in each source. `cum_unmatched`
    is the running count of source tokens that do not occur in the candidate.
    """
    matched = last >= 0
    linked = np.zeros((len(matched), matched.shape[1] + 1), bool)
    linked[:, 1:-1] = matched[:, 1:] & matched[:, :-1] & (np.diff(first, axis=1) == 1)
    row, start = np.divmod(np.flatnonzero(matched & ~linked[:, :-1]), matched.shape[1])
    end = np.flatnonzero(matched & ~linked[:, 1:]) - row * matched.shape[1]
    piece_counts = np.bincount(row, minlength=len(matched))
    # Skip the bound for highly fragmented sources, which are cheaper to verify directly.
    passed = piece_counts**2 > 16 * matched.shape[1]
    piece_ids = np.flatnonzero(~passed[row])
    pair_counts = np.cumsum(piece_counts)[row[piece_ids]] - piece_ids
    row = np.repeat(row[piece_ids], pair_counts)
    start = np.repeat(start[piece_ids], pair_counts)
    end = end[concat_ranges(piece_ids, pair_counts)]
    cum_shared = _prefix_sums(matched)
    num_unmatched = np.maximum(
        cum_unmatched[first[row, end]] - cum_unmatched[last[row, start]], 0
    )
    max_similarity = (cum_shared[row, end + 1] - cum_shared[row, start]) / (
        end + 1 - start + num_unmatched
    )
    is_valid_span = (first[row, start] <= last[row, end]) & candidate.would_gain(
        start, end + 1
    )
    passed[row[is_valid_span & (max_similarity >= candidate.similarity)]] = True
    return passed
