"""Connected components of similar shingle sets within one bounded block of documents."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from recallgap.llm import hyperminhash
from recallgap.llm.arrays import RaggedArray

# A shingle that occurs in more than 1/N of the sets is common and gets a bit in every set's bitmap.
_COMMON_SHINGLE_THRESHOLD = 16


class IntersectionCounter:
    """Computes exact intersection sizes between the sets of a block.

    Near duplicates share most of their shingles, so common shingles are intersected as bitmaps.
    Shingles unique to one set cannot intersect, which leaves only a few rare ones to look up.
    """

    def __init__(self, sets: RaggedArray):
        _, shingle_ids, doc_freq = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_common = doc_freq > max(1, len(sets) // _COMMON_SHINGLE_THRESHOLD)
        bit_positions = np.cumsum(is_common) - 1
        in_bitmap = is_common[shingle_ids]
        bits = np.zeros((len(sets), (is_common.sum() // 64 + 1) * 64), bool)
        bits[sets.owners[in_bitmap], bit_positions[shingle_ids[in_bitmap]]] = True
        self._bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self._rare = sets.where(((doc_freq > 1) & ~is_common)[shingle_ids])

    def between(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the number of shingles that `row` shares with each of `other_rows`."""
        counts = np.bitwise_count(self._bitmaps[other_rows] & self._bitmaps[row]).sum(
            1, np.int64
        )
        if len(self._rare[row]):
            other_rare = self._rare.take(other_rows)
            counts += RaggedArray(
                np.isin(other_rare.values, self._rare[row]), other_rare.bounds
            ).sums()
        return counts


def link_rows(
    block: pa.Table, similarity: float, split_index: int | None = None
) -> np.ndarray:
    """Return each row's component: the lowest row index connected by `root` or by verified pairs.

    A pair is verified on its full `shingles` only if it shares one of the LSH `bands`, passes the
    Jaccard estimate from its `registers`, and is not already connected. A group of duplicates
    therefore takes one comparison per member. If `split_index` is given, rows before it are
    compared only with rows at or after it.
    """
    sets = RaggedArray.from_binary(block["shingles"], np.uint64)
    registers = RaggedArray.from_binary(
        block["registers"], hyperminhash.REGISTER_DTYPE
    ).values
    registers = registers.reshape(len(block), -1)
    bands = block["bands"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    sizes = sets.lengths
    counter = IntersectionCounter(sets)
    zero_probs = hyperminhash.leading_zero_probabilities(sizes)
    min_estimate = hyperminhash.estimate_lower_bound(similarity)
    threshold = Fraction(similarity).limit_denominator(10**6)

    _, first_rows, root_indices = np.unique(block["root"].to_numpy(), True, True)
    component = first_rows[root_indices]
    for row in range(len(block) - 1 if split_index is None else split_index):
        start = row + 1 if split_index is None else split_index
        candidates = start + np.flatnonzero(component[start:] != component[row])
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        candidates = candidates[
            hyperminhash.estimate_jaccard(registers, zero_probs, row, candidates)
            >= min_estimate
        ]
        intersection = counter.between(row, candidates)
        union = sizes[row] + sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        if len(matches):
            to_merge = component[np.append(matches, row)]
            component[np.isin(component, to_merge)] = to_merge.min()
    return component
