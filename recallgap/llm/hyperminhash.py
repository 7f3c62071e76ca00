"""HyperMinHash sketches (Yu and Weber, 2020): MinHash in 16 bits per bucket.

The leading bits of a hash select its bucket. Each register encodes the bucket's minimum hash as a
leading-zero count plus the next ten bits, much like a floating-point number. Registers this short
also collide by chance, so the expected collision count is derived from the two set sizes and
subtracted.
"""

from functools import cache
from math import sqrt

import numpy as np

from recallgap.llm.arrays import RaggedArray, splitmix64, run_start_mask

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")
# Number of hash bits read after the bucket bits: the most that a double represents exactly.
_VALUE_BITS = 53


def sketch(hash_sets: RaggedArray) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes, sorted ascending. Empty buckets are 0."""
    set_idx = hash_sets.owners
    buckets = hash_sets.values >> np.uint64(64 - BUCKET_BITS)
    min_idx = np.flatnonzero(run_start_mask(set_idx, buckets))
    values = (
        hash_sets.values[min_idx]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - _VALUE_BITS)
    )
    fractions, bit_lengths = np.frexp(np.maximum(values, 1).astype(np.float64))
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(hash_sets), BUCKETS), REGISTER_DTYPE)
    leading_zeros = _VALUE_BITS - bit_lengths
    registers[set_idx[min_idx], buckets[min_idx]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissas
    return registers


@cache
def _build_densification_order() -> np.ndarray:
    """Return a matrix whose column b is the pseudorandom probe order for filling empty bucket b."""
    return np.argsort(
        splitmix64(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill each empty bucket from a non-empty one.

    Without densification (Shrivastava, 2017), all short texts would match on their empty buckets.
    """
    tags = np.arange(BUCKETS, dtype=np.uint32) << 8 * REGISTER_DTYPE.itemsize
    tagged = np.where(registers > 0, registers | tags, 0).ravel()
    dense = tagged.copy()
    empty_idx = np.flatnonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_buckets in _build_densification_order():
        buckets = empty_idx & (BUCKETS - 1)
        dense[empty_idx] = probed_values = tagged[
            empty_idx - buckets + probe_buckets[buckets]
        ]
        empty_idx = empty_idx[probed_values == 0]
        if not len(empty_idx):
            break
    return dense.reshape(registers.shape)


def choose_band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the widest LSH band whose false negative rate at `similarity` is within the limit."""
    miss_rates = {
        width: (1 - similarity**width) ** (BUCKETS // width) for width in range(1, 33)
    }
    return max(
        (width for width, rate in miss_rates.items() if rate <= max_miss_rate),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one 64-bit key per band of `width` registers for each sketch."""
    num_bands = BUCKETS // width
    dense = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), num_bands, width
    )
    keys = splitmix64(np.arange(num_bands))
    for offset in range(width):
        keys = splitmix64(keys ^ dense[:, :, offset])
    return keys.view(np.int64)


def leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count in a register, for each set size."""
    edges = 2.0 ** -np.arange(_VALUE_BITS + 1) / BUCKETS
    return np.diff(np.exp(np.outer(sizes, np.log1p(-edges))), axis=1)


def estimate_jaccard(
    registers: np.ndarray, zero_probs: np.ndarray, row: int, other_rows: np.ndarray
) -> np.ndarray:
    """Estimate the collision-corrected Jaccard similarity of one sketch to several others.

    `zero_probs` is the output of `leading_zero_probabilities`.
    """
    query = registers[row]
    candidates = registers[other_rows]
    num_matches = np.count_nonzero((candidates == query) & (query > 0), axis=1)
    expected_collisions = (
        zero_probs[other_rows] @ zero_probs[row] * BUCKETS / 2**MANTISSA_BITS
    )
    num_filled = np.count_nonzero(candidates | query, axis=1)
    # Only buckets with different minimum hashes can collide by chance.
    return (num_matches - expected_collisions) / np.maximum(
        num_filled - expected_collisions, 0.5
    )


def estimate_lower_bound(similarity: float, num_std_devs: float = 5) -> float:
    """Return the estimate below which a pair is almost certain not to reach `similarity`."""
    return (
        similarity
        - num_std_devs * sqrt(similarity * (1 - similarity) / BUCKETS)
        - 1 / BUCKETS
    )
