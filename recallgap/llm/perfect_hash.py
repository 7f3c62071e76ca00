"""A minimal perfect hash function that maps n distinct integer keys to slots 0 to n - 1.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Each level is a bit array. A key that hashes to a bit without a collision sets it, and colliding
keys move on to the next level. A key's slot is the rank of its bit: the number of set bits before
it. The structure uses fewer than four bits per key.
"""

from typing import BinaryIO, Self

import numpy as np

from recallgap.llm.arrays import lengths_to_offsets, splitmix64

_WORD_DTYPE = np.dtype("<u8")
_BITS_PER_PENDING_KEY = 2


def _hash_to_bit_index(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (splitmix64(keys, seed=level) % np.uint64(64 * n_words)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash, stored as one bit array per level and a per-word rank index."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self._level_words = level_words.astype(np.int64)
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function for `keys`, which must be distinct."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        levels = []
        while len(keys):
            n_words = _BITS_PER_PENDING_KEY * len(keys) // 64 + 1
            bit_indices = _hash_to_bit_index(keys, len(levels), n_words)
            is_unique = np.bincount(bit_indices, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(_WORD_DTYPE))
            keys = keys[~is_unique[bit_indices]]
        return cls(
            np.array(list(map(len, levels))),
            np.concatenate([np.empty(0, _WORD_DTYPE), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the build set gets an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self._level_words.tolist()):
            word_index, bit_index = np.divmod(
                64 * word_offset + _hash_to_bit_index(keys[pending], level, n_words), 64
            )
            bit_mask = np.uint64(1) << bit_index.astype(np.uint64)
            found = (self._words[word_index] & bit_mask) != 0
            rank = self._set_before[word_index] + np.bitwise_count(
                self._words[word_index] & (bit_mask - 1)
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
            if not len(pending):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialize as 64-bit words: the number of levels, each level's size, then the bit arrays."""
        header = np.array([len(self._level_words), *self._level_words], _WORD_DTYPE)
        return header.tobytes() + self._words.tobytes()

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize the output of `to_bytes`, leaving the stream positioned just after it."""

        def read_words(count: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(int(count) * _WORD_DTYPE.itemsize), _WORD_DTYPE
            )

        level_words = read_words(read_words(1)[0])
        return cls(level_words, read_words(level_words.sum()))
