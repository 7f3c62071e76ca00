"""Vectorized 64-bit hashing of words and word shingles for batches of text.

A word is a run of bytes delimited by ASCII whitespace, with A-Z lowercased.
"""

from typing import NamedTuple

import numpy as np
import xxhash

from recallgap.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Hashing is vectorized, eight bytes per step. The rare words longer than this are hashed in a loop.
_LONG_WORD_THRESHOLD = 64


class HashedWords(NamedTuple):
    """Word hashes grouped by text, with each word's start and end offset in the byte buffer."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = splitmix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_THRESHOLD, 8):
        remaining = lengths[pending] - offset
        chunk = (
            windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = splitmix64(
            hashes[pending] * np.uint64(0x2545F4914F6CDD1D) ^ chunk
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def split_words(texts: RaggedArray) -> HashedWords:
    """Split UTF-8 texts into words and hash each word."""
    data = texts.values
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    hashes = _hash_spans(data.tobytes().lower(), starts, ends - starts)
    return HashedWords(
        RaggedArray(hashes, np.searchsorted(starts, texts.bounds)), starts, ends
    )


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each window of `size` words. Shorter texts yield one shingle, and empty texts none."""
    padding = size - 1
    padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
    rolling_hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
    for offset in range(size):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(words.lengths - padding, words.lengths > 0)
    starts = words.bounds[:-1] + padding * np.arange(len(words))
    return RaggedArray(
        splitmix64(rolling_hashes[concat_ranges(starts, counts)]),
        lengths_to_offsets(counts),
    )
