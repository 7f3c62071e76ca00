"""Inputs to the text quality classifier: heuristic labelling functions and hashed word features."""

import string
from collections.abc import Callable
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute

from recallgap.llm.arrays import RaggedArray, splitmix64
from recallgap.llm.label_model import ABSTAIN, BAD, GOOD
from recallgap.llm.words import shingles, split_words

# Bit flags for character classes. Non-ASCII bytes are treated as caseless letters.
_LOWER, _UPPER, _WIDE, _DIGIT, _PAUSE, _EXCLAMATION, _ENCLOSING, _SYMBOL = (
    2 ** np.arange(8)
)
_LETTER = _LOWER | _UPPER | _WIDE
_CHAR_CLASSES = {
    string.whitespace: 0,
    string.ascii_lowercase: _LOWER,
    string.ascii_uppercase: _UPPER,
    string.digits: _DIGIT,
    ".,;:?": _PAUSE,
    "!": _EXCLAMATION,
    "\"'()-": _ENCLOSING,
}
_BYTE_CLASS_TABLE = bytes(
    (
        next(
            (flag for chars, flag in _CHAR_CLASSES.items() if chr(byte) in chars),
            _SYMBOL,
        )
        if byte < 128
        else _WIDE
    )
    for byte in range(256)
)

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = """
    the of and to a in is that it for on with as was be by are this from at or
    der die das und zu den von ist nicht mit sich des auf für ein eine im dem
    de la le et les un une du que qui dans pour est sur par avec au en
    el y los las del se por con una para es no al
"""
# Ratios are unreliable for texts with fewer words than this.
_MIN_WORDS = 12


@cache
def _get_function_word_hashes() -> np.ndarray:
    function_words = RaggedArray.from_binary(pa.array([_FUNCTION_WORDS.encode()]))
    return np.unique(split_words(function_words).hashes.values)


class TextBatch:
    """A batch of texts split into words, with the character class flags of each word."""

    def __init__(self, texts: RaggedArray):
        self.words, starts, ends = split_words(texts)
        self.counts = self.words.lengths
        self.lengths = ends - starts
        byte_classes = np.frombuffer(
            texts.values.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
        )
        self.kinds = np.bitwise_or.reduceat(byte_classes, starts)
        self.last_kind = byte_classes[ends - 1]

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        return RaggedArray(word_values, self.words.bounds).sums() / np.maximum(
            self.counts, 1
        )

    def previous(self, word_values: np.ndarray) -> np.ndarray:
        """Lag the values by one word, using 0 for the first word of each text."""
        shifted = np.roll(word_values, 1)
        shifted[self.words.bounds[:-1][self.counts > 0]] = 0
        return shifted

    @cached_property
    def echoes(self) -> np.ndarray:
        return self.words.values == self.previous(self.words.values)

    def has(self, class_mask: int) -> np.ndarray:
        return self.kinds & np.uint8(class_mask) > 0

    def features(self, num_features: int) -> list[np.ndarray]:
        """Return four hashed features per word: three for shape and context, one for the word.

        Shape features use the lower half of the feature space, so they do not collide with the
        much more numerous word features.
        """
        shape = self.kinds.astype(np.uint64) << 8 | self.last_kind
        length_code = np.minimum(self.lengths // 2, 8) << 1 | self.echoes
        hashes = [
            splitmix64(shape),
            splitmix64(length_code, 1),
            splitmix64(self.previous(shape) << 16 | shape, 2),
        ]
        half = np.uint64(num_features // 2)
        *shape_indices, word_indices = (
            (h >> 32) * half >> 32 for h in (*hashes, splitmix64(self.words.values))
        )
        return [
            indices.view(np.int64) for indices in (*shape_indices, half + word_indices)
        ]


class LabellingFunction(NamedTuple):
    """Votes GOOD or BAD when a metric reaches that threshold, and abstains in between."""

    name: str
    measure: Callable[[TextBatch], np.ndarray]
    good: float
    bad: float

    def votes(self, texts: TextBatch) -> np.ndarray:
        scaled_metric = (self.measure(texts) - self.good) / (self.bad - self.good)
        votes = np.select(
            [scaled_metric <= 0, scaled_metric >= 1], [GOOD, BAD], ABSTAIN
        )
        return np.where(texts.counts >= _MIN_WORDS, votes, ABSTAIN).astype(np.int8)


def _function_word_ratio(texts: TextBatch) -> np.ndarray:
    is_function_word = compute.is_in(
        pa.array(texts.words.values), pa.array(_get_function_word_hashes())
    )
    return texts.mean(is_function_word.to_numpy(zero_copy_only=False))


def _distinct_trigram_ratio(texts: TextBatch) -> np.ndarray:
    trigrams = shingles(texts.words, 3)
    return trigrams.distinct().lengths / np.maximum(trigrams.lengths, 1)


def _plain_word_ratio(texts: TextBatch) -> np.ndarray:
    return texts.mean(
        texts.has(_LOWER | _WIDE) & ~texts.has(_DIGIT | _EXCLAMATION | _SYMBOL)
    )


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", lambda t: t.mean(t.has(_SYMBOL)), good=0.05, bad=0.2),
    LabellingFunction(
        "capitals", lambda t: t.mean(t.has(_UPPER) & ~t.has(_LOWER)), good=0.1, bad=0.4
    ),
    LabellingFunction(
        "exclamations", lambda t: t.mean(t.has(_EXCLAMATION)), good=0.05, bad=0.25
    ),
    LabellingFunction(
        "no_letters", lambda t: t.mean(~t.has(_LETTER)), good=0.1, bad=0.25
    ),
    LabellingFunction("echoes", lambda t: t.mean(t.echoes), good=0.1, bad=0.3),
    LabellingFunction("word_length", lambda t: t.mean(t.lengths), good=10, bad=20),
    LabellingFunction("plain_words", _plain_word_ratio, good=0.85, bad=0.65),
    LabellingFunction("function_words", _function_word_ratio, good=0.1, bad=0.03),
    LabellingFunction("distinct_triples", _distinct_trigram_ratio, good=0.75, bad=0.45),
    LabellingFunction(
        "punctuation", lambda t: t.mean(t.last_kind == _PAUSE), good=0.04, bad=0.005
    ),
)
