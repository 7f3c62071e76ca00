"""Tokenization with a `tokenizers` file, using a per-worker cache to avoid re-encoding words.

Token ids are stored in Spark as binary values of little-endian unsigned 32-bit integers.
"""

import json
import os
import string
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from recallgap.llm.arrays import RaggedArray

TOKEN_DTYPE = np.dtype("<u4")
# Larger slices contain more duplicate words, which saves cache lookups.
ENCODING_SLICE_BYTES = 2**21
_CACHE_BYTES = 96 * 2**20
_CACHE_ENTRY_OVERHEAD = 130

# The pre-tokenizer regex and normalizers used by lowercasing word-level vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_IS_VISIBLE_BYTE = bytes(
    byte > 0x20 and byte not in _MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)
)
_IS_LETTER_BYTE = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PUNCTUATION_BYTE = bytes(chr(byte) in ".,;:!?" for byte in range(256))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {name} on every machine"
        )
    return os.path.join(folder, name)


def find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return a mask of the bytes before which text can be split without changing pre-tokenization.

    A split is safe before a space or newline followed by a visible character in the same text,
    after such a newline, and between an ASCII letter and a punctuation mark.
    """
    data = texts.values
    raw_bytes = bytearray(texts.values)
    is_visible, is_letter, is_punctuation = (
        np.frombuffer(raw_bytes.translate(table), bool)
        for table in (_IS_VISIBLE_BYTE, _IS_LETTER_BYTE, _IS_PUNCTUATION_BYTE)
    )
    is_visible[texts.bounds[:-1][texts.lengths > 0]] = False
    is_newline_boundary = (data[:-1] == ord("\n")) & is_visible[1:]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = is_newline_boundary | ((data[:-1] == ord(" ")) & is_visible[1:])
    is_boundary[1:] |= is_newline_boundary | (is_letter[:-1] & is_punctuation[1:])
    return is_boundary


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether splitting at `find_word_boundaries` is known to preserve the token ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"]
    *first_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    for token in config["added_tokens"]:
        if token["lstrip"] or token["rstrip"] or token["single_word"]:
            return False
        if set(token["content"]) & set(" \n.,;:!?"):
            return False
    if not first_steps:
        return last_step.get("use_regex", True) and normalizer is None
    word_split_config = {
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return first_steps == [{"type": "Split", **word_split_config}] and normalizer in (
        None,
        {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
    )


class CachedEncoder:
    """Encodes batches of text using a size-bounded word cache."""

    def __init__(
        self, encode: Callable[[list[str]], Iterable[list[int]]], by_word: bool
    ):
        self._encode, self._by_word = encode, by_word
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def __call__(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each UTF-8 text."""
        is_boundary = (
            find_word_boundaries(texts)
            if self._by_word
            else np.zeros(len(texts.values), bool)
        )
        is_boundary = np.append(is_boundary, True)
        is_boundary[texts.bounds] = True
        words = RaggedArray(texts.values, np.flatnonzero(is_boundary))
        dict_encoded = words.to_binary().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._ids_of(distinct_words), pa.large_binary()).take(
            dict_encoded.indices
        )
        word_tokens = RaggedArray.from_binary(packed_ids, TOKEN_DTYPE)
        return RaggedArray(
            word_tokens.values,
            word_tokens.bounds[np.searchsorted(words.bounds, texts.bounds)],
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode([words[i].decode() for i in cache_misses])
        ):
            packed_ids[i] = self._known[words[i]] = array("I", ids).tobytes()
            self._bytes += len(words[i]) + len(packed_ids[i]) + _CACHE_ENTRY_OVERHEAD
        if self._bytes > _CACHE_BYTES:
            self._shrink()
        return packed_ids

    def _shrink(self) -> None:
        """Evict the newer half of the cache. Frequent words tend to appear early, so they stay."""
        while self._known and self._bytes > _CACHE_BYTES // 2:
            word, ids = self._known.popitem()
            self._bytes -= len(word) + len(ids) + _CACHE_ENTRY_OVERHEAD


@lru_cache(maxsize=1)
def library_encoder(path: str) -> CachedEncoder:
    """Return this worker's encoder for `path`, with no special tokens, truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str], batch_size: int = 512) -> Iterable[list[int]]:
        for start in range(0, len(words), batch_size):
            batch = words[start : start + batch_size]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    return CachedEncoder(encode, supports_wordwise_encoding(json.loads(config_json)))


def encode_documents(texts: pa.Array, tokenizer_path: str, eos_id: int) -> RaggedArray:
    """Tokenize each UTF-8 text in a binary column and append `eos_id`."""
    token_ids = library_encoder(tokenizer_path)(RaggedArray.from_binary(texts))
    ids_with_eos = np.insert(token_ids.values, token_ids.bounds[1:], eos_id)
    return RaggedArray(
        ids_with_eos, token_ids.bounds + np.arange(len(token_ids.bounds))
    )


def get_max_token_id(tokenizer_path: str) -> int:
    """Return the largest token id in the tokenizer's vocabulary."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values())
