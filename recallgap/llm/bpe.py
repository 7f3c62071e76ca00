"""Byte-level BPE without a merge loop: a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is
*compatible*, meaning that encoding the pair's text yields the same pair (van Antwerpen and Neubeck,
"So many tokens, so little time", 2024). The encoder therefore takes the longest matching token,
tries shorter ones while it is incompatible with the previous token, and backtracks at a dead end.
Dead ends are never revisited, so encoding time is linear in the length of the text.
"""

import json
import re
from functools import lru_cache
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from recallgap.llm.arrays import RaggedArray
from recallgap.llm.tasks import map_bytes, to_utf8_bytes
from recallgap.llm.tokenization import (
    ENCODING_SLICE_BYTES,
    TOKEN_DTYPE,
    CachedEncoder,
    supports_wordwise_encoding,
)

_PAIR_TABLE_ENTRIES = 2**18


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Vocabulary files store printable bytes as themselves and the rest as code points from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _read_tokenizer_spec(path: str) -> dict:
    """Load a `tokenizers` JSON file and validate that it describes plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        model.get(option) for option in unsupported
    )
    if not (
        is_plain_bpe
        and supports_wordwise_encoding(spec)
        and spec["pre_tokenizer"]["type"] == "ByteLevel"
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec


class BacktrackingEncoder:
    """BPE encoder for one vocabulary. Tokens are indexed by rank: bytes, then merges in order."""

    def __init__(self, spec: dict):
        self._texts = list(_build_byte_decoder())
        self._parts: list[tuple[int, int] | None] = [None] * len(self._texts)
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {text: token for token, text in enumerate(self._texts)}
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ranks.get(left), ranks.get(right)
            # Skip merges whose parts can never be adjacent, since BPE cannot produce that token.
            if None not in pair and self._stay_apart(*pair):
                ranks[left + right] = self._merged[pair] = len(self._texts)
                self._texts.append(left + right)
                self._parts.append(pair)

        self._ids = [spec["model"]["vocab"][text] for text in self._texts]
        self._lengths = [len(text) for text in self._texts]
        self._shorter: list[int | None] = []
        self._matcher = ahocorasick.Automaton()
        for token, text in enumerate(self._texts):
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter.append(next((ranks[p] for p in prefixes if p in ranks), None))
            self._matcher.add_word(text, (token, len(text) - 1))
        self._matcher.make_automaton()
        # Fill the pair-compatibility table lazily, since few of the possible pairs ever occur.
        self._compatible = lru_cache(_PAIR_TABLE_ENTRIES)(self._stay_apart)

        self._splitter = ByteLevel(add_prefix_space=False)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges in reverse rank order, checking for an earlier merge across the boundary.
        """
        rank_limit = inf
        while self._merged.get((left, right), inf) >= rank_limit:
            if self._parts[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _encode_word(self, word: str) -> list[int]:
        lengths = self._lengths
        next_prefix = self._shorter
        is_compatible = self._compatible
        longest_match: list[int | None] = [None] * (len(word) + 1)
        for last_index, (token, offset) in self._matcher.iter(word):
            longest_match[last_index - offset] = token

        tokens: list[int] = []
        dead_ends = set()
        pos, token = 0, longest_match[0]
        while pos < len(word):
            if token is None:
                dead_ends.add(pos)
                pos -= lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
                continue
            end = pos + lengths[token]
            if end not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = next_prefix[token]
        return [self._ids[token] for token in tokens]

    def encode(self, text: str) -> list[int]:
        """Encode a string as token IDs."""
        ids = []
        for part in self._around_special.split(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._encode_word(word)
        return ids


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> CachedEncoder:
    encoder = BacktrackingEncoder(_read_tokenizer_spec(path))
    return CachedEncoder(lambda words: map(encoder.encode, words), by_word=True)


@lru_cache(maxsize=1)
def _load_offset_table(path: str) -> pa.Array:
    """Return the bytes of each token indexed by ID, plus a final empty entry for unknown IDs."""
    spec = _read_tokenizer_spec(path)
    byte_decoder = _build_byte_decoder()
    tokens = {
        id_: bytes(map(byte_decoder.get, text))
        for text, id_ in spec["model"]["vocab"].items()
    }
    tokens |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return pa.array(
        [tokens.get(id_, b"") for id_ in range(max(tokens) + 2)], pa.large_binary()
    )


def _decode(ids: RaggedArray, path: str) -> pa.Array:
    table = _load_offset_table(path)
    token_bytes = RaggedArray.from_binary(
        table.take(np.minimum(ids.values, len(table) - 1))
    )
    texts = (
        RaggedArray(token_bytes.values, token_bytes.bounds[ids.bounds])
        .to_binary()
        .to_pylist()
    )
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode(text: str | Column, tokenizer_path: str) -> Column:
    """Encode a text column as token IDs, packed into binary as little-endian uint32 values.

    Null and empty texts produce no IDs. Texts are never truncated, and special token strings map
    to their IDs. Rows are encoded independently with no shuffle, so duplicate rows and other
    columns have no effect. The tokenizer file must exist at the same path on every node.
    """
    _read_tokenizer_spec(tokenizer_path)

    def encode_batch(texts: RaggedArray) -> pa.Array:
        return _load_encoder(tokenizer_path)(texts).to_binary()

    return map_bytes(to_utf8_bytes(text), encode_batch, "binary", ENCODING_SLICE_BYTES)


def decode(ids: str | Column, tokenizer_path: str) -> Column:
    """Decode token IDs produced by `encode` back to text, including special tokens.

    Null decodes to an empty string, unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    _read_tokenizer_spec(tokenizer_path)

    def decode_batch(packed_ids: RaggedArray) -> pa.Array:
        return _decode(
            RaggedArray.from_binary(packed_ids.to_binary(), TOKEN_DTYPE), tokenizer_path
        )

    return map_bytes(F.coalesce(ids, F.lit(b"")), decode_batch, "string")


def encode_and_decode(text: str | Column, tokenizer_path: str) -> Column:
    """Return a struct of `ids` (see `encode`) and their `decoded` text in one Python UDF pass."""
    _read_tokenizer_spec(tokenizer_path)

    def round_trip_batch(texts: RaggedArray) -> pa.Array:
        ids = _load_encoder(tokenizer_path)(texts)
        columns = [ids.to_binary(), _decode(ids, tokenizer_path)]
        return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    return map_bytes(
        to_utf8_bytes(text),
        round_trip_batch,
        "ids binary, decoded string",
        ENCODING_SLICE_BYTES,
    )
