"""Tests that the word cache and backtracking encoder match the tokenizers library's ids exactly."""

import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from recallgap.llm import bpe, queries
from recallgap.llm.arrays import RaggedArray
from recallgap.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from recallgap.llm.tokenization import (
    TOKEN_DTYPE,
    supports_wordwise_encoding,
    library_encoder,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    tokenizer,
    unpack_token_ids,
    add_conflicting_columns,
)
from tests.support import make_df, sample_data_dir

FRAGMENTS = [
    *" \n\t\r.,!'sltaeA1éİ\u0301\u00a0\u3000\u2028\x1c🙂",
    "  ",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=25)


def load_tokenizer_spec(name: str) -> dict:
    return json.loads(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


@cache
def backtracking_encoder() -> bpe.BacktrackingEncoder:
    return bpe.BacktrackingEncoder(load_tokenizer_spec(BYTE_TOKENIZER))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=400)
@example(texts=["\n\n", "."])
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_wordwise_encoding_matches_reference(name, texts):
    text_bytes = RaggedArray.from_binary(pa.array([text.encode() for text in texts]))
    ids = library_encoder(resolve_tokenizer_path(name))(text_bytes)
    assert [ids[row].tolist() for row in range(len(texts))] == [
        reference_token_ids(name, t) for t in texts
    ]


def test_only_known_tokenizers_support_wordwise_encoding():
    assert supports_wordwise_encoding(load_tokenizer_spec(WORD_TOKENIZER))
    spec = load_tokenizer_spec(BYTE_TOKENIZER)
    assert supports_wordwise_encoding(spec)
    assert not supports_wordwise_encoding(
        spec | {"pre_tokenizer": {"type": "Metaspace"}}
    )
    assert not supports_wordwise_encoding(spec | {"normalizer": {"type": "Strip"}})


@settings(max_examples=600)
@given(
    EDGE_CASE_TEXT_STRATEGY
    | st.text("ab=-. 0", max_size=90)
    | st.text("etaoinshr", max_size=60)
)
def test_backtracking_encoder_matches_reference_bpe(text):
    assert backtracking_encoder().encode(text) == reference_token_ids(
        BYTE_TOKENIZER, text
    )


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:5],
        "ab" * 100_000,
        "so on, " * 400_000,
        (None, "no id"),
    ]
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = add_conflicting_columns(documents(spark, texts)).withColumn(
        "ids", bpe.encode("text", path)
    )
    rows = encoded_df.select("text", "ids", bpe.decode("ids", path)).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert unpack_token_ids(ids) == reference_token_ids(
            BYTE_TOKENIZER, text
        ) and decoded == (text or "")
    assert (
        documents(spark, []).select(bpe.encode_and_decode("text", path)).collect() == []
    )


def test_decoding_invalid_sequences_matches_reference(spark):
    partial_emoji_ids = reference_token_ids(BYTE_TOKENIZER, "🙂")[:1]
    sequences = [
        [],
        partial_emoji_ids,
        [*partial_emoji_ids, 64, 50256],
        [64, 999_999, 65],
    ]
    ids_df = make_df(
        spark,
        "ids binary",
        [(None,), *((np.array(ids, TOKEN_DTYPE).tobytes(),) for ids in sequences)],
    )
    decoded = [
        text
        for text, in ids_df.select(
            bpe.decode("ids", resolve_tokenizer_path(BYTE_TOKENIZER))
        ).collect()
    ]
    assert decoded == [
        "",
        *tokenizer(BYTE_TOKENIZER).decode_batch(sequences, skip_special_tokens=False),
    ]


def test_encode_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode("text", resolve_tokenizer_path(WORD_TOKENIZER))


def test_round_trip_digests_match_reference_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.001")
    texts = dict(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    for doc_id, *actual in queries.bpe_round_trip(spark, data_dir).collect():
        ids = np.array(reference_token_ids(BYTE_TOKENIZER, texts[doc_id]), TOKEN_DTYPE)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids, texts.pop(doc_id).encode())
        )
        assert actual == [len(ids), *digests]
    assert not texts
