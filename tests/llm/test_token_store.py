"""Tests for writing token shards and looking up documents through the perfect hash index."""

import io
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from recallgap.llm import queries
from recallgap.llm.perfect_hash import PerfectHash
from recallgap.llm.queries import WORD_TOKENIZER
from recallgap.llm.token_store import TokenStore, write_token_store
from recallgap.llm.tokenization import TOKEN_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    unpack_token_ids,
    add_conflicting_columns,
)
from tests.support import sorted_rows, sample_data_dir


@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=300))
def test_perfect_hash_maps_keys_to_contiguous_slots(keys):
    keys = np.array(list(keys), np.int64)
    perfect_hash = PerfectHash.read(io.BytesIO(PerfectHash.build(keys).to_bytes()))
    assert sorted(perfect_hash.slots(keys)) == list(range(len(keys)))


def test_perfect_hash_is_compact_and_rejects_duplicate_keys():
    assert 8 * len(PerfectHash.build(np.arange(100_000)).to_bytes()) < 4 * 100_000
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([1, 1]))


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_documents_are_stored_in_order_and_retrieved_by_key(
    spark, tmp_path, end_id, id_type
):
    texts = {
        7 * n - 20: text
        for n, text in enumerate([*EDGE_CASE_TEXTS, "on and " * 400_000] * 2)
    }
    texts |= {2**63 - 1: "first", -(2**63): "same"}
    rows = [*texts.items(), (2**63 - 1, "second"), (-(2**63), "same"), (None, "lost")]
    store_dir = tmp_path / "a store"
    docs = add_conflicting_columns(documents(spark, rows))
    write_token_store(
        docs, str(store_dir), resolve_tokenizer_path(WORD_TOKENIZER), end_id, 40, 2
    )

    store = TokenStore.open(str(store_dir))
    expected = {
        key: [*reference_token_ids(WORD_TOKENIZER, texts[key]), end_id]
        for key in sorted(texts)
    }
    shards = [np.fromfile(path, id_type) for path in sorted(store_dir.glob("shards/*"))]
    all_token_ids = np.concatenate(shards).tolist()
    assert len(shards) > 4 and all_token_ids == [
        id_ for ids in expected.values() for id_ in ids
    ]
    assert {key: store.get(key).tolist() for key in texts} == expected
    assert all(store.get(key) is None for key in range(1000, 1200))

    unknown_ids_df = spark.range(1000, 1200).toDF("doc_id")
    actual = sorted_rows(
        store.read(docs.unionByName(unknown_ids_df, allowMissingColumns=True))
    )
    assert [(key, unpack_token_ids(ids)) for key, _, _, ids in actual] == list(
        expected.items()
    )
    assert all(
        all_token_ids[start : start + n] == expected[key] for key, start, n, _ in actual
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    store = write_token_store(*args)
    assert store.get(0) is None and store.read(documents(spark, ["a"])).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_stored_token_checksums_match_reference_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.001")
    expected = []
    start = 0
    for doc_id, text in sorted_rows(
        queries.read_documents(spark, data_dir), "doc_id", "text"
    ):
        ids = np.array([*reference_token_ids(WORD_TOKENIZER, text), 2], TOKEN_DTYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_rows(queries.stored_tokens(spark, data_dir)) == expected
