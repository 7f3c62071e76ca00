"""Tests for compact windows and passage-level deduplication."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recallgap.llm import holders, queries, source_search
from recallgap.llm.arrays import RaggedArray, lengths_to_offsets, splitmix64
from recallgap.llm.compact_windows import (
    build_compact_windows,
    find_similar_spans,
    find_overlap_intervals,
)
from recallgap.llm.passages import remove_repeated_passages
from recallgap.llm.source_search import CandidateCopy, SourceIndex, select_probe_tokens
from recallgap.llm.workspace import TempWorkspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    add_conflicting_columns,
)
from tests.support import count_rows, sorted_rows, sample_data_dir

PASSAGE = prose(0, 200)


def get_removed_spans(docs_df) -> list[list[tuple]]:
    rows = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    return [list(map(tuple, row["removed"])) for row in rows]


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), max_size=5), st.integers(1, 8)
)
def test_each_span_belongs_to_one_window_with_matching_min_hash(texts, span_length):
    values = np.array([token for text in texts for token in text], np.uint64)
    tokens = RaggedArray(values, lengths_to_offsets([len(text) for text in texts]))
    actual = [
        (doc_idx, start, key)
        for doc_idx, first, last, _, key in zip(
            *build_compact_windows(tokens, 2, span_length)
        )
        for start in range(first, last + 1)
    ]
    assert sorted(actual) == sorted(
        (
            doc_idx,
            start,
            splitmix64(tokens[doc_idx][start : start + span_length], seed).min(),
        )
        for doc_idx, text in enumerate(texts)
        for start in range(len(text) - span_length + 1)
        for seed in range(2)
    )


@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 9), st.integers(1, 5))),
    st.integers(1, 3),
)
def test_overlap_intervals_match_brute_force_counts(intervals, min_depth):
    group, start, length = np.array(intervals, np.int64).reshape(-1, 3).T
    covered = [(g, point) for g, s, n in intervals for point in range(s, s + n)]
    overlaps = zip(*find_overlap_intervals(group, start, start + length, min_depth))
    assert [(g, point) for g, s, e in overlaps for point in range(s, e)] == sorted(
        {pos for pos in covered if covered.count(pos) >= min_depth}
    )


def test_removes_exact_and_near_duplicates_but_keeps_short_or_dissimilar_passages(
    spark,
):
    variants = [
        PASSAGE,
        [word.upper().replace("É", "é") for word in PASSAGE],
        PASSAGE[100:150],
        PASSAGE[100:149],
        replace_words(PASSAGE, 60, 130),
        [*PASSAGE[:70], "inserted", *PASSAGE[70:140], *PASSAGE[141:]],
        replace_words(PASSAGE, *range(0, 200, 12)),
    ]
    texts = [
        [*prose(n + 1, 10), *words, *prose(n + 50, 30)]
        for n, words in enumerate(variants)
    ]
    full_span = [(10, 210)]
    assert get_removed_spans(documents(spark, texts)) == [
        [],
        full_span,
        [(10, 60)],
        [],
        full_span,
        full_span,
        [],
    ]


def test_detects_duplicates_with_multi_word_edits(spark):
    doc1, doc2, doc3, doc4, doc5, doc6 = map(
        prose, range(1, 7), (90, 136, 91, 90, 50, 1200)
    )
    copies = [
        replace_words(doc1, 44, 45),
        replace_words(doc2, 44, 45, 90, 91),
        replace_words(doc3, 44, 45, 46),
        [*doc4[:45], *prose(7, 3), *doc4[45:]],
        replace_words(doc5, 24, 25),
        [*doc6[:600], *prose(8, 50), *doc6[600:]],
    ]
    removed = get_removed_spans(
        documents(spark, [doc1, doc2, doc3, doc4, doc5, doc6, *copies])
    )[6:]
    assert removed == [
        [(0, 90)],
        [(0, 136)],
        [(0, 91)],
        [(0, 93)],
        [],
        [(0, 600), (650, 1250)],
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 59), st.integers(0, 3), st.integers(0, 3)), max_size=5
    )
)
def test_similar_spans_match_brute_force(edits):
    tokens, min_length = list(range(60)), 16
    for n, (pos, num_deleted, num_inserted) in enumerate(edits):
        tokens[pos : pos + num_deleted] = range(100 + 3 * n, 100 + 3 * n + num_inserted)
    expected = set()
    for start in range(len(tokens)):
        for end in range(start + min_length, len(tokens) + 1):
            copy_set = set(tokens[start:end])
            source_set = set(range(tokens[start], tokens[end - 1] + 1))
            if (
                tokens[end - 1] < 60
                and len(copy_set & source_set) / len(copy_set | source_set) >= 0.8
            ):
                expected.update(range(start, end))
    spans = find_similar_spans(
        np.array(tokens, np.uint64), np.arange(60, dtype=np.uint64), min_length, 0.8
    )
    assert {pos for start, end in spans for pos in range(start, end)} == expected


def test_detects_duplicate_when_fragments_appear_earlier(spark):
    passage = PASSAGE[:55]
    fragments = [passage[n : n + 12] * 9 for n in range(0, 48, 4)]
    copies = [[*prose(n, 20), *passage] for n in (1, 2, 3)]
    assert get_removed_spans(documents(spark, fragments + copies))[-3:] == [
        [],
        [(20, 75)],
        [(20, 75)],
    ]


def test_detects_near_duplicate_when_fragments_appear_earlier(spark):
    passages = [PASSAGE[:90], prose(7, 130)]
    fragments = [
        words[n : n + 12] * 9 for words in passages for n in range(0, len(words) - 8, 4)
    ]
    copies = [
        [*prose(1, 20), *replace_words(words, len(words) // 2)] for words in passages
    ]
    removed = get_removed_spans(documents(spark, fragments + passages + copies))
    assert removed[-4:] == [[], [], [(20, 110)], [(20, 150)]]


def test_detects_near_duplicate_after_many_less_similar_variants(spark):
    passage = PASSAGE[:90]
    # Include each variant twice so that all of them qualify as candidate sources.
    variants = [
        replace_words(passage, *range(n % 12, 90, 12), mark=n) for n in range(48)
    ] * 2
    removed = get_removed_spans(
        documents(spark, [*variants, passage, replace_words(passage, 45)])
    )
    assert removed == [[]] * 48 + [[(0, 90)]] * 48 + [[], [(0, 90)]]


@given(
    st.lists(st.tuples(st.booleans(), st.integers(0, 5000)), min_size=10, max_size=30),
    st.sets(st.integers(0, 29), max_size=6),
)
def test_source_matching_uncut_tokens_contains_enough_probe_tokens(tokens, missing):
    uncut, doc_freqs = map(np.array, zip(*tokens, (True, 900)))
    offsets = np.arange(len(uncut))
    is_probe, min_matches = select_probe_tokens(offsets, uncut, doc_freqs, 10, 0.8)
    for start in offsets:
        for end in range(start + 10, len(offsets) + 1):
            matched = [pos for pos in range(start, end) if pos not in missing]
            if len(matched) / (end - start) >= 0.8 and uncut[matched].any():
                assert is_probe[matched].sum() >= min_matches


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2**32), st.sampled_from([3, 12, 1000]), st.integers(1, 9))
def test_index_search_matches_brute_force(seed, vocab_size, max_repeats):
    rng = np.random.default_rng(seed)
    base = np.repeat(
        rng.integers(vocab_size, size=60), rng.integers(max_repeats, size=60) + 1
    )

    def make_variant() -> np.ndarray:
        tokens = list(base[rng.integers(20) : 60])
        for pos in rng.integers(len(tokens), size=rng.integers(4, 14)):
            inserted = rng.integers(2 * vocab_size, size=rng.integers(4))
            tokens[pos : pos + rng.integers(3)] = inserted
        return splitmix64(np.array(tokens))

    copy_tokens, *sources = (make_variant() for _ in range(41))
    uncut = rng.random(len(copy_tokens) + 2) < rng.random()
    num_earlier = rng.integers(41)
    actual, expected = (
        CandidateCopy(copy_tokens, uncut.copy(), 16, 0.8) for _ in range(2)
    )
    index = SourceIndex(
        RaggedArray(
            np.concatenate(sources), lengths_to_offsets(list(map(len, sources)))
        )
    )
    index.cut_from(actual, np.arange(40) < num_earlier)
    for source in sources[:num_earlier]:
        expected.cut(source)
    assert actual.uncut.tolist() == expected.uncut.tolist()


def generate_token_variants(
    rng: np.random.Generator, vocab_size: int, count: int
) -> list[np.ndarray]:
    """Generate variants of a text by substituting, deleting and inserting tokens, rotating some."""
    base = rng.integers(vocab_size, size=70)
    variants = []
    for _ in range(count):
        tokens = list(base[rng.integers(20) :])
        for pos in rng.integers(len(tokens), size=rng.integers(4, 14)):
            inserted = rng.integers(2 * vocab_size, size=rng.integers(4))
            tokens[pos : pos + rng.integers(3)] = inserted
        variants.append(splitmix64(np.roll(tokens, rng.choice([0, 0, 25]))))
    return variants


def build_source_index(sources: list[np.ndarray]) -> SourceIndex:
    return SourceIndex(
        RaggedArray(
            np.concatenate(sources), lengths_to_offsets(list(map(len, sources)))
        )
    )


@given(st.integers(0, 2**32), st.sampled_from([5, 40, 200, 10**6]))
def test_piecewise_search_matches_brute_force(seed, vocab_size):
    rng = np.random.default_rng(seed)
    copy_tokens, *sources = generate_token_variants(rng, vocab_size, 31)
    uncut = rng.random(len(copy_tokens) + 2) < rng.random()
    allowed = rng.random(30) < rng.random()
    actual, expected = (
        CandidateCopy(copy_tokens, uncut.copy(), 16, 0.8) for _ in range(2)
    )
    with pytest.MonkeyPatch.context() as patch:
        for name, value in (("_FIRST_HOLDERS", 1), ("_CROWD", 0), ("_PIECE_COST", 1)):
            patch.setattr(source_search, name, value)
        build_source_index(sources).cut_from(actual, allowed)
    for source_idx in np.flatnonzero(allowed):
        expected.cut(sources[source_idx])
    assert actual.uncut.tolist() == expected.uncut.tolist()


@given(st.integers(0, 2**32), st.sampled_from([5, 40, 200, 10**6]), st.integers(1, 9))
def test_matching_source_shares_enough_tokens_from_a_required_origin(
    seed, vocab_size, num_origins
):
    rng = np.random.default_rng(seed)
    copy_tokens, *sources = generate_token_variants(rng, vocab_size, 21)
    uncut = rng.random(len(copy_tokens) + 2) < rng.random()
    origins = copy_tokens % num_origins
    match_masks = [np.isin(copy_tokens, source) for source in sources]
    required_origins, min_matches = source_search.find_required_origins(
        CandidateCopy(copy_tokens, uncut, 16, 0.8), origins, sum(match_masks)
    )
    for source, mask in zip(sources, match_masks):
        if CandidateCopy(copy_tokens, uncut.copy(), 16, 0.8).cut(source):
            assert any(
                len(set(copy_tokens[mask & (origins == origin)])) >= min_matches
                for origin in required_origins
            )


def test_prunes_near_miss_sources_before_verification(monkeypatch):
    original_try, tried_sources = SourceIndex._try, []

    def spy_try(index, copy, sources, *args):
        tried_sources.extend(sources)
        original_try(index, copy, sources, *args)

    def make_variant(variant_id: int, *edit_positions: int) -> np.ndarray:
        tokens = np.arange(300)
        for pos in edit_positions:
            tokens[pos : pos + 5] += 1000 * variant_id
        return splitmix64(tokens)

    monkeypatch.setattr(SourceIndex, "_try", spy_try)
    # The near misses collectively contain over 80% of the copy's tokens but differ in the rest.
    copy_tokens = make_variant(1, *range(20, 300, 25))
    near_misses = [make_variant(n + 2, n % 295) for n in range(1000)]
    copy = CandidateCopy(copy_tokens, np.ones(304, bool), 46, 0.8)
    build_source_index([*near_misses, copy_tokens[100:200]]).cut_from(
        copy, np.ones(1001, bool)
    )
    assert np.flatnonzero(~copy.uncut).tolist() == list(range(100, 204))
    assert len(tried_sources) < 50


def test_routing_fan_out_stays_low_when_variants_share_edits_by_chance(
    spark, monkeypatch
):
    original_routes, route_counts = holders.routes, []

    def spy_routes(*args):
        routes_df = original_routes(*args)
        route_counts.extend(
            row["count"] for row in routes_df.groupBy("id").count().collect()
        )
        return routes_df

    monkeypatch.setattr(holders, "routes", spy_routes)
    rng, variants = np.random.default_rng(0), []
    for _ in range(150):
        edits = np.cumsum(rng.integers(15, 35, size=14))
        variants.append(
            replace_words(
                PASSAGE, *edits[edits < 200].tolist(), mark=int(rng.integers(8))
            )
        )
    removed = get_removed_spans(documents(spark, [PASSAGE, *variants, variants[-1]]))
    assert removed[0] == [] and removed[-1] == [(0, 200)]
    assert len(route_counts) > 150 and np.mean(route_counts) < 1.2


def test_gap_between_common_passages_does_not_cause_candidate_pair_explosion(
    spark, monkeypatch
):
    original_save, row_counts = TempWorkspace.save, []

    def spy_save(workspace, df):
        saved_df = original_save(workspace, df)
        if "source" in saved_df.columns:
            row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(TempWorkspace, "save", spy_save)
    header, footer = PASSAGE[:60], PASSAGE[100:160]
    pages = [[*prose(n + 1, 20), *(header, footer)[n % 2]] for n in range(120)] * 2
    pages_with_both = [
        [*header, *prose(n + 500, 3 if n < 120 else 20), *footer] for n in range(240)
    ]
    # A 3-word gap counts as an edit (similarity 112/126); a 20-word gap does not (at most 112/143).
    expected = (
        [[(0, 60), (63, 123)]] + [[(0, 123)]] * 119 + [[(0, 60), (80, 140)]] * 120
    )
    assert (
        get_removed_spans(documents(spark, pages + pages_with_both))[240:] == expected
    )
    assert sum(row_counts) < 3600


def test_finds_source_in_any_block_of_a_high_frequency_passage(spark, monkeypatch):
    monkeypatch.setattr(holders, "_BLOCK_TOKENS", 500)
    passages = [prose(seed, 90) for seed in range(4)]
    variants = [
        replace_words(words, *range(n % 12, 90, 12), mark=n)
        for words in passages
        for n in range(48)
    ]
    texts = [
        *variants,
        *variants,
        *passages,
        *(replace_words(words, 45) for words in passages),
    ]
    unchanged, removed = [[]], [[(0, 90)]]
    assert (
        get_removed_spans(documents(spark, texts))
        == unchanged * 192 + removed * 192 + unchanged * 4 + removed * 4
    )


def test_keeps_only_first_occurrence_of_a_high_frequency_passage(spark):
    texts = [
        prose(n + 1, 30) + (PASSAGE[:60] if n % 3 == 1 else []) for n in range(900)
    ]
    expected = [[(30, 90)] if n % 3 == 1 and n > 1 else [] for n in range(900)]
    assert get_removed_spans(documents(spark, texts)) == expected


def test_handles_edge_case_documents(spark):
    passage, long_text, doubled_text = map(
        " ".join, (PASSAGE, prose(1, 250_000), prose(2, 60) * 2)
    )
    cases = [
        *((n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)),
        (100, passage, passage),
        (100, passage, passage),
        (101, f"Größe:\n{passage}\n\nend ", "Größe:\nend "),
        (101, passage, ""),
        (101, "the same id", "the same id"),
        (102, f"{long_text} {passage}", f"{long_text} "),
        (103, doubled_text, doubled_text),
        (104, "la " * 50_000, "la " * 50_000),
        (105, "la " * 5_000, ""),
        (None, passage, passage),
    ]
    docs_df = add_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    cleaned_df = remove_repeated_passages(docs_df)
    expected_df = add_conflicting_columns(
        documents(spark, [(n, text) for n, _, text in cases])
    )
    assert cleaned_df.columns == [*docs_df.columns, "removed"]
    assert count_rows(cleaned_df.drop("removed")) == count_rows(expected_df)


def test_handles_empty_input(spark):
    assert get_removed_spans(documents(spark, [])) == []


def test_removes_all_duplicate_spans_and_only_previously_seen_text_from_sample(spark):
    data_dir = sample_data_dir("sf0.01")
    first_doc_by_hash = {}
    removed_by_doc = dict(
        queries.deduplicated_passages(spark, data_dir)
        .select("doc_id", "removed")
        .collect()
    )
    for doc_id, text in sorted_rows(
        queries.read_documents(spark, data_dir), "doc_id", "text"
    ):
        words = tuple(text.encode().lower().split())
        is_seen_span, is_seen_shingle = (
            [
                first_doc_by_hash.setdefault(hash(words[start : start + size]), doc_id)
                < doc_id
                for start in range(len(words) - size + 1)
            ]
            for size in (50, 5)
        )
        for span_start in np.flatnonzero(is_seen_span):
            assert any(
                start <= span_start and span_start + 50 <= end
                for start, end in removed_by_doc[doc_id]
            )
        assert all(
            np.mean(is_seen_shingle[start : end - 4]) >= 0.8
            for start, end in removed_by_doc[doc_id]
        )
    assert any(removed_by_doc.values())
