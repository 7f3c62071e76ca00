"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Tokens are word shingles. A *run* is a span of tokens as long as the minimum passage.

1. Reduce each text to its compact windows under several hash functions (`build_compact_windows`).
2. Pair each window with the first occurrence of its min-hash, so a passage in a million documents
   produces a million pairs rather than a quadratic number.
3. Use an interval join to find runs where enough hashes point to the same position in one source.
4. Verify those candidate spans against the source's tokens.
5. The first document with a min-hash may contain only part of the passage, so also match
   unresolved runs that collide under every hash by an exact fingerprint.
6. Compare runs that collide under enough hashes and are still unresolved with the other documents
   that share those hashes (see `holders`), until they are removed or no source remains.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.frames.joins import with_join_hint
from recallgap.frames.scratch import materialize
from recallgap.llm import holders
from recallgap.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    find_run_boundaries,
    index_within_run,
    run_start_mask,
)
from recallgap.llm.collisions import (
    find_colliding_records,
    make_record_dtype,
    join_first_occurrence,
)
from recallgap.llm.compact_windows import (
    build_compact_windows,
    find_similar_spans,
    find_overlap_intervals,
)
from recallgap.llm.tasks import (
    Columns,
    map_groups,
    map_slices,
    slice_by_bytes,
    to_utf8_bytes,
)
from recallgap.llm.words import shingles, split_words
from recallgap.llm.workspace import TempWorkspace

# A window covers the runs that start between `place - to_first` and `place - to_last`.
_WINDOW_DTYPE = make_record_dtype(to_first="<u2", to_last="<u2")
# `version` is a hash of the text that distinguishes rows with the same `doc_id`.
_RUN_DTYPE = make_record_dtype(version="<i4")
# Source texts are joined to their candidate duplicates in pages of this many tokens.
_PAGE_SIZE = 64


@dataclass(frozen=True)
class PassageRule:
    """Thresholds that define a repeated passage, and the number of `hashes` used to detect it.

    A run at exactly `similarity` matches on at least three of six hashes with 98% probability.
    Longer passages contain many runs, and exact repeats are always found.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    min_hashes: int = 3

    def __post_init__(self):
        if not (0 < self.run < 2**16 and 0 < self.min_hashes <= self.hashes):
            raise ValueError(f"{self} cannot be met")

    @property
    def run(self) -> int:
        return self.min_words - self.shingle_words + 1

    def tokens(self, texts: pa.Array) -> RaggedArray:
        return shingles(
            split_words(RaggedArray.from_binary(texts)).hashes, self.shingle_words
        )


def _build_window_records(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[np.ndarray]:
    for rows in slice_by_bytes(batch["text"]):
        windows = build_compact_windows(
            rule.tokens(batch["text"][rows]), rule.hashes, rule.run
        )
        records = np.zeros(len(windows.key), _WINDOW_DTYPE)
        records["key"], records["place"] = windows.key, windows.centre
        records["doc_id"] = batch["doc_id"][rows].to_numpy()[windows.owner]
        records["to_first"] = windows.centre - windows.first
        records["to_last"] = windows.centre - windows.last
        yield records.take(np.argsort(windows.owner, kind="stable"))


def _join_intervals(windows: pa.Table, rule: PassageRule) -> Iterator[Columns]:
    """Yield candidate spans from colliding windows, given all such windows of each document."""
    doc_ids, source_ids, pos, source_pos, to_first, to_last = (
        windows[name].to_numpy()
        for name in ("doc_id", "source", "place", "source_place", "to_first", "to_last")
    )
    window_start = pos - to_first
    window_end = pos - to_last + 1
    run_length = rule.run

    is_new_doc = run_start_mask(doc_ids)
    group, start, end = find_overlap_intervals(
        np.cumsum(is_new_doc) - 1, window_start, window_end, rule.hashes
    )
    null_source = dict.fromkeys(
        ("source", "source_start", "source_end"), pa.nulls(len(group))
    )
    yield {
        "doc_id": doc_ids[is_new_doc][group],
        "start": start,
        "end": end,
        **null_source,
    }

    shift = source_pos - pos
    matches = np.flatnonzero(source_ids < doc_ids)
    if not len(matches):
        return
    matches = matches[
        np.lexsort((shift[matches], source_ids[matches], doc_ids[matches]))
    ]
    doc_ids = doc_ids[matches]
    source_ids = source_ids[matches]
    shift = shift[matches]
    source_pos = source_pos[matches]
    # Tolerate small drifts in the offset to the source, caused by inserted and deleted words.
    is_new_alignment = run_start_mask(doc_ids, source_ids) | (
        np.diff(shift, prepend=0) > run_length // 4
    )
    group, start, end = find_overlap_intervals(
        np.cumsum(is_new_alignment) - 1,
        window_start[matches],
        window_end[matches],
        rule.min_hashes,
    )
    # A passage may extend beyond the runs whose hashes matched, so pad each side by one run.
    group, start, end = find_overlap_intervals(
        group, np.maximum(start - run_length, 0), end + 2 * run_length, 1
    )

    def reduce_by_alignment(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values, np.flatnonzero(is_new_alignment))[group]

    min_source_start = np.maximum(
        reduce_by_alignment(np.minimum, source_pos) - 2 * run_length, 0
    )
    max_source_end = reduce_by_alignment(np.maximum, source_pos) + 2 * run_length
    yield {
        "doc_id": doc_ids[is_new_alignment][group],
        "start": start,
        "end": end,
        "source": source_ids[is_new_alignment][group],
        "source_start": np.maximum(
            start + reduce_by_alignment(np.minimum, shift), min_source_start
        ),
        "source_end": np.minimum(
            end + reduce_by_alignment(np.maximum, shift), max_source_end
        ),
    }


def _find_candidates(collisions: DataFrame, rule: PassageRule) -> DataFrame:
    """Return token spans to compare with a `source` or, if it is null, run starts to fingerprint."""
    first_occurrences = collisions.where("is_first").withColumns(
        {"source": F.col("doc_id"), "source_place": F.col("place")}
    )
    return map_groups(
        first_occurrences.unionByName(join_first_occurrence(collisions)).drop(
            "key", "is_first"
        ),
        "doc_id",
        partial(_join_intervals, rule=rule),
        "doc_id long, start long, end long, source long, source_start long, source_end long",
    )


def _attach_source_pages(
    candidates: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Collect each document's candidates into `leads`, with one entry per source page.

    The size of `leads` scales with the document's own length rather than that of its sources.
    """

    def split_into_pages(batch: pa.RecordBatch) -> Columns:
        tokens = rule.tokens(batch["text"])
        doc_index = np.repeat(np.arange(len(tokens)), -(-tokens.lengths // _PAGE_SIZE))
        page_index = index_within_run(doc_index)
        bounds = np.append(
            tokens.bounds[doc_index] + page_index * _PAGE_SIZE, tokens.bounds[-1]
        )
        pages = RaggedArray(tokens.values, bounds).to_binary()
        return {
            "source": batch["doc_id"].take(doc_index),
            "page": page_index,
            "tokens": pages,
        }

    source_ids = with_join_hint(
        candidates.select(F.col("source").alias("doc_id")).dropna().distinct()
    )
    source_texts = texts.join(source_ids, "doc_id", "left_semi").withColumn(
        "text", to_utf8_bytes("text")
    )
    pages = map_slices(
        source_texts, split_into_pages, "source long, page long, tokens binary"
    )
    page_range = F.expr(
        f"sequence(source_start DIV {_PAGE_SIZE}, source_end DIV {_PAGE_SIZE})"
    )
    candidate_struct = F.struct(
        "start", "end", "source", "source_start", "page", "tokens"
    )
    return (
        candidates.withColumn("page", F.explode_outer(page_range))
        # Give candidates without a source non-matching join keys to avoid null-key skew.
        .withColumn("source", F.coalesce("source", "doc_id"))
        .fillna(-1, ["source_start", "page"])
        .join(pages.hint("merge"), ["source", "page"], "left")
        .groupBy("doc_id")
        .agg(F.collect_list(candidate_struct).alias("leads"))
    )


def _verify_document(
    tokens: np.ndarray, candidates: Iterable[tuple], rule: PassageRule
) -> tuple:
    """Return a mask of the words that repeat a source, and the starts of the unresolved runs."""
    is_repeated = np.zeros(len(tokens) + rule.shingle_words - 1, bool)
    needs_fingerprint = np.zeros(max(len(tokens) - rule.run + 1, 0), bool)
    excerpts = defaultdict(dict)
    for start, end, source, source_start, page, source_tokens in candidates:
        if page < 0:
            needs_fingerprint[start:end] = True
        elif source_tokens is not None:
            pages = excerpts[start, end, source, source_start]
            pages[page] = max(pages.get(page, b""), source_tokens)
    for (start, end, *_), pages in excerpts.items():
        if is_repeated[start : end + rule.shingle_words - 1].all():
            continue
        excerpt = np.frombuffer(
            b"".join(pages[page] for page in sorted(pages)), np.uint64
        )
        for span_start, span_end in find_similar_spans(
            tokens[start:end], excerpt, rule.run, rule.similarity
        ):
            is_repeated[
                start + span_start : start + span_end + rule.shingle_words - 1
            ] = True
    starts = np.flatnonzero(needs_fingerprint)
    cum_repeated = lengths_to_offsets(is_repeated)
    return (
        is_repeated,
        starts[
            cum_repeated[starts + rule.min_words] - cum_repeated[starts]
            < rule.min_words
        ],
    )


def _verify_batch(batch: pa.RecordBatch, rule: PassageRule) -> Columns:
    tokens = rule.tokens(batch["text"])
    starts = []
    ends = []
    unresolved_runs = []
    fields = batch["leads"].flatten().flatten()
    candidates = zip(
        *(field.to_numpy(zero_copy_only=False).tolist() for field in fields)
    )
    doc_ids = batch["doc_id"].to_numpy()
    versions = batch["version"].to_numpy()
    for row, n_candidates in enumerate(batch["leads"].value_lengths().to_pylist()):
        is_repeated, run_starts = _verify_document(
            tokens[row], islice(candidates, n_candidates), rule
        )
        boundaries = find_run_boundaries(is_repeated)
        starts.append(boundaries[::2])
        ends.append(boundaries[1::2])
        prefix_sums = np.append(np.uint64(0), np.cumsum(tokens[row]))
        runs = np.zeros(len(run_starts), _RUN_DTYPE)
        runs["key"], runs["place"] = (
            prefix_sums[run_starts + rule.run] - prefix_sums[run_starts],
            run_starts,
        )
        runs["doc_id"], runs["version"] = doc_ids[row], versions[row]
        unresolved_runs.append(runs.tobytes())
    key_columns = {name: batch[name] for name in ("doc_id", "version")}
    return {**key_columns, "start": starts, "end": ends, "runs": unresolved_runs}


def _find_exact_repeats(
    workspace: TempWorkspace, verified: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the word span of each unresolved run that also occurs in an earlier document."""

    def unpack_runs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for rows in slice_by_bytes(batch["runs"]):
            yield RaggedArray.from_binary(batch["runs"][rows], _RUN_DTYPE).values

    runs = verified.select("runs")
    n_runs = (runs.agg(F.sum(F.length("runs"))).first()[0] or 0) / _RUN_DTYPE.itemsize
    collisions = workspace.save(
        find_colliding_records(runs, unpack_runs, _RUN_DTYPE, n_runs)
    )
    repeats = (
        join_first_occurrence(collisions)
        .where("source < doc_id")
        .withColumnRenamed("place", "start")
    )
    return repeats.select(
        "doc_id", "version", "start", (F.col("start") + rule.min_words).alias("end")
    )


def _merge_spans(spans: pa.Table) -> Iterator[Columns]:
    spans = spans.sort_by([("doc_id", "ascending"), ("version", "ascending")])
    doc_ids, versions, start, end = (column.to_numpy() for column in spans.columns)
    is_new_text = run_start_mask(doc_ids, versions)
    text_index, start, end = find_overlap_intervals(
        np.cumsum(is_new_text) - 1, start, end, 1
    )
    passages = pa.StructArray.from_arrays([start, end], ["start", "end"])
    offsets = pa.array(
        lengths_to_offsets(np.bincount(text_index, minlength=is_new_text.sum())),
        pa.int32(),
    )
    yield {
        "doc_id": doc_ids[is_new_text],
        "version": versions[is_new_text],
        "passages": pa.ListArray.from_arrays(offsets, passages),
    }


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    candidate_texts = texts.join(
        with_join_hint(candidates.select("doc_id").distinct()), "doc_id", "semi"
    )
    candidate_texts = candidate_texts.withColumns(
        {"version": F.hash("text"), "text": to_utf8_bytes("text")}
    )
    return map_slices(
        candidate_texts.join(
            _attach_source_pages(candidates, texts, rule).hint("merge"), "doc_id"
        ),
        partial(_verify_batch, rule=rule),
        "doc_id long, version int, start array<long>, end array<long>, runs binary",
    )


def _extract_spans(verified: DataFrame) -> DataFrame:
    """Explode the verified spans into rows, emitting an empty span for a text that has none.

    Otherwise that text would be mistaken for one with the same `doc_id` that has spans removed.
    """
    return verified.select(
        "doc_id", "version", F.inline_outer(F.arrays_zip("start", "end"))
    )


def _merged(spans: DataFrame) -> DataFrame:
    schema = "doc_id long, version long, passages array<struct<start: long, end: long>>"
    return map_groups(spans.fillna(0), "doc_id", _merge_spans, schema)


def _collect_cuts(matches: DataFrame) -> DataFrame:
    return matches.groupBy("doc_id").agg(F.collect_list("passages").alias("cuts"))


def _add_secondary_source_matches(
    workspace: TempWorkspace,
    matches: DataFrame,
    collisions: DataFrame,
    texts: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Extend `matches` with passages whose source is not the first document with their min-hashes."""
    run_length, similarity = rule.run, rule.similarity
    regions = holders.find_unresolved_regions(
        collisions, _collect_cuts(matches), rule.min_words, rule.min_hashes
    )
    shared_spans = holders.find_shared_spans(
        texts, workspace.save(regions), rule.tokens, run_length, similarity
    )
    excerpts = workspace.save(
        holders.extract_excerpts(
            texts, workspace.save(shared_spans), rule.tokens, run_length, _PAGE_SIZE
        )
    )

    def get_unresolved(copies: DataFrame) -> DataFrame:
        return workspace.save(
            holders.with_uncut_mask(copies, matches, rule.shingle_words)
        )

    copies = get_unresolved(excerpts.where("is_copy"))
    sources = excerpts.where("NOT is_copy")
    if copies.isEmpty():
        return matches
    routes = workspace.save(
        holders.routes(workspace, copies, sources, run_length, similarity)
    )
    blocks = workspace.save(holders.assign_blocks(sources, routes))

    def search_blocks(copies: DataFrame, source_blocks: DataFrame) -> DataFrame:
        # A tile's runtime scales with its copies, so spread a common passage's over smaller blocks.
        copy_blocks = workspace.save(holders.assign_blocks(copies, routes, fill=1 / 4))
        spans = holders.find_additional_spans(
            copies, copy_blocks, sources, source_blocks, run_length, similarity
        )
        existing_spans = matches.select("doc_id", "version", F.inline_outer("passages"))
        return workspace.save(_merged(existing_spans.union(spans)))

    # Search one block of a common passage's sources first, so copies it resolves skip the rest.
    matches, remaining_blocks = search_blocks(
        copies, blocks.where("block = 0")
    ), blocks.where("block > 0")
    return (
        matches
        if remaining_blocks.isEmpty()
        else search_blocks(get_unresolved(copies), remaining_blocks)
    )


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return the documents that repeat text from a smaller `doc_id`, with the repeated `passages`.

    Passages are sorted, disjoint, half-open ranges of word indices. `version` is Spark's `hash`
    of the text they refer to.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Assume about six bytes per word and two windows per run length for each hash function.
    estimated_windows = text_bytes / 6 * 2 / rule.run * rule.hashes
    with TempWorkspace(docs.sparkSession, "passages") as workspace:
        build_records = partial(_build_window_records, rule=rule)
        encoded = texts.withColumn("text", to_utf8_bytes("text"))
        collisions = workspace.save(
            find_colliding_records(
                encoded, build_records, _WINDOW_DTYPE, estimated_windows
            )
        )
        verified = workspace.save(
            _verify_candidates(
                workspace.save(_find_candidates(collisions, rule)), texts, rule
            )
        )
        spans = _extract_spans(verified).union(
            _find_exact_repeats(workspace, verified, rule)
        )
        matches = _add_secondary_source_matches(
            workspace, workspace.save(_merged(spans)), collisions, texts, rule
        )
        return materialize(matches.where(F.size("passages") > 0))


def _strip_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove the given passages and their trailing whitespace from each text."""
    chunks = []
    for rows in slice_by_bytes(texts):
        text_bytes = RaggedArray.from_binary(texts[rows])
        words = split_words(text_bytes)
        word_starts = RaggedArray(words.starts, words.hashes.bounds)
        keep_mask = np.ones(len(text_bytes.values), bool)
        for row, spans in enumerate(passages[rows].to_pylist()):
            if spans:
                word_offsets = np.append(word_starts[row], text_bytes.bounds[row + 1])
                for span in spans:
                    keep_mask[
                        word_offsets[span["start"]] : word_offsets[span["end"]]
                    ] = False
        lengths = RaggedArray(keep_mask, text_bytes.bounds).sums()
        chunks.append(
            RaggedArray(
                text_bytes.values[keep_mask], lengths_to_offsets(lengths)
            ).to_binary()
        )
    return pa.chunked_array(chunks, pa.binary()).combine_chunks().cast(pa.string())


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule(), listed_as: str = "removed"
) -> DataFrame:
    """Remove repeated passages from each row's `text` and list them in the `listed_as` column.

    Passages come from `find_repeated_passages`. Exact copies of `min_words` consecutive words can
    remain only in the document with the smallest integer `doc_id`. Matching ignores ASCII case and
    the type of whitespace. Long texts are not truncated, and repeats within a document are kept.

    Null, empty and short texts and rows with a null `doc_id` are unchanged. Rows that share a
    `doc_id` do not count as repeats of each other. Other columns pass through, but an existing
    `listed_as` column is overwritten. Empty input returns an empty DataFrame.
    """
    matches, docs = with_join_hint(find_repeated_passages(docs, rule)), docs.drop(
        listed_as
    )
    row = F.col("row")
    has_passages = F.col("passages").isNotNull()
    join_condition = (row["doc_id"] == F.col("doc_id")) & (
        F.hash(row["text"]) == F.col("version")
    )
    strip_udf = F.arrow_udf(_strip_passages, "string").asNondeterministic()
    stripped_text = strip_udf(
        to_utf8_bytes(F.when(has_passages, row["text"])), "passages"
    )
    columns = {name: row[name] for name in docs.columns} | {
        "text": F.when(has_passages, stripped_text).otherwise(row["text"]),
        listed_as: F.coalesce("passages", F.array()),
    }
    joined = docs.select(F.struct("*").alias("row")).join(
        matches, join_condition, "left"
    )
    return joined.select(*(column.alias(name) for name, column in columns.items()))
