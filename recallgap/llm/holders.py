"""Fallback source search for runs that do not match the first documents containing their keys.

Pairing all documents that share a min-hash is quadratic in the frequency of every common line.
Instead, the tokens around the unresolved runs are matched first, leaving only spans that overlap
the corpus as a whole enough to be near duplicates. These are grouped with the sources containing
their tokens into tiles of bounded size, where an index selects the few candidates to verify.
Candidate pairs are never materialized as rows.

A token's *origin* is the first source document that contains it. Variants of a passage take most of
their tokens from one origin, so the origin is used as the sharding key.

`removed_spans` holds, per `doc_id`, a list of the passages removed so far from each of its texts.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.frames.joins import with_join_hint
from recallgap.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    find_run_boundaries,
    splitmix64,
    index_within_run,
    concat_ranges,
    run_start_mask,
)
from recallgap.llm.collisions import map_colliding_documents, make_record_dtype
from recallgap.llm.compact_windows import EPSILON, isin_sorted, find_overlap_intervals
from recallgap.llm.source_search import (
    CandidateCopy,
    SourceIndex,
    find_required_origins,
)
from recallgap.llm.tasks import (
    Columns,
    make_batch_builder,
    map_groups,
    map_slices,
    release_memory,
    slice_by_bytes,
    to_utf8_bytes,
)
from recallgap.llm.workspace import TempWorkspace

_TOKEN = make_record_dtype()
# Approximate maximum number of source tokens per tile. The same limit applies to copy tokens.
_BLOCK_TOKENS = 2**20
_SPANS = "doc_id long, version int, start long, end long"

Tokenize = Callable[[pa.Array], RaggedArray]


def _rows_to_columns(names: str, rows: list[tuple]) -> Columns:
    return {name: [row[i] for row in rows] for i, name in enumerate(names.split())}


def _join_texts(texts: DataFrame, per_document: DataFrame) -> DataFrame:
    matched = texts.join(
        with_join_hint(per_document.select("doc_id")), "doc_id", "semi"
    )
    matched = matched.withColumns(
        {"version": F.hash("text"), "text": to_utf8_bytes("text")}
    )
    return matched.join(per_document.hint("merge"), "doc_id")


def _find_overlapping_windows(windows: pa.Table, depth: int) -> Iterator[Columns]:
    """Yield the windows that share a run with `depth - 1` others, with the range of those runs."""
    doc, key, position, to_first, to_last = (
        column.to_numpy() for column in windows.columns
    )
    doc_idx = np.cumsum(run_start_mask(doc)) - 1
    first = position - to_first
    end = position - to_last + 1
    group, start, stop = find_overlap_intervals(doc_idx, first, end, depth)
    low = np.searchsorted((group << 32) + stop, (doc_idx << 32) + first, "right")
    high = np.searchsorted((group << 32) + start, (doc_idx << 32) + end)
    window = np.repeat(np.arange(len(doc)), high - low)
    overlap = concat_ranges(low, high - low)
    yield {
        "doc_id": doc[window],
        "key": key[window],
        "start": start[overlap],
        "end": stop[overlap],
    }


def find_unresolved_regions(
    collisions: DataFrame, removed_spans: DataFrame, min_words: int, min_hashes: int
) -> DataFrame:
    """Return per-document `regions` where unremoved colliding runs or their possible sources start."""

    def find_overlaps(windows: DataFrame) -> DataFrame:
        return map_groups(
            windows.select("doc_id", "key", "place", "to_first", "to_last"),
            "doc_id",
            partial(_find_overlapping_windows, depth=min_hashes),
            "doc_id long, key long, start long, end long",
        )

    is_removed = (
        f"cut.start <= place - to_first AND place - to_last + {min_words} <= cut.end"
    )
    unresolved = (
        collisions.where("NOT is_first")
        .join(removed_spans.hint("merge"), "doc_id", "left")
        .where(
            f"forall(cuts, passages -> exists(passages, cut -> {is_removed})) IS NOT TRUE"
        )
    )
    keys = (
        find_overlaps(unresolved)
        .select("key")
        .distinct()
        .hint("rebalance")
        .hint("merge")
    )
    regions = F.collect_set(F.struct("start", "end")).alias("regions")
    return (
        find_overlaps(collisions.join(keys, "key", "semi"))
        .groupBy("doc_id")
        .agg(regions)
    )


def _find_dense_spans(
    tokens: np.ndarray, length: int, run: int, similarity: float
) -> Columns:
    """Return merged spans of at least `length` where the sorted tokens reach density `similarity`."""
    doc = tokens["doc_id"]
    position = tokens["place"].astype(np.int64)
    new_chain = run_start_mask(doc) | (np.diff(position, prepend=0) > run)
    chain = np.cumsum(new_chain) - 1
    distinct = run_start_mask(doc, position)
    chains = chain[distinct]
    positions = position[distinct]
    surplus = index_within_run(chains) - similarity * positions
    # Complex numbers sort by real part first, so the cumulative maximum resets for each chain.
    suffix_max = np.maximum.accumulate((1j * surplus - chains)[::-1])
    threshold = 1j * (surplus - 1 + similarity - EPSILON) - chains
    ends = positions[::-1][np.searchsorted(suffix_max, threshold[::-1])][::-1] + 1
    is_long = ends - positions >= length
    group, start, end = find_overlap_intervals(
        chains[is_long], positions[is_long], ends[is_long], 1
    )
    low, high = np.searchsorted(
        (chain << 32) + position, (group << 32) + np.array([start, end])
    )
    token_idx = concat_ranges(low, high - low)
    hashes = splitmix64(
        tokens["key"][token_idx]
        + splitmix64(position[token_idx] - np.repeat(start, high - low))
    )
    content_hash = RaggedArray(
        hashes.view(np.int64), lengths_to_offsets(high - low)
    ).sums()
    return {
        "doc_id": doc[new_chain][group],
        "start": start,
        "end": end,
        "content": content_hash,
    }


def _find_candidate_spans(
    tokens: np.ndarray, is_first: np.ndarray, run: int, similarity: float
) -> Iterator[Columns]:
    """Yield candidate source and copy spans, given the colliding tokens of whole documents."""
    doc_token_key = splitmix64(tokens["doc_id"]) + tokens["key"]
    seen_earlier = ~is_first
    seen_earlier[~is_first] = ~isin_sorted(
        doc_token_key[~is_first], np.sort(doc_token_key[is_first])
    )
    order = np.lexsort((tokens["place"], tokens["doc_id"]))
    for is_copy, rows, length in (
        (False, order, floor(similarity * run)),
        (True, order[seen_earlier[order]], run),
    ):
        spans = _find_dense_spans(tokens.take(rows), length, run, similarity)
        yield {**spans, "is_copy": np.full(len(spans["start"]), is_copy)}


def find_shared_spans(
    texts: DataFrame,
    regions: DataFrame,
    tokenize: Tokenize,
    run: int,
    similarity: float,
) -> DataFrame:
    """Find spans of colliding tokens in the regions' runs, padded by one run on each side.

    `content` is a hash of those tokens and their offsets. `is_copy` is true if the earlier
    documents together contain enough of the span's tokens. The other spans are candidate sources.
    """

    def build_records(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for rows in slice_by_bytes(batch["text"]):
            tokens = tokenize(batch["text"][rows])
            mask = RaggedArray(np.zeros(len(tokens.values), bool), tokens.bounds)
            for row, spans in enumerate(batch["regions"][rows].to_pylist()):
                for span in spans:
                    mask[row][
                        max(span["start"] - run, 0) : span["end"] + 2 * run
                    ] = True
            selected = np.flatnonzero(mask.values)
            doc_idx = tokens.owners[selected]
            records = np.zeros(len(selected), _TOKEN)
            records["key"], records["place"] = (
                tokens.values[selected],
                selected - tokens.bounds[doc_idx],
            )
            records["doc_id"] = batch["doc_id"][rows].to_numpy()[doc_idx]
            yield records

    total_length = F.sum(F.col("end") - F.col("start") + 3 * run)
    estimated_count = (
        regions.select(F.inline("regions")).agg(total_length).first()[0] or 0
    )
    return map_colliding_documents(
        _join_texts(texts, regions),
        build_records,
        _TOKEN,
        estimated_count,
        partial(_find_candidate_spans, run=run, similarity=similarity),
        "doc_id long, start long, end long, content long, is_copy boolean",
    )


def extract_excerpts(
    texts: DataFrame, shared_spans: DataFrame, tokenize: Tokenize, run: int, page: int
) -> DataFrame:
    """Extract the `tokens` of each copy span and page-aligned source span, with a unique `id`.

    Sources that differ only in tokens found nowhere else are deduplicated, keeping the first.
    """

    def extract_tokens(batch: pa.RecordBatch) -> Columns:
        tokens, excerpts = tokenize(batch["text"]), []
        for row, doc in enumerate(batch.drop_columns("text").to_pylist()):
            for start, end, is_copy in map(dict.values, doc["spans"]):
                if len(excerpt := tokens[row][start:end]) >= run:
                    excerpts.append(
                        (
                            doc["doc_id"],
                            doc["version"],
                            start,
                            excerpt.tobytes(),
                            is_copy,
                        )
                    )
        return _rows_to_columns("doc_id version start tokens is_copy", excerpts)

    sources = (
        shared_spans.where("NOT is_copy")
        .groupBy("content", F.col("end") - F.col("start"))
        .agg(F.min(F.struct("doc_id", "start", "end")).alias("first"))
        .selectExpr(
            "first.doc_id",
            f"first.start DIV {page} * {page} AS start",
            f"(first.end DIV {page} + 1) * {page} AS end",
            "false AS is_copy",
        )
    )
    spans = (
        shared_spans.where("is_copy")
        .drop("content")
        .unionByName(sources)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end", "is_copy")).alias("spans"))
    )
    schema = "doc_id long, version int, start long, tokens binary, is_copy boolean"
    return map_slices(_join_texts(texts, spans), extract_tokens, schema).withColumns(
        {"id": F.monotonically_increasing_id(), "size": F.expr("length(tokens) DIV 8")}
    )


def with_uncut_mask(
    copies: DataFrame, removed_passages: DataFrame, shingle_words: int
) -> DataFrame:
    """Drop fully removed copies and add `uncut`, a byte mask of the words not yet removed."""
    names = ["doc_id", "version", "start", "tokens", "id", "size"]

    def build_masks(batch: pa.RecordBatch) -> Columns:
        masks = []
        for copy in batch.select(["start", "size", "passages"]).to_pylist():
            uncut = np.ones(copy["size"] + shingle_words - 1, bool)
            for passage in copy["passages"] or []:
                uncut[
                    max(passage["start"] - copy["start"], 0) : passage["end"]
                    - copy["start"]
                ] = False
            masks.append(uncut.tobytes())
        return {**{name: batch[name] for name in names}, "uncut": masks}

    end = f"start + size + {shingle_words - 1}"
    overlapping = F.expr(
        f"filter(passages, cut -> start < cut.end AND cut.start < {end})"
    )
    remaining_copies = (
        copies.join(removed_passages.hint("merge"), ["doc_id", "version"], "left")
        .where(
            f"exists(passages, cut -> cut.start <= start AND {end} <= cut.end) IS NOT TRUE"
        )
        .select(*names, overlapping.alias("passages"))
    )
    schema = "doc_id long, version int, start long, tokens binary, id long, size long, uncut binary"
    return map_slices(remaining_copies, build_masks, schema, sized_by="tokens")


def _keys(rows: DataFrame) -> DataFrame:
    """Explode each excerpt into one row per distinct token, in the `key` column."""

    def extract_keys(batch: pa.RecordBatch) -> Columns:
        keys = RaggedArray.from_binary(batch["tokens"], np.int64).distinct().to_list()
        return {"id": batch["id"], "doc_id": batch["doc_id"], "keys": keys}

    schema = "id long, doc_id long, keys array<long>"
    key_lists = map_slices(
        rows.select("id", "doc_id", "tokens"), extract_keys, schema, sized_by="tokens"
    )
    return key_lists.select("id", "doc_id", F.explode("keys").alias("key"))


def _find_key_origins(copies: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the `origin`, source count (`holders`) and `last` copy of each `key`.

    Only keys that appear in a copy later than their origin are included.
    """
    return (
        _keys(sources)
        .unionByName(
            _keys(copies).withColumnRenamed("doc_id", "copy"), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("origin"),
            F.count("doc_id").alias("holders"),
            F.max("copy").alias("last"),
        )
        .where("origin < last")
    )


def _compute_origin_requirements(
    copies: DataFrame, origins: DataFrame, run: int, similarity: float
) -> DataFrame:
    """Return one row per copy and required `origin`, as chosen by `find_required_origins`.

    `need` is the number of that origin's tokens a source needs in order to be a candidate.
    """

    def select_origins(batch: pa.RecordBatch) -> Columns:
        tokens = RaggedArray.from_binary(batch["tokens"], np.int64)
        requirements = []
        uncut = RaggedArray.from_binary(batch["uncut"], bool)
        offsets = lengths_to_offsets(batch["old"].value_lengths().to_numpy())
        fields = batch["old"].flatten().flatten()
        keys, origin, source_counts = (
            RaggedArray(field.to_numpy(), offsets) for field in fields
        )
        for row, ids in enumerate(batch.select(["id", "doc_id"]).to_pylist()):
            copy = CandidateCopy(tokens[row], uncut[row], run, similarity)
            idx = np.minimum(keys[row].searchsorted(copy.tokens), len(keys[row]) - 1)
            seen_earlier = keys[row][idx] == copy.tokens
            required, min_tokens = find_required_origins(
                copy, origin[row][idx], source_counts[row][idx] * seen_earlier
            )
            requirements += [
                (*ids.values(), origin_id, min_tokens)
                for origin_id in required.tolist()
            ]
        return _rows_to_columns("id doc_id origin need", requirements)

    earlier_keys = (
        _keys(copies)
        .join(origins, "key")
        .where("origin < doc_id")
        .repartition("id")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("key", "origin", "holders"))).alias(
                "old"
            )
        )
    )
    copies_with_keys = copies.select("id", "doc_id", "tokens", "uncut").join(
        earlier_keys.hint("merge"), "id"
    )
    schema = "id long, doc_id long, origin long, need long"
    return map_slices(copies_with_keys, select_origins, schema, sized_by="tokens")


def routes(
    work: TempWorkspace,
    copies: DataFrame,
    sources: DataFrame,
    run: int,
    similarity: float,
) -> DataFrame:
    """Assign each `id` to shards so that a copy is co-located with every source it could match.

    A copy is routed to the shards of its required origins, and a source is routed there if it has
    enough of their tokens. A common line, or an edit that two texts share by chance, therefore
    routes neither. `lower` lists the id's other shards with a smaller number, so that a pair is
    compared only in the first shard it shares.
    """
    num_partitions = int(copies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        num_partitions,
        ceil(4 * (sources.agg(F.sum("size")).first()[0] or 0) / _BLOCK_TOKENS),
    )
    origins = with_join_hint(work.save(_find_key_origins(copies, sources)))
    requirements = work.save(
        _compute_origin_requirements(copies, origins, run, similarity)
    )
    thresholds = requirements.groupBy("origin").agg(
        F.min("need").alias("need"), F.max("doc_id").alias("by")
    )
    eligible_sources = (
        _keys(sources)
        .join(origins, "key")
        .where("doc_id < last")
        .groupBy("id", "doc_id", "origin")
        .agg(F.count("*").alias("held"))
        .join(with_join_hint(thresholds), "origin")
        .where((F.col("held") >= F.col("need")) & (F.col("doc_id") < F.col("by")))
    )
    return (
        eligible_sources.select("id", "origin")
        .union(requirements.select("id", "origin"))
        .select(
            "id", F.pmod(F.xxhash64("origin"), num_shards).cast("int").alias("shard")
        )
        .distinct()
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
        .select("id", "shards", F.posexplode("shards").alias("pos", "shard"))
        .selectExpr("id", "shard", "slice(shards, 1, pos) AS lower")
    )


def assign_blocks(
    rows: DataFrame, shard_routes: DataFrame, fill: float = 1
) -> DataFrame:
    """Hash each `id` to a `block` in each of its shards, with `fill` as the target fill factor."""
    routed_rows = shard_routes.join(rows.select("id", "size").hint("merge"), "id")
    num_blocks = F.ceil(F.sum("size") / (fill * _BLOCK_TOKENS)).alias("blocks")
    block_counts = routed_rows.groupBy("shard").agg(num_blocks)
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    return routed_rows.join(F.broadcast(block_counts), "shard").select(
        "id", "shard", "lower", block
    )


def _search_tile(tile: pa.Table, run: int, similarity: float) -> Columns:
    sources = tile.filter(tile["uncut"].is_null()).sort_by("doc_id")
    spans = []
    copies = tile.filter(tile["uncut"].is_valid())
    if len(sources) and len(copies):
        index = SourceIndex(RaggedArray.from_binary(sources["tokens"], np.uint64))
        tokens = RaggedArray.from_binary(copies["tokens"], np.uint64)
        uncut = RaggedArray.from_binary(copies["uncut"], bool)
        doc, version, start = (
            copies[name].to_numpy() for name in ("doc_id", "version", "start")
        )
        source_doc = sources["doc_id"].to_numpy()
        source_lower_shards = sources["lower"].combine_chunks()
        shards = source_lower_shards.flatten().to_numpy()
        source_idx = np.repeat(
            np.arange(len(source_lower_shards)),
            source_lower_shards.value_lengths().to_numpy(),
        )
        for row, copy_lower_shards in enumerate(copies["lower"].to_pylist()):
            allowed = source_doc < doc[row]
            for shard in copy_lower_shards:
                allowed[source_idx[shards == shard]] = False
            copy = CandidateCopy(tokens[row], uncut[row].copy(), run, similarity)
            index.cut_from(copy, allowed)
            boundaries = find_run_boundaries(uncut[row] & ~copy.uncut)
            spans += [
                (doc[row], version[row], *span)
                for span in start[row] + boundaries.reshape(-1, 2)
            ]
    return _rows_to_columns("doc_id version start end", spans)


def find_additional_spans(
    copies: DataFrame,
    copy_blocks: DataFrame,
    sources: DataFrame,
    source_blocks: DataFrame,
    run: int,
    similarity: float,
) -> DataFrame:
    """Find spans of the copies' remaining words that duplicate an earlier source in the given blocks."""
    build_batch = make_batch_builder(_SPANS)
    tile_keys = ["shard", "copy_block", "source_block"]

    def search(rows: pa.Table) -> pa.Table:
        spans = build_batch(_search_tile(rows, run, similarity))
        release_memory()
        return pa.Table.from_batches([spans])

    def replicate_to_tiles(
        rows: DataFrame, own_blocks: DataFrame, other_blocks: DataFrame, uncut: Column
    ) -> DataFrame:
        return (
            rows.join(own_blocks.hint("merge"), "id")
            .join(F.broadcast(other_blocks.drop("id", "lower").distinct()), "shard")
            .select(
                *tile_keys,
                "doc_id",
                "version",
                "start",
                "tokens",
                "lower",
                uncut.alias("uncut"),
            )
        )

    copy_side = copy_blocks.withColumnRenamed("block", "copy_block")
    source_side = source_blocks.withColumnRenamed("block", "source_block")
    num_partitions = int(copies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        replicate_to_tiles(copies, copy_side, source_side, F.col("uncut"))
        .union(replicate_to_tiles(sources, source_side, copy_side, F.lit(None)))
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search, _SPANS)
    )
