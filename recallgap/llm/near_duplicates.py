"""Near-duplicate detection with HyperMinHash LSH banding, verified on the full shingle sets.

1. Sketch every text, and deduplicate documents with equal shingle sets to one representative.
2. Representatives that agree on a band of registers share an LSH *bucket* and become candidates.
3. Group each candidate by its *hub*, the smallest id in any of its buckets. Hash-partition each
   hub's documents into blocks of bounded size and link every block independently. A few documents
   are replicated to all blocks of a hub to connect them.
4. Where a bucket still has unconnected documents in two blocks, compare only those documents in a
   *tile* (a pair of blocks).

Every pair that shares a bucket is therefore either compared or known to be connected. No bucket is
collected or expanded into pairs, and a cluster of duplicates takes time linear in its size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.frames.dedup import last_per_key
from recallgap.frames.graph import connected_components
from recallgap.frames.joins import with_join_hint
from recallgap.frames.scratch import materialize
from recallgap.llm import hyperminhash
from recallgap.llm.arrays import RaggedArray, splitmix64, run_start_mask
from recallgap.llm.set_links import link_rows
from recallgap.llm.tasks import Columns, map_groups, map_slices, to_utf8_bytes
from recallgap.llm.words import shingles, split_words
from recallgap.llm.workspace import TempWorkspace

# The two halves of a shingle set's 128-bit fingerprint.
_FINGERPRINT_COLUMNS = ["high", "low"]
_SKETCH_SCHEMA = "doc_id long, n_shingles long, high long, low long, bands array<long>"
_SHINGLE_SET_SCHEMA = (
    "doc_id long, n_shingles long, bands array<long>, registers binary, shingles binary"
)
# Sets a minimum weight per document, which bounds the number of pairs in a block.
_DOCUMENTS_PER_BLOCK = 2048
_SAMPLED_REPLICAS = 2


def _compute_sketches(
    batch: pa.RecordBatch, shingle_words: int, band_width: int
) -> Columns:
    word_hashes = split_words(RaggedArray.from_binary(batch["text"])).hashes
    shingle_sets = shingles(word_hashes, shingle_words).distinct()
    registers = hyperminhash.sketch(shingle_sets)
    bands = hyperminhash.compute_band_keys(registers, band_width)
    row_bounds = np.arange(len(shingle_sets) + 1)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": shingle_sets.lengths,
        "high": shingle_sets.sums(np.uint64).view(np.int64),
        "low": RaggedArray(splitmix64(shingle_sets.values), shingle_sets.bounds)
        .sums(np.uint64)
        .view(np.int64),
        "bands": RaggedArray(bands.ravel(), row_bounds * bands.shape[1]).to_list(),
        "registers": RaggedArray(
            registers.ravel(), row_bounds * hyperminhash.BUCKETS
        ).to_binary(),
        "shingles": shingle_sets.to_binary(),
    }


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the longest text per `doc_id`, shuffling the texts only if duplicate ids exist."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts
    with_length = texts.withColumn("length", F.length("text"))
    return last_per_key(with_length, ["doc_id"], ["length", "text"]).drop("length")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to its `representative`, the smallest id with the same shingle set."""
    non_empty = sketches.where("n_shingles > 0")
    representatives = (
        non_empty.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.min("doc_id").alias("representative"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    # Rebalancing adds a separate shuffle, so Spark can split a skewed fingerprint in the join.
    duplicates = non_empty.join(representatives.hint("rebalance"), _FINGERPRINT_COLUMNS)
    return duplicates.where("doc_id > representative").select(
        "doc_id", "representative"
    )


def _get_bucket_members(workspace: TempWorkspace, sketches: DataFrame) -> DataFrame:
    """Return `doc_id`, `bucket` and its smallest id `hub` for buckets with multiple documents."""
    doc_buckets = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    shared_buckets = workspace.save(hubs.where("hub < last").drop("last"))
    return workspace.save(doc_buckets.join(with_join_hint(shared_buckets), "bucket"))


def _assign_candidate_blocks(
    members: DataFrame, shingle_sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each candidate a primary `block` (`at_home`) and any replica blocks (`guest`)."""
    weight = F.greatest("n_shingles", F.lit(block_shingles / _DOCUMENTS_PER_BLOCK))
    doc_hubs = members.groupBy("doc_id").agg(F.min("hub").alias("hub"))
    doc_hubs = doc_hubs.join(
        shingle_sets.select("doc_id", weight.alias("weight")), "doc_id"
    )
    # The hub may be an outlier, so also replicate hash-sampled members, which rarely all are.
    sampled_ids = [
        F.min_by("doc_id", F.xxhash64("doc_id", F.lit(seed)))
        for seed in range(_SAMPLED_REPLICAS)
    ]
    hubs = doc_hubs.groupBy("hub").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks"),
        F.array("hub", *sampled_ids).alias("guests"),
    )
    primaries = doc_hubs.join(hubs.hint("rebalance"), "hub").select(
        "doc_id",
        "hub",
        F.pmod(F.xxhash64("doc_id"), "blocks").alias("number"),
        F.lit(False),
    )
    replicas = hubs.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        F.explode("guests").alias("doc_id"), "hub", "number", F.lit(True).alias("guest")
    )
    return (
        replicas.union(primaries)
        .groupBy("doc_id", F.xxhash64("hub", "number").alias("block"))
        .agg(
            F.bool_or("guest").alias("guest"),
            F.bool_or(~F.col("guest")).alias("at_home"),
        )
    )


def _iter_groups(
    table: pa.Table, key: str, *sort_keys: tuple[str, str]
) -> Iterator[pa.Table]:
    table = table.sort_by([(key, "ascending"), *sort_keys, ("doc_id", "ascending")])
    starts = np.flatnonzero(run_start_mask(table[key].to_numpy()))
    return (table[start:end] for start, end in pairwise([*starts, len(table)]))


def _link_within_blocks(
    assignments: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    """Label each block assignment with a `root`: a connected document, preferably a replica."""

    def link_blocks(blocks: pa.Table) -> Iterator[Columns]:
        for block in _iter_groups(blocks, "block", ("guest", "descending")):
            columns = {
                name: block[name].to_numpy() for name in ("doc_id", "block", "at_home")
            }
            yield columns | {"root": columns["doc_id"][link_rows(block, similarity)]}

    assigned = shingle_sets.join(assignments, "doc_id").withColumn(
        "root", F.col("doc_id")
    )
    return map_groups(
        assigned,
        "block",
        link_blocks,
        "doc_id long, block long, at_home boolean, root long",
    )


def _find_cross_block_candidates(
    workspace: TempWorkspace, members: DataFrame, primaries: DataFrame
) -> DataFrame:
    """Pair each document with every `other` block that has an unconnected member of its buckets.

    In any unconnected pair, at least one document is outside the bucket's largest component.
    Starting from those documents keeps the work proportional to what is still unresolved.
    """
    member_blocks = members.join(primaries, "doc_id").select(
        "bucket", "doc_id", "block", "root"
    )
    component_sizes = member_blocks.groupBy("bucket", "root").count()
    largest_components = (
        component_sizes.groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.count("*").alias("groups"),
        )
        .where("groups > 1")
    )
    unresolved = workspace.save(
        member_blocks.join(largest_components.hint("rebalance"), "bucket")
    )
    outliers = unresolved.where("root != largest")

    def pair_with_blocks(docs: DataFrame, neighbors: DataFrame) -> DataFrame:
        blocks = neighbors.select("bucket", F.col("block").alias("other")).distinct()
        pairs = docs.join(blocks, "bucket").where("block != other")
        return pairs.select("doc_id", "root", "block", "other")

    return workspace.save(
        pair_with_blocks(outliers, unresolved)
        .union(pair_with_blocks(unresolved, outliers))
        .distinct()
    )


def _link_across_blocks(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    """Compare candidates across blocks and return edges (`a`, `b`) between the linked roots."""

    def link_tiles(tiles: pa.Table) -> Iterator[Columns]:
        for tile in _iter_groups(tiles, "tile", ("is_second", "ascending")):
            roots = tile["root"].to_numpy()
            split_index = np.count_nonzero(~tile["is_second"].to_numpy())
            new_roots = roots[link_rows(tile, similarity, split_index)]
            yield {"a": roots[roots != new_roots], "b": new_roots[roots != new_roots]}

    tile_key = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    tiled = shingle_sets.join(candidates, "doc_id").withColumns(
        {"tile": tile_key, "is_second": F.col("block") > F.col("other")}
    )
    return map_groups(tiled, "tile", link_tiles, "a long, b long")


def _label_components(primaries: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each candidate as `representative`, with the smallest id in its component."""
    merged = primaries.join(
        connected_components(edges).toDF("root", "merged"), "root", "left"
    )
    labeled = merged.select("doc_id", F.coalesce("merged", "root").alias("name"))
    component_ids = labeled.groupBy("name").agg(F.min("doc_id").alias("component_id"))
    return labeled.join(component_ids.hint("rebalance"), "name").select(
        F.col("doc_id").alias("representative"), "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    max_miss_rate: float = 1e-5,
    block_shingles: int = 2**21,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and a `kept` flag for each integer `doc_id`.

    Documents are linked if the Jaccard similarity of their sets of word shingles, hashed to 64
    bits, is at least `similarity`. Each connected component is identified by its smallest id,
    which is the document kept. Banding misses a pair at exactly the threshold with a probability
    of at most about `max_miss_rate`. `block_shingles` bounds memory per task and does not affect
    the result.

    A text with fewer words than a shingle counts as one shingle. Null texts and texts without
    words are never linked. Long texts are not truncated. Rows that share a `doc_id` are treated as
    one document, using the longest text. Rows with a null `doc_id` and all other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    band_width = hyperminhash.choose_band_width(similarity, max_miss_rate)
    sketch_batch = partial(
        _compute_sketches, shingle_words=shingle_words, band_width=band_width
    )
    texts = _deduplicate_by_id(docs)

    def sketch_texts(df: DataFrame, schema: str) -> DataFrame:
        return map_slices(
            df.withColumn("text", to_utf8_bytes("text")), sketch_batch, schema
        )

    with TempWorkspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.save(sketch_texts(texts, _SKETCH_SCHEMA))
        exact_duplicates = with_join_hint(
            workspace.save(_find_exact_duplicates(sketches))
        )
        representatives = sketches.where("n_shingles > 0").join(
            exact_duplicates, "doc_id", "anti"
        )
        members = _get_bucket_members(workspace, representatives)

        candidates = with_join_hint(members.select("doc_id").distinct())
        shingle_sets = workspace.save(
            sketch_texts(texts.join(candidates, "doc_id", "semi"), _SHINGLE_SET_SCHEMA)
        )
        assignments = with_join_hint(
            workspace.save(
                _assign_candidate_blocks(members, shingle_sets, block_shingles)
            )
        )
        linked = workspace.save(
            _link_within_blocks(assignments, shingle_sets, similarity)
        )
        primaries = linked.where("at_home")

        roots = linked.select(F.col("root").alias("doc_id")).distinct()
        replica_edges = (
            linked.join(roots, "doc_id").select("doc_id", "root").toDF("a", "b")
        )
        cross_block_candidates = with_join_hint(
            _find_cross_block_candidates(workspace, members, primaries)
        )
        edges = replica_edges.union(
            _link_across_blocks(cross_block_candidates, shingle_sets, similarity)
        )

        groups = (
            sketches.join(exact_duplicates, "doc_id", "left")
            .withColumn("representative", F.coalesce("representative", "doc_id"))
            .join(_label_components(primaries, edges), "representative", "left")
            .withColumn("component_id", F.coalesce("component_id", "representative"))
            .select("doc_id", "n_shingles", "component_id")
        )
        return materialize(
            groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_near_duplicate_groups` does not keep, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, **options)
        .where(~F.col("kept"))
        .select("doc_id")
    )
    return docs.join(with_join_hint(duplicate_ids), "doc_id", "left_anti")
