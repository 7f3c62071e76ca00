"""Pack tokenized documents into as few fixed-length training sequences as possible.

Spark computes a histogram of piece lengths, `packing_plan` turns it into a plan, and each piece is
assigned to a sequence by its rank among pieces of the same length.
"""

from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallgap.frames.joins import with_join_hint
from recallgap.frames.scratch import materialize
from recallgap.llm.arrays import RaggedArray, index_within_run
from recallgap.llm.packing_plan import Placement, plan_sequences
from recallgap.llm.tasks import Columns, map_slices, to_utf8_bytes
from recallgap.llm.tokenization import ENCODING_SLICE_BYTES, encode_documents

# Maximum number of distinct sizes in a plan. For longer sequences, lengths are rounded up into bins.
MAX_SIZES = 1024


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the token ids into pieces.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`. Only documents with more than `capacity`
    ids are split, and every piece except the first is full. A null or empty text yields only
    `end_id`. Each row is treated as a document, even if its `doc_id` is null or duplicated. Columns
    other than `doc_id` and `text` are ignored.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = encode_documents(batch["text"], tokenizer_path, end_id)
        doc_index = np.repeat(
            np.arange(len(token_ids)), -(-token_ids.lengths // capacity)
        )
        piece_index = index_within_run(doc_index)
        start = np.maximum(
            piece_index * capacity - (-token_ids.lengths % capacity)[doc_index], 0
        )
        pieces = RaggedArray(
            token_ids.values,
            np.append(token_ids.bounds[doc_index] + start, token_ids.bounds[-1]),
        )
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": start,
            "length": pieces.lengths,
            "ids": pieces.to_binary(),
        }

    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    piece_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([texts.schema["doc_id"], *piece_fields])
    return map_slices(texts, tokenize_batch, schema, size=ENCODING_SLICE_BYTES)


def _build_plan_df(spark: SparkSession, plan: list[Placement]) -> DataFrame:
    """Return one row per placement, with the rank range it covers among pieces of its size."""
    columns = ["size", "first_rank", "end_rank", "first_sequence", "each"]
    rows = np.zeros((len(plan), len(columns)), np.int64)
    next_rank = Counter()
    for row, (size, first_sequence, n_sequences, per_sequence) in zip(rows, plan):
        row[:] = (
            size,
            next_rank[size],
            next_rank[size] + n_sequences * per_sequence,
            first_sequence,
            per_sequence,
        )
        next_rank[size] += n_sequences * per_sequence
    return spark.createDataFrame(pa.table(dict(zip(columns, rows.T))))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, leaving no gaps between pieces.

    Requires `doc_id`, `piece` and `length`. Every row is placed exactly once, including duplicates,
    and ties are broken by `doc_id` and `piece`. Other columns pass through, but existing
    `sequence_id` and `offset` columns are overwritten. Empty input returns an empty DataFrame.
    Raises `ValueError` if a length is not between 1 and `capacity`.

    To avoid skew from frequent lengths, pieces of each length are ranked in hash blocks, one per
    shuffle partition. Only the histogram is collected to the driver, and the size of the broadcast
    plan is bounded by `MAX_SIZES` squared, regardless of the number of pieces.
    """
    spark = pieces.sparkSession
    bin_width = ceil(capacity / MAX_SIZES)
    length = F.col("length")
    n_sizes = capacity // bin_width
    n_blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = F.when(
        length.between(1, capacity), F.least(F.ceil(length / bin_width), F.lit(n_sizes))
    )
    binned = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            size.alias("size"),
            F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_blocks)).alias("block"),
        )
    )
    block_counts = materialize(binned.groupBy("size", "block").count())
    size_counts = dict(block_counts.groupBy("size").sum("count").collect())
    if None in size_counts:
        raise ValueError(
            f"{size_counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    plan = plan_sequences(
        np.array([size_counts.get(size, 0) for size in range(n_sizes + 1)])
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("block")
    ) - F.col("count")
    block_offsets = block_counts.select("size", "block", rank_offset.alias("earlier"))
    block_window = Window.partitionBy("size", "block").orderBy(
        "row.doc_id", "row.piece"
    )
    assigned = (
        binned.withColumn("in_block", F.row_number().over(block_window) - 1)
        .join(with_join_hint(block_offsets), ["size", "block"])
        .withColumn("rank", F.col("earlier") + F.col("in_block"))
        .join(F.broadcast(_build_plan_df(spark, plan)), "size")
        .where("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV each")
        )
    )
    cumulative_length = F.sum("row.length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    )
    return assigned.select(
        "row.*",
        "sequence_id",
        (cumulative_length - F.col("row.length")).alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces from `tokenize_into_pieces` into one training row per sequence.

    Each row has the unpadded `ids` and the `doc_ids` and `offsets` of its pieces, which a trainer
    can use to mask attention across document boundaries.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
