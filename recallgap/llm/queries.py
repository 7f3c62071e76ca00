"""Queries that run each operator with production parameters on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallgap.frames.scratch import new_scratch_path
from recallgap.llm import (
    approximate_search,
    bpe,
    chat,
    exact_search,
    licenses,
    near_duplicates,
    packing,
    passages,
    quality,
    token_store,
)
from recallgap.llm.tokenization import TOKEN_DTYPE, resolve_tokenizer_path
from recallgap.sources.tables import repartition_small_scan

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 1024
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table with enough partitions to use every core."""
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _pieces(docs: DataFrame) -> DataFrame:
    return packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_LENGTH, END_ID
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    checksums_df = _pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums_df, SEQUENCE_LENGTH)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Return the packed sequences with their token ids and document start offsets."""
    return packing.sequences(packing.pack_pieces(_pieces(docs), SEQUENCE_LENGTH))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 1,024 tokens as possible."""
    return build_packing_layout(read_documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each back through its index."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    store = token_store.write_token_store(
        docs,
        new_scratch_path(spark, "tokens"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return store.read(docs).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return hashes of its token ids and decoded text."""
    round_trip_col = bpe.encode_and_decode(
        "text", resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return (
        read_documents(spark, data_dir)
        .select("doc_id", round_trip_col.alias("both"))
        .select(
            "doc_id",
            (F.length("both.ids") / TOKEN_DTYPE.itemsize)
            .cast("long")
            .alias("n_tokens"),
            F.sha2("both.ids", 256).alias("ids_sha256"),
            F.sha2("both.decoded", 256).alias("decoded_sha256"),
        )
    )


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from the perspective of each participant, with loss masks."""
    return chat.rotate_perspectives(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence notices found in each document and their positions."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return licenses.scan_licenses(docs).drop("notices")


def _read_queries_and_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    corpus = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return corpus.where(F.col("vec_id") % QUERY_STRIDE == 0), corpus


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by quantized inner product for every 50th embedding."""
    return exact_search.top_inner_products(
        *_read_queries_and_corpus(spark, data_dir), NUM_NEIGHBOURS
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5 approximate cosine nearest neighbours for every 50th embedding with a k-means tree."""
    return approximate_search.nearest_neighbours(
        *_read_queries_and_corpus(spark, data_dir), NUM_NEIGHBOURS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with 3-word shingle Jaccard similarity >= 0.85, and mark one of each to keep."""
    docs = read_documents(spark, data_dir)
    return near_duplicates.find_near_duplicate_groups(
        docs, shingle_words=3, similarity=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a weakly supervised classifier, and flag the ones to keep."""
    docs = read_documents(spark, data_dir)
    classified_df = quality.classify_quality(docs, quality.train_quality_model(docs))
    return classified_df.select("doc_id", "quality_score", "keep")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated_df = passages.remove_repeated_passages(read_documents(spark, data_dir))
    removed_words = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated_df.select(
        "doc_id",
        (F.size("removed") > 0).alias("has_repeats"),
        removed_words.alias("removed_words"),
        "removed",
        "text",
    )
