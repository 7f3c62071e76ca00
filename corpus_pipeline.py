"""Turn raw documents into packed training sequences: quality filter, two dedup stages, packing.

Each stage consumes the full output of the previous one. Stage outputs are written to Parquet and
read back, so losing an executor causes at most one stage to be recomputed.

    python corpus_pipeline.py DATA OUT

writes each cleaning stage's documents and the final token sequences under OUT.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallgap.folders import TempFolderManager
from recallgap.frames.scratch import new_scratch_path
from recallgap.llm import near_duplicates, passages, quality, queries
from recallgap.session import session_builder
from recallgap.sources.tables import repartition_small_scan
from recallgap.sources.versions import SnapshotTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and blank texts are dropped, and long texts are scored without truncation. Only the text is
    scored, so duplicate rows are kept or dropped together. Other columns pass through unchanged,
    including nulls. Empty input produces empty output.
    """
    return quality.filter_by_quality(repartition_small_scan(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    The smallest `doc_id` in each group is kept, and long texts are compared without truncation.
    Null and blank texts and rows with a null `doc_id` are kept. Rows sharing a `doc_id` are kept or
    dropped together. Other columns pass through unchanged. Empty input produces empty output.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left blank.

    Earlier means a smaller `doc_id`, so rows with an equal or null `doc_id` are not deduplicated
    against each other. Long texts are searched without truncation, and texts that were already null
    or blank are kept. `n_chars` is recomputed for modified texts, and other columns pass through
    unchanged. Empty input produces empty output.
    """
    removed_col = "removed" + "_" * max(map(len, docs.columns))
    cleaned = passages.remove_repeated_passages(docs, listed_as=removed_col)
    is_modified = F.size(removed_col) > 0
    if "n_chars" in docs.columns:
        length = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.where(~is_modified | F.col("text").rlike(r"\S")).drop(removed_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 1,024-token sequence.

    A null or empty text yields only the end token, and a long text is split into chunks. Every row
    is packed, even if its `doc_id` is null or duplicated. Other columns are ignored. Empty input
    produces empty output.
    """
    return queries.build_packing_layout(docs)


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids for each sequence in the `pack_sequences` layout."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory.

    Only the last stage's output is retained; use `prepare_corpus` to persist the cleaned texts too.
    The first stage drops null and blank texts. Empty input produces empty output.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    temp_folders = TempFolderManager(spark)
    previous_path = None
    for name, stage in STAGES:
        stage_path = temp_folders.claim(new_scratch_path(spark, name))
        result = stage(spark, docs, sf_dir)
        result.write.parquet(stage_path)
        if previous_path:
            temp_folders.remove(previous_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
        previous_path = stage_path
    return docs


def prepare_corpus(
    spark: SparkSession, data_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Persist each cleaning stage's output and the training `sequences`, and return them by name.

    A table is committed only once fully written, and is never recomputed after that. To resume a
    failed run, call this again with the same directories. Use a new `out_dir` for different input.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tables = {}
    for name, stage in [*STAGES[:-1], ("sequences", fill_sequences)]:
        table = SnapshotTable(spark, f"{out_dir}/{name}")
        if table.latest() is None:
            table.publish(stage(spark, docs, data_dir), "stage")
        docs = tables[name] = table.read()
    return tables


def main(argv: list[str] | None = None) -> None:
    """Run `prepare_corpus` from the command line and print each table's row count."""
    parser = argparse.ArgumentParser(
        description="Clean documents and pack them for training."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out", help="the folder for the tables; name it again to resume"
    )
    options = parser.parse_args(argv)
    spark = session_builder("corpus-pipeline").getOrCreate()
    for name, table in prepare_corpus(spark, options.data, options.out).items():
        print(f"{name}: {table.count():,} rows")


if __name__ == "__main__":
    main()
