"""Naive Bayes on hashed terms, trained with one aggregation and applied with one join.

The model is a table with one weight per observed (label, bucket) pair. It is never collected to
the driver, so the number of buckets is independent of the number of labels.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.frames.joins import with_join_hint
from recallgap.frames.scratch import materialize

NUM_BUCKETS = 2**18
# Weights are fixed-point multiples of this unit, so sums do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-24
# Sentinel bucket added to every example, so its count is the number of examples.
_ALL_EXAMPLES_BUCKET = -1
# A task holds one sum per (row, label) pair, so partitions are sized for about this many sums.
_SUMS_PER_TASK = 2**18


def hashed_words(words: str) -> Column:
    """Return the distinct hash buckets of the words in an array column."""
    return F.array_distinct(
        F.transform(words, lambda word: F.pmod(F.hash(word), NUM_BUCKETS))
    )


def hashed_words_and_pairs(words: str) -> Column:
    """Return the distinct hash buckets of the unigrams and bigrams in an array column."""
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda left, right: F.pmod(F.hash(left, right), NUM_BUCKETS)
    )
    return F.array_union(hashed_words(words), bigrams)


def _explode_buckets(df: DataFrame) -> DataFrame:
    buckets = F.explode(F.array_append("terms", _ALL_EXAMPLES_BUCKET))
    return df.withColumn("bucket", buckets).drop("terms")


def _to_fixed_point(weight: Column) -> Column:
    return F.round(weight / _FIXED_POINT_UNIT).cast("long")


def count_terms(train_df: DataFrame) -> DataFrame:
    """Count examples per `label` and `bucket`. Each needs a non-null `label` and hashed `terms`."""
    return materialize(_explode_buckets(train_df).groupBy("label", "bucket").count())


def with_predicted_label(
    df: DataFrame, counts_df: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Replace `terms` with the `predicted` label. Input rows must be distinct.

    Uses Complement Naive Bayes (Rennie et al., 2003), which scores a label by how poorly all other
    labels fit, reducing bias toward large classes. Up to a constant, the score is a sum over only
    the terms seen with the label, plus a per-label weight times the row's term count. Rows with no
    known terms get the most frequent label, or null if there were no training examples.
    """
    count = F.col("count")
    term_counts_df = counts_df.where(F.col("bucket") != _ALL_EXAMPLES_BUCKET)
    buckets_df = term_counts_df.groupBy("bucket").agg(
        (F.sum("count") + smoothing).alias("in_bucket")
    )
    gain = _to_fixed_point(
        F.log("in_bucket") - F.log(F.col("in_bucket") - count)
    ).alias("gain")
    weights_df = materialize(
        term_counts_df.join(buckets_df, "bucket").select("bucket", "label", gain)
    )
    labels_df = term_counts_df.groupBy("label").agg(F.sum("count").alias("count"))
    complement_count = buckets_df.agg(F.sum("in_bucket")).scalar() - count
    labels_df = materialize(
        labels_df.select(
            "label", _to_fixed_point(F.log(complement_count)).alias("per_term")
        )
    )
    class_counts_df = counts_df.where(F.col("bucket") == _ALL_EXAMPLES_BUCKET)
    most_frequent_label = class_counts_df.agg(
        F.max_by("label", F.struct("count", "label"))
    ).scalar()

    key_cols = [name for name in df.columns if name != "terms"]
    score = F.col("gain") + F.col("length") * F.col("per_term")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, ceil(df.count() * (labels_df.count() + 1) / _SUMS_PER_TASK)
    )
    return (
        _explode_buckets(
            df.repartition(num_partitions, *key_cols).withColumn(
                "length", F.size("terms")
            )
        )
        .join(with_join_hint(weights_df), "bucket", "left")
        # Spark skips this shuffle unless the weights were too large to broadcast.
        .repartition(num_partitions, *key_cols)
        .groupBy(*key_cols, "length", "label")
        .agg(F.sum("gain").alias("gain"))
        .join(with_join_hint(labels_df), "label", "left")
        .groupBy(*key_cols)
        .agg(F.max(F.struct(score, "label"))["label"].alias("predicted"))
        .withColumn("predicted", F.coalesce("predicted", most_frequent_label))
    )


def with_log_odds(
    df: DataFrame, counts_df: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Replace `terms` with the `log_odds` of a boolean label. Input rows must be distinct.

    Terms not seen in training are ignored. If either class has no examples, the log odds are 0.
    """

    def count_for_label(label: bool) -> Column:
        return F.sum(F.when(F.col("label") == label, F.col("count")).otherwise(0))

    buckets_df = counts_df.groupBy("bucket").agg(
        count_for_label(True).alias("yes"), count_for_label(False).alias("no")
    )
    is_term = F.col("bucket") != _ALL_EXAMPLES_BUCKET
    pos_count = F.col("yes")
    neg_count = F.col("no")
    prior_odds, length_ratio = buckets_df.agg(
        F.max(F.when(~is_term, F.try_divide(pos_count, neg_count))),
        F.sum(F.when(is_term, pos_count + smoothing))
        / F.sum(F.when(is_term, neg_count + smoothing)),
    ).first()
    if not prior_odds:
        return df.drop("terms").withColumn("log_odds", F.lit(0.0))
    likelihood_ratio = F.when(
        is_term, (pos_count + smoothing) / (neg_count + smoothing) / F.lit(length_ratio)
    )
    weights_df = buckets_df.select(
        "bucket",
        _to_fixed_point(F.log(likelihood_ratio.otherwise(prior_odds))).alias("weight"),
    )
    # Safe to broadcast: there is at most one weight per bucket.
    return (
        _explode_buckets(df)
        .join(F.broadcast(weights_df), "bucket")
        .groupBy(*(name for name in df.columns if name != "terms"))
        .agg((F.sum("weight") * _FIXED_POINT_UNIT).alias("log_odds"))
    )
