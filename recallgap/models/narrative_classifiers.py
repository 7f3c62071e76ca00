"""Classifiers that predict a complaint's failing system and urgency from its narrative alone.

Each term is counted once per narrative, so long, repetitive texts get no extra weight.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.functions.complaints import is_severe, extract_system
from recallgap.functions.dates import parse_date
from recallgap.functions.text import has_content, extract_words
from recallgap.models.naive_bayes import (
    hashed_words,
    hashed_words_and_pairs,
    count_terms,
    with_predicted_label,
    with_log_odds,
)


def _train_test_split(
    complaints_df: DataFrame,
    cutoff: date,
    label: Column,
    hash_terms: Callable[[str], Column],
) -> list[DataFrame]:
    """Split dated narratives into train (before `cutoff`) and test: `cmplid`, `label`, `terms`."""
    filed_date = parse_date("ldate")
    return [
        complaints_df.where(has_content(F.col("cdescr")) & date_filter)
        .withColumn("words", extract_words(F.lower("cdescr")))
        .select("cmplid", label.alias("label"), hash_terms("words").alias("terms"))
        for date_filter in (filed_date < F.lit(cutoff), filed_date >= F.lit(cutoff))
    ]


def predict_systems(complaints_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on complaints filed before `cutoff` and predict the system for those on or after it.

    Returns `cmplid`, the actual `system_name` if any, and `predicted_system`, which is null only
    if there was no training data.
    """
    train_df, test_df = _train_test_split(
        complaints_df, cutoff, extract_system("compdesc"), hashed_words
    )
    counts_df = count_terms(train_df.where(F.col("label").isNotNull()))
    predictions_df = with_predicted_label(
        test_df.withColumnRenamed("label", "system_name"), counts_df
    )
    return predictions_df.withColumnRenamed("predicted", "predicted_system")


def score_urgency(complaints_df: DataFrame, cutoff: date) -> DataFrame:
    """Train a severity model on complaints filed before `cutoff` and score those on or after it.

    Returns `cmplid`, `is_severe` and `urgency` from 0 to 1. Urgency is a ranking score, not a
    calibrated probability. If either class has no training examples, all scores are 0.5.
    """
    train_df, test_df = _train_test_split(
        complaints_df, cutoff, is_severe(), hashed_words_and_pairs
    )
    test_df = with_log_odds(test_df, count_terms(train_df))
    log_odds = F.col("log_odds")
    # Use softsign: Naive Bayes is overconfident, so a sigmoid would saturate the top scores at 1.
    urgency = 0.5 + 0.5 * log_odds / (2 + F.abs(log_odds))
    return test_df.select(
        "cmplid", F.col("label").alias("is_severe"), urgency.alias("urgency")
    )
