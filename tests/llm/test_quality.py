"""Tests for the label model and the quality classifier's accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallgap.llm import queries
from recallgap.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from recallgap.llm.quality import (
    classify_quality,
    filter_by_quality,
    train_quality_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import sorted_rows, sample_data_dir


def read_labelled_documents(spark, scale: str):
    labels_df = spark.read.parquet(f"{sample_data_dir(scale)}/labels.parquet")
    return queries.read_documents(spark, sample_data_dir(scale)).join(
        labels_df, "doc_id"
    )


def keep_rate_by_quality(classified_df) -> dict[int, float]:
    return dict(
        classified_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = queries.read_documents(spark, sample_data_dir("sf0.1"))
    return train_quality_model(docs.where("doc_id % 2 = 0"), max_examples=2000)


def test_label_model_estimates_accuracies_without_ground_truth():
    rng, shape = np.random.default_rng(0), (60_000, 5)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.7, 0.6])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.95, 0.55])
    labels = np.where(rng.random((shape[0], 1)) < 0.8, GOOD, BAD)
    votes = np.where(
        rng.random(shape) < np.where(labels == GOOD, accuracy_on_good, accuracy_on_bad),
        labels,
        -labels,
    )
    votes[rng.random(shape) < 0.3] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.8, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    is_good = labels[:, 0] == GOOD
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy
    )


def test_classifies_held_out_documents(spark, model):
    keep_rates = keep_rate_by_quality(
        classify_quality(
            read_labelled_documents(spark, "sf0.1").where("doc_id % 2 = 1"), model
        )
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.02


def test_quality_scores_query_matches_labels(spark):
    scores_df = queries.quality_scores(spark, sample_data_dir("sf0.01"))
    keep_rates = keep_rate_by_quality(
        scores_df.join(read_labelled_documents(spark, "sf0.01"), "doc_id")
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_filter_keeps_all_rows_of_clean_corpus(spark):
    clean_df = read_labelled_documents(spark, "sf0.01").where("quality = 1")
    assert filter_by_quality(clean_df).count() == clean_df.count()


def test_scores_edge_case_documents_without_truncating_long_ones(spark, model):
    clean_df = read_labelled_documents(spark, "sf0.001").where("quality = 1")
    (good_text,) = clean_df.agg(F.max_by("text", "n_chars")).first()
    texts = [
        *EDGE_CASE_TEXTS,
        good_text,
        good_text,
        f"{good_text} " + "BUY!! " * 400_000,
        (None, good_text),
    ]
    classified_df = classify_quality(
        add_conflicting_columns(documents(spark, texts)), model
    )
    rows = sorted_rows(classified_df, "doc_id", "quality_score", "keep")
    assert [row[1:] for row in rows[:3]] == [(0.0, False)] * 3
    assert all(0 <= score <= 1 for _, score, _ in rows)
    assert [keep for _, _, keep in rows[-4:]] == [True, True, False, True]
    assert rows[-4][1] == rows[-3][1] == rows[-1][1]


@pytest.mark.parametrize(
    ("texts", "kept"), [([], []), ([None, " "], []), (["Hi.", None], [(0,)])]
)
def test_training_handles_empty_or_tiny_corpus(spark, texts, kept):
    assert (
        sorted_rows(
            filter_by_quality(add_conflicting_columns(documents(spark, texts))),
            "doc_id",
        )
        == kept
    )
