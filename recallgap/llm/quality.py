"""A weakly supervised quality classifier that needs no hand-labelled data.

Heuristic labelling functions vote on every document, and a `LabelModel` estimates their accuracies
from the vote pattern counts. Its posteriors are the soft labels for a logistic regression over
hashed features, which also scores the documents on which the heuristics abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.llm.arrays import RaggedArray
from recallgap.llm.label_model import LabelModel, sigmoid
from recallgap.llm.tasks import Columns, map_bytes, map_slices, to_utf8_bytes
from recallgap.llm.text_signals import LABELLING_FUNCTIONS, LabellingFunction, TextBatch

# Features are counts divided by the word count. This smoothing term is added to the denominator so
# that a very short text stays near the prior instead of being dominated by a single word.
_DAMPING_WORDS = 20
# A heuristic rarely flags good text, and detects only some kinds of bad text. Without these bounds,
# heuristics that agree on one kind would define the bad class and outweigh evidence of other kinds.
_MIN_ON_GOOD, _MAX_ON_BAD = 0.995, 0.5
_BATCH_ROWS = 128
_STEPS = 1500
_LEARNING_RATE = 3.0
_CAUTION = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed features, and the label model that produced its training labels."""

    weights: np.ndarray
    bias: float
    teacher: LabelModel

    def score(self, text: str | Column) -> Column:
        """Return the probability that a text is good. Null texts and texts with no words score 0."""
        weights, bias = self.weights, self.bias

        def score_batch(text_bytes: RaggedArray) -> pa.Array:
            texts = TextBatch(text_bytes)
            word_weights = sum(
                weights.take(indices) for indices in texts.features(len(weights))
            )
            totals = RaggedArray(word_weights, texts.words.bounds).sums(np.float64)
            scores = sigmoid(bias + totals / (texts.counts + _DAMPING_WORDS))
            return pa.array(np.where(texts.counts > 0, scores, 0))

        return map_bytes(to_utf8_bytes(text), score_batch, "double")


def _compute_votes(
    texts: TextBatch, labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    return np.column_stack([lf.votes(texts) for lf in labelling_functions])


def _count_vote_patterns(
    texts_df: DataFrame, labelling_functions: Sequence[LabellingFunction]
) -> tuple:
    """Return the distinct vote patterns (at most 3^n for n labelling functions) and their counts."""

    def count_patterns(batch: pa.RecordBatch) -> Columns:
        votes = _compute_votes(
            TextBatch(RaggedArray.from_binary(batch["text"])), labelling_functions
        )
        patterns, counts = np.unique(votes, axis=0, return_counts=True)
        return {
            "votes": [pattern.tobytes() for pattern in patterns],
            "documents": counts,
        }

    partial_counts_df = map_slices(
        texts_df, count_patterns, "votes binary, documents long"
    )
    patterns = sorted(partial_counts_df.groupBy("votes").sum("documents").collect())
    votes = np.frombuffer(b"".join(votes for votes, _ in patterns), np.int8)
    return votes.reshape(-1, len(labelling_functions)), np.array(
        [doc_count for _, doc_count in patterns]
    )


def _build_training_examples(
    texts_df: DataFrame,
    label_model: LabelModel,
    labelling_functions: Sequence[LabellingFunction],
    num_features: int,
) -> DataFrame:
    """Return each text's soft `label` and its sparse feature vector as `indices` and `values`."""

    def featurize(batch: pa.RecordBatch) -> Columns:
        texts = TextBatch(RaggedArray.from_binary(batch["text"]))
        row_offsets = texts.words.owners * num_features
        flat_indices = np.concatenate(
            [row_offsets + indices for indices in texts.features(num_features)]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        row_ids, indices = np.divmod(flat_indices, num_features)
        bounds = np.searchsorted(row_ids, np.arange(len(batch) + 1))
        values = counts / (texts.counts[row_ids] + _DAMPING_WORDS)
        return {
            "draw": batch["draw"],
            "label": label_model.posterior(_compute_votes(texts, labelling_functions)),
            "indices": RaggedArray(indices.astype(np.uint16), bounds).to_binary(),
            "values": RaggedArray(values.astype(np.float16), bounds).to_binary(),
        }

    return map_slices(
        texts_df, featurize, "draw double, label double, indices binary, values binary"
    )


def _fit_logistic_regression(
    examples: pa.Table, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit the soft labels with mini-batch AdaGrad and return the weights and bias."""
    indices = RaggedArray.from_binary(examples["indices"], np.uint16)
    values = RaggedArray.from_binary(examples["values"], np.float16)
    labels = examples["label"].to_numpy()
    batches = np.array_split(np.arange(len(labels)), ceil(len(labels) / _BATCH_ROWS))
    weights = np.zeros(num_features + 1)
    grad_sq_sum = np.full(num_features + 1, _CAUTION)
    for rows in islice(cycle(batches), _STEPS):
        bounds = indices.bounds[rows[0] : rows[-1] + 2]
        feature_ids = indices.values[bounds[0] : bounds[-1]].astype(np.intp)
        feature_values = values.values[bounds[0] : bounds[-1]].astype(np.float64)
        row_ids = np.repeat(np.arange(len(rows)), np.diff(bounds))
        margins = weights[-1] + np.bincount(
            row_ids, weights[feature_ids] * feature_values, len(rows)
        )
        errors = (sigmoid(margins) - labels[rows]) / len(rows)
        gradient = np.bincount(
            feature_ids, errors[row_ids] * feature_values, num_features
        )
        gradient = np.append(gradient, errors.sum())
        grad_sq_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return weights[:-1], float(weights[-1])


def train_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = 8192,
    num_features: int = 2**13,
) -> QualityModel:
    """Fit the label model on the `text` of all rows, then the classifier on a sample it labels.

    The sample has at most `max_examples` distinct texts, selected by hash. It is the only
    per-document data collected to the driver, at up to four bytes per text per feature. If the
    sample is empty, the model scores every text that has words as 0.5.
    """
    if not 2 <= num_features <= 2**16:
        raise ValueError("dimensions must be from 2 to 65,536")
    texts_df = docs.select(to_utf8_bytes("text").alias("text"))
    votes, counts = _count_vote_patterns(texts_df, labelling_functions)
    label_model = LabelModel.fit(votes, counts, _MIN_ON_GOOD, _MAX_ON_BAD)

    sampled_df = texts_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    sampled_df = sampled_df.where(
        F.col("draw") <= 1.25 * max_examples / max(int(counts.sum()), 1)
    )
    examples_df = _build_training_examples(
        sampled_df, label_model, labelling_functions, num_features
    ).dropDuplicates(["draw"])
    sample = examples_df.orderBy("draw").limit(max_examples).toArrow()
    if not len(sample):
        return QualityModel(np.zeros(num_features), 0.0, label_model)
    return QualityModel(*_fit_logistic_regression(sample, num_features), label_model)


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a `quality_score` column and a `keep` flag for scores of at least `threshold`.

    Null, empty and blank texts score 0, and long texts are not truncated. The score depends only
    on the text, regardless of other columns or nulls in them. Existing columns with the same names
    are overwritten. Empty input gives empty output. No shuffle is needed.
    """
    scored_df = docs.withColumn("quality_score", model.score("text"))
    return scored_df.withColumn("keep", F.col("quality_score") >= threshold)


def filter_by_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Train a model on `docs` and return the rows that score at least `threshold`, unchanged."""
    return docs.where(train_quality_model(docs).score("text") >= threshold)
