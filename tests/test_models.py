"""Tests for model accuracy on holdout data and for temporal data leakage.

The short narratives are synthetic test data.
"""

from datetime import date
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from recallgap.functions.dates import parse_date
from recallgap.models import naive_bayes
from recallgap.models.narrative_classifiers import score_urgency, predict_systems
from recallgap.models.recall_likelihood import predict_recalls
from recallgap.plans.recalls import recall_likelihood
from recallgap.plans.shared_sql import (
    VEHICLE_KEY,
    HAS_COMPLETE_VEHICLE_KEY,
    parse_date_sql,
)
from recallgap.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    make_complaints,
    make_recalls,
    sorted_rows,
    sample_data_dir,
    table,
)

CAR = ("FORD", "ONE", "2021")
CUTOFF_DATE = date(2024, 1, 1)
EARLIER, LATER = "20231231", "01/01/2024"
HOLDOUT_NARRATIVES_SQL = f"""
    FROM complaints WHERE trim(cdescr, ' ') <> '' AND year({parse_date_sql("ldate")}) >= 2024"""


def area_under_curve(df, label_col: str, score_col: str) -> float:
    pdf = df.select(label_col, score_col).toPandas()
    num_positives = pdf[label_col].sum()
    u_statistic = (
        pdf[score_col].rank()[pdf[label_col]].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(pdf) - num_positives))


def test_recall_likelihood_auc_beats_complaint_count_baseline(spark):
    data_dir = sample_data_dir("sf0.01")
    result = recall_likelihood(spark, data_dir)
    sql = f"""
        SELECT {VEHICLE_KEY}, count(*) AS prior_complaints, bool_or(hit IS NOT NULL) AS recalled
        FROM complaints LEFT JOIN (
            SELECT DISTINCT {VEHICLE_KEY}, 1 AS hit FROM recalls WHERE year({parse_date_sql("rcdate")}) = 2024
        ) USING ({VEHICLE_KEY})
        WHERE {HAS_COMPLETE_VEHICLE_KEY} AND year({parse_date_sql("ldate")}) < 2024 GROUP BY ALL"""
    assert_matches_sql(result.drop("recall_probability"), sql, data_dir)
    auc = area_under_curve(result, "recalled", "recall_probability")
    assert auc > max(0.8, area_under_curve(result, "recalled", "prior_complaints"))


def test_recall_probabilities_ignore_post_cutoff_and_undated_rows(spark):
    def predict_probabilities(complaints, recalls):
        return {
            row[:3]: row[-1]
            for row in predict_recalls(complaints, recalls, 2024).collect()
        }

    complaints, recalls = read_tables(
        spark, sample_data_dir("sf0.001"), "complaints", "recalls"
    )
    pre_cutoff_probs = predict_probabilities(
        complaints.where(parse_date("ldate") < F.lit(CUTOFF_DATE)),
        recalls.where(parse_date("rcdate") < F.lit(CUTOFF_DATE)),
    )
    assert len(set(pre_cutoff_probs.values())) > 1
    assert predict_probabilities(complaints, recalls) == pytest.approx(
        pre_cutoff_probs, abs=1e-9
    )


def test_probabilities_are_equal_without_prior_recalls(spark):
    rows = make_complaints(CAR, 9, ldate="20210101") + make_complaints(
        ("A", "", ""), ldate=EARLIER
    )
    recalls = table(spark, "recalls", make_recalls(CAR, rcdate=LATER))
    result = predict_recalls(table(spark, "complaints", rows), recalls, 2024)
    (_, first), (_, second) = sorted_rows(result, "recalled", "recall_probability")
    assert 0 < first == second < 1


def test_many_rare_labels_do_not_reduce_accuracy_or_bucket_count(spark):
    (complaints,) = read_tables(spark, sample_data_dir("sf0.01"), "complaints")
    rare_label_rows = [
        row
        for n in range(2100)
        for row in make_complaints(
            CAR, ldate=EARLIER, cdescr="odd entry", compdesc=f"TYPO {n}"
        )
    ]
    result = predict_systems(
        complaints.union(table(spark, "complaints", rare_label_rows)), CUTOFF_DATE
    )
    is_correct = (F.col("system_name") == F.col("predicted_system")).cast("int")
    assert result.agg(F.avg(is_correct)).first()[0] > 0.73

    last_bucket = naive_bayes.NUM_BUCKETS - 1
    training_df = spark.range(2100).select(
        F.col("id").alias("label"), F.lit([last_bucket]).alias("terms")
    )
    assert (
        naive_bayes.count_terms(training_df)
        .where(F.col("bucket") == last_bucket)
        .count()
        == 2100
    )


def test_scoring_bounds_rows_times_labels_per_partition(spark):
    num_labels = 4000
    df = spark.range(num_labels).withColumn("terms", F.array(F.col("id").cast("int")))
    term_counts = naive_bayes.count_terms(df.withColumnRenamed("id", "label"))
    predictions = naive_bayes.with_predicted_label(df, term_counts).withColumn(
        "task", F.spark_partition_id()
    )
    predictions = predictions.toPandas()
    assert (
        len(predictions) == num_labels
        and (predictions["id"] == predictions["predicted"]).all()
    )
    assert predictions["task"].value_counts().max() * num_labels < 500_000


def test_classifiers_use_full_narratives_and_ignore_post_cutoff_labels(spark):
    rows = make_complaints(
        CAR, 9, ldate=EARLIER, cdescr="The pedal sank", compdesc="b:x", crash="Y"
    )
    rows += make_complaints(
        CAR, 9, ldate=EARLIER, cdescr="The lamp flickered", compdesc="L"
    )
    rows += make_complaints(
        CAR, 50, ldate=None, cdescr="The pedal sank", compdesc="UNDATED"
    )
    rows += make_complaints(CAR, 50, ldate=LATER, cdescr="The pedal sank", compdesc="L")
    narratives = {
        "long": "so " * 20_000 + "PEDAL SANK",
        "lamp": "lamp flickered",
        "wordless": "1?",
    }
    for cmplid, text in narratives.items():
        rows += make_complaints(CAR, cmplid=cmplid, ldate=LATER, cdescr=text)
    complaints = table(spark, "complaints", rows)

    predictions = dict(
        sorted_rows(
            predict_systems(complaints, CUTOFF_DATE), "cmplid", "predicted_system"
        )
    )
    assert predictions.pop("lamp") == "L" and predictions.pop("wordless") in ("B", "L")
    assert len(predictions) == 51 and set(predictions.values()) == {"B"}
    urgency = dict(
        sorted_rows(score_urgency(complaints, CUTOFF_DATE), "cmplid", "urgency")
    )
    assert urgency["lamp"] < urgency["wordless"] < urgency["long"]
    assert (
        len({score for cmplid, score in urgency.items() if cmplid not in narratives})
        == 1
    )


@pytest.mark.parametrize(("examples", "tag"), [(0, None), (3, "ONLY")])
def test_classifiers_handle_empty_or_single_class_training_data(spark, examples, tag):
    rows = make_complaints(
        CAR, examples, ldate=EARLIER, cdescr="fire", compdesc="ONLY", fire="Y"
    )
    for text in ("fire", "calm"):
        rows += make_complaints(CAR, ldate=LATER, cdescr=text)
    complaints = table(spark, "complaints", rows)
    assert sorted_rows(
        predict_systems(complaints, CUTOFF_DATE), "predicted_system"
    ) == [(tag,), (tag,)]
    first, second = sorted_rows(score_urgency(complaints, CUTOFF_DATE), "urgency")
    assert first == second
