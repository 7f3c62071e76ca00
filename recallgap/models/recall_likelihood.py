"""Predict the probability that each vehicle is recalled in a given year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.frames.columns import optimizer_barrier
from recallgap.frames.scratch import materialize
from recallgap.functions.complaints import extract_system
from recallgap.functions.dates import parse_date
from recallgap.operators.totals import aggregate_combined_totals
from recallgap.schemas import VEHICLE_KEY

# Pseudo-count of non-severe complaints, so a single severe complaint does not give a ratio of 1.
_SHARE_SMOOTHING = 5


def _build_features() -> Column:
    """Build volume, velocity, severity and component features, scaled for a linear model."""
    return F.array(
        F.log1p("prior_complaints"),
        F.log1p("last_year_complaints"),
        F.col("severe_complaints") / (F.col("prior_complaints") + _SHARE_SMOOTHING),
        F.log1p("worst_system_complaints"),
        F.log1p("worst_unrecalled_complaints"),
        F.log1p("prior_recalls"),
        F.log1p("years_since_first_complaint"),
    )


def build_vehicle_year_features(
    complaints_df: DataFrame, recalls_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build point-in-time vehicle features as of the start of each `year`, with a `recalled` label.

    Returns one row per vehicle and year in the range, provided the vehicle had a complaint before
    that year. `recalled` marks a recall during the year; the features use only earlier data.
    """

    def prepare_events(
        df: DataFrame, date_col: str, component_col: str, cutoff_year: int
    ) -> DataFrame:
        return (
            df.dropna(subset=VEHICLE_KEY)
            .withColumn("happened", optimizer_barrier(F.year(parse_date(date_col))))
            .where(F.col("happened") < cutoff_year)
            .withColumn("system_name", extract_system(component_col))
        )

    yearly_totals_df = aggregate_combined_totals(
        prepare_events(complaints_df, "ldate", "compdesc", last_year),
        prepare_events(recalls_df, "rcdate", "compname", last_year + 1),
        [*VEHICLE_KEY, "system_name", "happened"],
        ("total_complaints", "severe_complaints"),
    )
    years_ago = F.col("year") - F.col("happened")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    # Repartition by vehicle so that both aggregations below share one shuffle.
    system_totals_df = (
        yearly_totals_df.repartition(*VEHICLE_KEY)
        .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .where(years_ago >= 0)
        .groupBy(*VEHICLE_KEY, "year", "system_name")
        .agg(
            sum_if("total_complaints", years_ago > 0).alias("complaints"),
            sum_if("total_complaints", years_ago == 1).alias("last_year_complaints"),
            sum_if("severe_complaints", years_ago > 0).alias("severe_complaints"),
            sum_if("total_recalls", years_ago > 0).alias("recalls"),
            sum_if("total_recalls", years_ago == 0).alias("coming_recalls"),
            F.max(F.when(F.col("total_complaints") > 0, years_ago)).alias("age"),
        )
    )
    unrecalled_complaints = F.when(
        F.col("recalls") == 0, F.col("complaints")
    ).otherwise(0)
    return (
        system_totals_df.groupBy(*VEHICLE_KEY, "year")
        .agg(
            F.sum("complaints").alias("prior_complaints"),
            F.sum("last_year_complaints").alias("last_year_complaints"),
            F.sum("severe_complaints").alias("severe_complaints"),
            F.max("complaints").alias("worst_system_complaints"),
            F.max(unrecalled_complaints).alias("worst_unrecalled_complaints"),
            F.sum("recalls").alias("prior_recalls"),
            F.max("age").alias("years_since_first_complaint"),
            (F.sum("coming_recalls") > 0).alias("recalled"),
        )
        .where(F.col("prior_complaints") > 0)
    )


def predict_recalls(
    complaints_df: DataFrame, recalls_df: DataFrame, year: int, training_years: int = 3
) -> DataFrame:
    """Return each vehicle's `recall_probability` for `year` and the actual `recalled` outcome.

    Trains a logistic regression on start-of-year features from the preceding `training_years`.
    No data dated in or after `year` leaks into the predictions. If either class has no training
    examples, every vehicle gets the same smoothed base rate.
    """
    features_df = materialize(
        build_vehicle_year_features(
            complaints_df, recalls_df, year - training_years, year
        )
    ).withColumn("features", array_to_vector(_build_features()))
    train_df = features_df.where(F.col("year") < year)
    test_df = features_df.where(F.col("year") == year)

    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("recalled")
    ).first()
    if num_positives in (0, num_examples):
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    else:
        estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
        model = estimator.fit(
            train_df.withColumn("label", F.col("recalled").cast("double"))
        )
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    return test_df.select(
        *VEHICLE_KEY,
        "prior_complaints",
        "recalled",
        probability.alias("recall_probability")
    )
