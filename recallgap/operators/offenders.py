"""Models that rank in the top k by complaint count across multiple model years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallgap import rules
from recallgap.frames.ranking import (
    descending_order,
    add_position_single_partition,
    top,
)
from recallgap.functions.text import exact_model_year
from recallgap.operators.totals import complaint_totals
from recallgap.rules import UNKNOWN_NAME, VehicleScope
from recallgap.schemas import VEHICLE_KEY

_MODEL_KEY = ("maketxt", "modeltxt")


def _top_models_per_year(complaints: DataFrame, condition: Column, k: int) -> DataFrame:
    totals = complaint_totals(complaints.where(condition), VEHICLE_KEY)
    return top(
        totals, k, descending_order("total_complaints", *_MODEL_KEY), per=["yeartxt"]
    )


def repeat_offenders(
    complaints: DataFrame,
    scope: VehicleScope = rules.RECENT_SCOPE,
    k: int = 10,
    min_years: int = 3,
    separator: str = ",",
) -> DataFrame:
    """Return models in the top `k` for at least `min_years` model years, summing only those years."""
    problem_years = F.array_join(F.sort_array(F.collect_list("yeartxt")), separator)
    return (
        _top_models_per_year(complaints, scope.covers(), k)
        .groupBy(*_MODEL_KEY)
        .agg(
            F.count("*").alias("years_in_top10"),
            F.sum("total_complaints").alias("total_complaints"),
            problem_years.alias("problem_years"),
        )
        .where(F.col("years_in_top10") >= min_years)
    )


def rank_offenders(offenders: DataFrame) -> DataFrame:
    """Rank the output of `repeat_offenders` by years in the top `k`, then complaints, descending.

    A single partition is safe because the input has at most `k` rows per model year.
    """
    sort_order = [
        F.desc("years_in_top10"),
        *descending_order("total_complaints", *_MODEL_KEY),
    ]
    return add_position_single_partition(offenders, sort_order)


def find_top_k_streaks(
    complaints: DataFrame, k: int = 10, min_years: int = 3
) -> DataFrame:
    """Return each model's streaks of at least `min_years` consecutive model years in the top `k`."""
    model_year = exact_model_year(F.col("yeartxt"))
    is_known_vehicle = (
        (F.col("maketxt") != UNKNOWN_NAME)
        & (F.col("modeltxt") != UNKNOWN_NAME)
        & model_year.isNotNull()
    )
    top_models = _top_models_per_year(complaints, is_known_vehicle, k).withColumn(
        "year", model_year
    )
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    streak_id = F.col("year") - F.row_number().over(
        Window.partitionBy(*_MODEL_KEY).orderBy("year")
    )
    return (
        top_models.withColumn("streak", streak_id)
        .groupBy(*_MODEL_KEY, "streak")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").cast("int").alias("streak_years"),
            F.sum("total_complaints").alias("total_complaints"),
        )
        .where(F.col("streak_years") >= min_years)
        .drop("streak")
    )
