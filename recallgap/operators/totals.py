"""Additive measures shared by all summaries.

These functions accept either raw complaints or totals pre-aggregated at a finer grain, so a job
that builds several summaries can scan the complaints once and roll up each from the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.frames.columns import union_by_name
from recallgap.functions.complaints import is_flag_set, is_severe

HARM_MEASURES = ("total_complaints", "crashes", "fires", "injuries", "deaths")

_ROW_MEASURE_EXPRESSIONS = {
    "total_complaints": lambda: F.lit(1),
    "severe_complaints": is_severe,
    "crashes": lambda: is_flag_set("crash"),
    "fires": lambda: is_flag_set("fire"),
    "injuries": lambda: F.col("injured"),
    "deaths": lambda: F.col("deaths"),
}


def _row_measure_value(complaints: DataFrame, measure: str) -> Column:
    """Return the expression for a raw or pre-aggregated row's contribution to a measure."""
    if "total_complaints" in complaints.columns:
        return F.col(measure)
    return _ROW_MEASURE_EXPRESSIONS[measure]().cast("long")


def project_measures(
    complaints: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Project each row to the totals schema without aggregating."""
    return complaints.select(
        *keys,
        *(
            _row_measure_value(complaints, measure).alias(measure)
            for measure in measures
        )
    )


def complaint_totals(
    complaints: DataFrame,
    keys: Sequence[str | Column],
    measures: Sequence[str] = ("total_complaints",),
) -> DataFrame:
    """Sum measures per key. Injuries and deaths are null if all of a group's values are null."""
    return complaints.groupBy(*keys).agg(
        *(
            F.sum(_row_measure_value(complaints, measure)).alias(measure)
            for measure in measures
        )
    )


def aggregate_combined_totals(
    complaints: DataFrame,
    recalls: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = ("total_complaints",),
) -> DataFrame:
    """Return complaint measures and `total_recalls` per key in either table, defaulting to 0.

    Uses a union and an aggregation to avoid join skew and fan-out on hot vehicle keys. Each
    input is pre-aggregated, which keeps that work in its scan's whole-stage codegen. Streaming
    queries skip this step because they allow only one aggregation.
    """
    if complaints.isStreaming:
        complaints = project_measures(complaints, keys, measures)
        recalls = recalls.select(*keys, F.lit(1).alias("total_recalls"))
    else:
        complaints = complaint_totals(complaints, keys, measures)
        recalls = recalls.groupBy(*keys).agg(F.count("*").alias("total_recalls"))
    sum_exprs = (
        F.sum(F.zeroifnull(name)).alias(name) for name in (*measures, "total_recalls")
    )
    return union_by_name([complaints, recalls]).groupBy(*keys).agg(*sum_exprs)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, computed in one job."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
