"""Approximate aggregations over all complaints."""

from pyspark.sql import DataFrame, SparkSession

from recallgap.operators import sketches
from recallgap.sources.tables import read_table


def approx_make_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct incidents and vehicles in each make's complaints."""
    return sketches.estimate_make_counts(read_table(spark, data_dir, "complaints"))


def approx_failure_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper percentiles of failure mileage per make and system."""
    return sketches.estimate_failure_mileage(read_table(spark, data_dir, "complaints"))


def approx_frequent_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (vehicle, component) pairs that account for at least 0.1% of all complaints."""
    return sketches.estimate_frequent_defects(read_table(spark, data_dir, "complaints"))
