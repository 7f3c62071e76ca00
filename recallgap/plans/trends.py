"""Complaint trends by model year and filing date."""

from pyspark.sql import DataFrame, SparkSession

from recallgap.operators import offenders, trends
from recallgap.sources.tables import read_table


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complaints, crashes, fires, injuries and deaths by recent model year."""
    return trends.yearly_trends(read_table(spark, data_dir, "complaints"))


def complaint_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per vehicle and filing quarter for the watched makes."""
    return trends.complaint_trends(read_table(spark, data_dir, "complaints"))


def complaint_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's monthly complaint count with its average over the prior 12 months."""
    return trends.complaint_velocity(read_table(spark, data_dir, "complaints"))


def severity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each make's share of severe complaints across consecutive model years."""
    return trends.severity_trends(read_table(spark, data_dir, "complaints"))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return models in the top ten by complaint count in three or more recent model years."""
    return offenders.repeat_offenders(read_table(spark, data_dir, "complaints"))


def repeat_offenders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat offenders ranked and formatted for display."""
    complaints_df = read_table(spark, data_dir, "complaints")
    return offenders.rank_offenders(
        offenders.repeat_offenders(complaints_df, separator=", ")
    )


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive model years in which a model was in the top ten."""
    return offenders.find_top_k_streaks(read_table(spark, data_dir, "complaints"))
