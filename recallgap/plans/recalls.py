"""Recall campaign analysis: vehicle coverage, unrecalled defects and response times."""

from pyspark.sql import DataFrame, SparkSession

from recallgap.models.recall_likelihood import predict_recalls
from recallgap.operators import campaigns, recalls, targets
from recallgap.plans.risk import vehicle_risk_scores
from recallgap.sources.tables import read_table, read_tables


def top_recalled_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 recent vehicles by campaign count, with total units affected."""
    return recalls.top_recalled_vehicles(read_table(spark, data_dir, "recalls"))


def unrecalled_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle systems with a high complaint count and no matching recall."""
    return recalls.unrecalled_defects(
        *read_tables(spark, data_dir, "complaints", "recalls")
    )


def recall_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from the first complaint about a system to each recall of that system."""
    return recalls.recall_response_time(
        *read_tables(spark, data_dir, "complaints", "recalls")
    )


def complaints_around_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a vehicle's complaints in the 180 days before and after each of its recalls."""
    return recalls.complaints_around_recalls(
        *read_tables(spark, data_dir, "complaints", "recalls")
    )


def recall_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a recalled system's complaints fell relative to the vehicle's other systems."""
    return recalls.recall_effectiveness(
        *read_tables(spark, data_dir, "complaints", "recalls")
    )


def repeat_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat recalls of a system, with complaint counts since the previous campaign."""
    return recalls.repeat_recalls(
        *read_tables(spark, data_dir, "complaints", "recalls")
    )


def make_responsiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each make's recall rate and mean days to recall for frequently reported defects."""
    return recalls.make_responsiveness(
        *read_tables(spark, data_dir, "complaints", "recalls")
    )


def target_recall_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly recall history of the 20 vehicles polled for recalls."""
    complaints_df, recalls_df = read_tables(spark, data_dir, "complaints", "recalls")
    return recalls.get_recall_history(targets.recall_targets(complaints_df), recalls_df)


def recall_campaign_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vehicle that each campaign covers, not only the one it is stored under."""
    return campaigns.get_campaign_vehicles(
        *read_tables(spark, data_dir, "recalls", "recall_responses")
    )


def risk_scores_all_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores with each campaign attributed to every vehicle it covers."""
    tables = read_tables(spark, data_dir, "complaints", "recalls", "recall_responses")
    return campaigns.risk_scores_all_campaigns(*tables)


def zero_recall_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each vehicle's zero recall count is confirmed, contradicted or unverified."""
    responses_df = read_table(spark, data_dir, "recall_responses")
    return campaigns.zero_recall_evidence(
        vehicle_risk_scores(spark, data_dir), responses_df
    )


def recall_vehicle_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into families (connected components) linked by shared campaigns."""
    return campaigns.cluster_vehicle_families(
        read_table(spark, data_dir, "recall_responses")
    )


def recall_likelihood(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Predict each vehicle's probability of a recall in `year` using data from prior years."""
    return predict_recalls(*read_tables(spark, data_dir, "complaints", "recalls"), year)
