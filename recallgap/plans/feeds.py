"""JSON feed plans: polling targets, response parsing and feed health."""

from pyspark.sql import DataFrame, SparkSession

from recallgap.operators import feeds, targets
from recallgap.operators.dashboard import rename_for_display
from recallgap.sources.responses import COMPLAINT_FEED, RECALL_FEED, parse_responses
from recallgap.sources.tables import read_table, read_tables


def complaint_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 vehicles to poll for new complaints."""
    targets_df = targets.complaint_targets(read_table(spark, data_dir, "complaints"))
    return targets_df.drop("total_complaints")


def recall_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 vehicles to poll for recalls."""
    targets_df = targets.recall_targets(read_table(spark, data_dir, "complaints"))
    return rename_for_display(targets_df).withColumnRenamed(
        "total_complaints", "complaint_count"
    )


def parse_complaint_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw complaint API responses into complaint rows."""
    return parse_responses(
        read_table(spark, data_dir, "complaint_responses"), COMPLAINT_FEED
    )


def parse_recall_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw recall API responses into recall rows."""
    return parse_responses(read_table(spark, data_dir, "recall_responses"), RECALL_FEED)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests by failure type, and records returned, per feed and week."""
    return feeds.feed_health(
        {
            "complaints": read_table(spark, data_dir, "complaint_responses"),
            "recalls": read_table(spark, data_dir, "recall_responses"),
        }
    )


def after_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed IDs not yet stored, showing which ones a high-water mark load would miss."""
    tables = read_tables(spark, data_dir, "complaint_responses", "complaints")
    return feeds.after_high_water_mark(*tables)
