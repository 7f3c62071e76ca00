"""Snapshot exports for external tools. Each plan writes its files and returns the data read back.

Output goes to a scratch directory when no `folder` is given.
"""

from pyspark.sql import DataFrame, SparkSession

from recallgap.frames.ranking import descending_order
from recallgap.frames.scratch import new_scratch_path
from recallgap.jobs.ingest import get_pending_recall_records
from recallgap.plans.dashboard import summary_table
from recallgap.schemas import VEHICLE_KEY
from recallgap.sources import exports
from recallgap.sources.tables import read_table, create_scratch_store

_RECALL_RECORD_COLUMNS = (
    "campaign_number",
    "make",
    "model",
    "model_year",
    "component",
    "summary",
    "report_received_date",
    "units_affected",
)


def _round_trip_csv(rows: DataFrame, folder: str | None, *key: str) -> DataFrame:
    folder = folder or new_scratch_path(rows.sparkSession, "export")
    exports.export_csv(rows, folder, descending_order("total_complaints", *key))
    return exports.read_csv_export(rows.sparkSession, folder, rows.schema)


def export_risk_scores_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export vehicle risk scores to CSV, sorted by descending complaint count."""
    return _round_trip_csv(
        summary_table(spark, data_dir, "vehicle_risk_scores"), folder, *VEHICLE_KEY
    )


def export_component_analysis_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the top 50 components by complaint count to CSV, in descending order."""
    return _round_trip_csv(
        summary_table(spark, data_dir, "component_analysis"), folder, "compdesc"
    )


def export_new_recalls_json(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the recall records that the next ingest would insert to JSON for inspection."""
    folder = folder or new_scratch_path(spark, "export")
    store = create_scratch_store(spark, data_dir, "complaints", "recalls", "etl_state")
    pending_df = get_pending_recall_records(
        store, read_table(spark, data_dir, "recall_responses")
    )
    written = exports.export_json(pending_df, folder)
    exported_df = exports.read_json_export(spark, folder, pending_df.schema)
    return (exported_df if written else exported_df.limit(0)).toDF(
        *_RECALL_RECORD_COLUMNS
    )
