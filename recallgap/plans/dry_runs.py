"""Dry runs that execute a job against a scratch copy of the tables and return its results.

Use them to preview a load, a refresh or the weekly run without modifying the source tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from recallgap.frames.columns import union_by_name
from recallgap.frames.scratch import new_scratch_path
from recallgap.jobs import dumps, ingest
from recallgap.jobs.alert import enqueue_alert
from recallgap.jobs.bootstrap import bootstrap
from recallgap.jobs.feed_audit import audit_feeds
from recallgap.jobs.incidents import build_incidents
from recallgap.jobs.refresh import refresh_summaries
from recallgap.jobs.state import merge_state_writes
from recallgap.jobs.weekly import WeeklyRun
from recallgap.operators import state
from recallgap.operators.totals import count_table_rows
from recallgap.plans.risk import vehicle_risk_scores
from recallgap.plans.stored import compare_refreshes, list_results
from recallgap.sources.dumps import DUMP_COLUMNS
from recallgap.sources.responses import COMPLAINT_FEED, RECALL_FEED, Feed
from recallgap.sources.store import BASE_TABLE_KEYS, Store
from recallgap.sources.tables import read_table, read_tables, create_scratch_store
from recallgap.sources.versions import SnapshotTable

# A fixed timestamp (a Monday morning) keeps dry runs deterministic.
DRY_RUN_TIME = datetime(2026, 1, 5, 3, 30)

_RESPONSES = ("complaint_responses", "recall_responses")


def _select_feed_columns(
    rows: DataFrame, feed: Feed, responses: DataFrame
) -> DataFrame:
    return rows.select(*feed.rows(responses, keep=()).columns)


def bootstrap_store(
    spark: SparkSession, data_dir: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Bootstrap a new store from the base tables and return row counts per table and view."""
    base_tables = {name: read_table(spark, data_dir, name) for name in BASE_TABLE_KEYS}
    return bootstrap(create_scratch_store(spark, data_dir), base_tables, run_time)


def complaint_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dump files and return the line outcomes for each file."""
    lines, complaints = read_tables(
        spark, data_dir, "complaint_file_lines", "complaints"
    )
    return dumps.audit_dumps(
        lines, complaints, create_scratch_store(spark, data_dir).quarantine
    )


def load_complaint_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the dump files and return the inserted complaints."""
    store = create_scratch_store(spark, data_dir, "complaints")
    lines = read_table(spark, data_dir, "complaint_file_lines")
    return dumps.load_dump_lines(store, lines).rows.select(*DUMP_COLUMNS)


def full_sync_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync from the feed, falling back to the dump files, and return the inserted complaints."""
    store = create_scratch_store(spark, data_dir, "complaints")
    sources = read_tables(
        spark, data_dir, "complaint_responses", "complaint_file_lines"
    )
    return dumps.full_sync(store, *sources).rows


def ingest_complaint_feed(
    spark: SparkSession, data_dir: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Ingest the complaint feed for the top 50 vehicles by complaints and return the inserted rows."""
    store = create_scratch_store(spark, data_dir, "complaints", "etl_state")
    responses = read_table(spark, data_dir, "complaint_responses")
    load_result = ingest.ingest_complaints(store, responses, run_time)
    return _select_feed_columns(load_result.rows, COMPLAINT_FEED, responses)


def ingest_recall_feed(
    spark: SparkSession, data_dir: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Ingest the recall feed for the top 20 vehicles by complaints and return the inserted campaigns."""
    store = create_scratch_store(spark, data_dir, "complaints", "recalls", "etl_state")
    responses = read_table(spark, data_dir, "recall_responses")
    load_result = ingest.ingest_recalls(store, responses, run_time)
    return _select_feed_columns(load_result.rows, RECALL_FEED, responses)


def backfill_recall_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one row per campaign and covered vehicle, and return the inserted rows."""
    responses = read_table(spark, data_dir, "recall_responses")
    load_result = ingest.backfill_recalls(
        create_scratch_store(spark, data_dir, "recalls"), responses
    )
    return load_result.rows.select(
        *RECALL_FEED.rows(responses, keep=()).columns, "new_campaign"
    )


def feed_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both feeds and return the expected ingestion outcomes for each week's records."""
    store = create_scratch_store(spark, data_dir, "complaints", "recalls", "etl_state")
    feed_responses = zip(
        (COMPLAINT_FEED, RECALL_FEED), read_tables(spark, data_dir, *_RESPONSES)
    )
    return audit_feeds(store, dict(feed_responses))[0]


def build_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the incident table from cleaned complaints."""
    lookup_tables = read_tables(spark, data_dir, "make_aliases", "model_catalog")
    return build_incidents(
        create_scratch_store(spark, data_dir, "complaints"), *lookup_tables
    )


def advance_recall_state(
    spark: SparkSession, data_dir: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Ingest the recall feed and return the updated fetch time and loaded recall count."""
    store = create_scratch_store(spark, data_dir, "complaints", "recalls", "etl_state")
    ingest.ingest_recalls(
        store, read_table(spark, data_dir, "recall_responses"), run_time
    )
    return state.get_data_freshness(store.etl_state.read())


def merge_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the JSON ID lists in the ETL state to a table and merge in all IDs from the feeds."""
    feed_responses = zip(
        (COMPLAINT_FEED, RECALL_FEED), read_tables(spark, data_dir, *_RESPONSES)
    )
    feed_ids = union_by_name(
        feed.as_seen_ids(feed.records(responses)) for feed, responses in feed_responses
    )
    merged_ids = state.merge_seen_ids(
        state.listed_ids(read_table(spark, data_dir, "etl_state")), feed_ids
    )
    table = SnapshotTable(spark, new_scratch_path(spark, "seen_ids"), merged_ids.schema)
    table.publish(merged_ids, "merge")
    return table.read()


def upsert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending key/value writes into the ETL state and return the updated state."""
    store = create_scratch_store(spark, data_dir, "etl_state")
    return merge_state_writes(store, read_table(spark, data_dir, "state_writes"))


def refresh_summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the six summary tables, and return their row counts."""
    return count_table_rows(
        refresh_summaries(
            create_scratch_store(spark, data_dir, "complaints", "recalls")
        )
    )


def critical_vehicle_alert(
    spark: SparkSession, data_dir: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Enqueue and return an alert if the highest-risk vehicles changed; otherwise return no rows."""
    store = create_scratch_store(spark, data_dir, "alert_state")
    return enqueue_alert(
        store, vehicle_risk_scores(spark, data_dir), run_time
    ).rows.drop("payload")


def weekly_run(
    spark: SparkSession, data_dir: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Run the weekly job end to end and return total and inserted row counts per table."""
    store = create_scratch_store(spark, data_dir, *BASE_TABLE_KEYS)
    return WeeklyRun(store, *read_tables(spark, data_dir, *_RESPONSES), run_time).run()


def weekly_run_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Stop the weekly job before its state update, resume it and return the published scores."""
    store = create_scratch_store(spark, data_dir, *BASE_TABLE_KEYS)
    responses = read_tables(spark, data_dir, *_RESPONSES)
    WeeklyRun(store, *responses, run_time).store_new_records()

    reopened_store = Store(spark, store.root)
    WeeklyRun(reopened_store, *responses, run_time).run()
    return reopened_store.summaries.read("vehicle_risk_scores")


def compare_published_scores(
    spark: SparkSession, data_dir: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Refresh summaries, load the dump files, run the weekly job and diff the published scores."""
    store = create_scratch_store(spark, data_dir, *BASE_TABLE_KEYS)
    refresh_summaries(store)
    dumps.load_dump_lines(store, read_table(spark, data_dir, "complaint_file_lines"))
    WeeklyRun(store, *read_tables(spark, data_dir, *_RESPONSES), run_time).run()
    return compare_refreshes(store)


def list_stored_results(
    spark: SparkSession, data_dir: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Bootstrap and refresh a store, then return the rows of all published results in order."""
    store = create_scratch_store(spark, data_dir, *BASE_TABLE_KEYS)
    bootstrap(store, {}, run_time)
    refresh_summaries(store)
    return list_results(store)
