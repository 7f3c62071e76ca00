"""The weekly job: ingest complaints, ingest recalls, refresh the summaries, alert on change."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.jobs import ingest
from recallgap.jobs.alert import enqueue_alert
from recallgap.jobs.ingest import Source
from recallgap.jobs.refresh import refresh_summaries
from recallgap.operators.alerts import AlertRule
from recallgap.operators.targets import COMPLAINT_TARGET_LIMIT, RECALL_TARGET_LIMIT
from recallgap.operators.totals import count_table_rows
from recallgap.session import run_concurrently
from recallgap.sources.responses import RECALL_FEED, Feed
from recallgap.sources.store import Store


@dataclass(frozen=True)
class WeeklyRun:
    """A single weekly run, identified by `run_time`. Rerun with the same value to resume it."""

    store: Store
    complaint_source: Source
    recall_source: Source
    run_time: datetime
    complaint_vehicles: int | None = COMPLAINT_TARGET_LIMIT
    recall_vehicles: int | None = RECALL_TARGET_LIMIT
    recall_feed: Feed = RECALL_FEED
    alert_rule: AlertRule = AlertRule()

    def store_new_records(self) -> dict[str, int]:
        """Insert new complaints, then new recalls, so recall targets reflect the new complaints."""
        complaint_load = ingest.store_complaints(
            self.store, self.complaint_source, self.run_time, self.complaint_vehicles
        )
        recall_load = ingest.store_recalls(
            self.store,
            self.recall_source,
            self.run_time,
            self.recall_vehicles,
            self.recall_feed,
        )
        return {"complaints": complaint_load.inserted, "recalls": recall_load.inserted}

    def run(self) -> DataFrame:
        """Run all steps and return each table's `row_count` and the `rows_added` by this call."""
        store = self.store
        insert_counts = self.store_new_records()
        _, summaries = run_concurrently(
            store.spark,
            [partial(ingest.settle, store), partial(refresh_summaries, store)],
        )
        alert_result = enqueue_alert(
            store, summaries["vehicle_risk_scores"], self.run_time, self.alert_rule
        )
        insert_counts["alert_outbox"] = alert_result.inserted

        tables = {
            "complaints": store.complaints.read(),
            "recalls": store.recalls.read(),
            **summaries,
            "alert_outbox": store.alert_outbox.read(),
        }
        rows_added = (
            F.when(F.col("table_name") == name, count)
            for name, count in insert_counts.items()
        )
        return count_table_rows(tables).withColumn(
            "rows_added", F.coalesce(*rows_added).cast("long")
        )
