"""Streaming monitors that ingest new rows, rescore over all stored data, and alert on changes.

The queries are stateless. Existing rows are not appended again, and scores and alerts are derived
from the store, so redelivered rows and replayed batches have no effect.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recallgap.frames.columns import or_zero, alias_columns, union_by_name
from recallgap.frames.scratch import materialize
from recallgap.functions.dates import utc_now
from recallgap.jobs.alert import enqueue_alert
from recallgap.jobs.ingest import append_new_rows
from recallgap.jobs.rescore import STORE_SCORES, update_scores
from recallgap.operators.alerts import AlertRule, build_alert_payload
from recallgap.operators.totals import aggregate_combined_totals
from recallgap.schemas import DISPLAY_VEHICLE_KEY, VEHICLE_KEY
from recallgap.session import run_concurrently
from recallgap.sources.responses import (
    ARRIVAL_ORDER_COLUMNS,
    COMPLAINT_FEED,
    RECALL_FEED,
    Feed,
)
from recallgap.sources.store import Store
from recallgap.streaming.landing import RETAINED_VERSIONS, start

_LABEL_PREFIX = "monitor-"


def _start_monitor(
    streams: Mapping[Feed, DataFrame],
    order_by: Sequence[str],
    store: Store,
    name: str,
    every: str | None,
    rule: AlertRule,
    clock: Callable[[], datetime],
) -> StreamingQuery:
    """Start one query over the union of all input streams, so the store has a single writer."""
    scores_table = store.live_table(STORE_SCORES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df) if len(streams) > 1 else batch_df

        def append_feed_rows(feed: Feed) -> None:
            feed_df = batch_df.where(F.col("table") == feed.table).select(
                *streams[feed].columns
            )
            append_new_rows(
                store, feed, feed_df, order_by, f"{_LABEL_PREFIX}{batch_id}"
            )

        run_concurrently(
            store.spark, (partial(append_feed_rows, feed) for feed in streams)
        )
        enqueue_alert(store, update_scores(store, scores_table), clock(), rule)
        scores_table.prune_own(RETAINED_VERSIONS)
        store.complaint_totals.prune_own(RETAINED_VERSIONS)

    combined_df = union_by_name(
        df.withColumn("table", F.lit(feed.table)) for feed, df in streams.items()
    )
    return start(
        combined_df, store, f"{name}_{rule.name}", process_batch, "append", every
    )


def stream_risk_alerts(
    complaints: DataFrame,
    store: Store,
    every: str | None = None,
    rule: AlertRule = AlertRule(),
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Monitor a stream of complaints. A row hash breaks ties between duplicate IDs in a batch."""
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    streams = {
        COMPLAINT_FEED: complaints.dropna(subset="cmplid").withColumn(
            "digest", row_hash
        )
    }
    return _start_monitor(
        streams, ["digest"], store, "complaint_monitor", every, rule, clock
    )


def stream_safety_monitor(
    complaint_responses: DataFrame,
    recall_responses: DataFrame,
    store: Store,
    recall_feed: Feed = RECALL_FEED,
    every: str | None = None,
    rule: AlertRule = AlertRule(),
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Monitor incoming complaint and recall API responses, keeping the first record per ID."""
    streams = {
        COMPLAINT_FEED: COMPLAINT_FEED.rows(complaint_responses),
        recall_feed: recall_feed.rows(recall_responses),
    }
    return _start_monitor(
        streams, ARRIVAL_ORDER_COLUMNS, store, "feed_monitor", every, rule, clock
    )


def build_monitor_report(store: Store, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return each scored vehicle with its alert position and counts of rows added by monitors."""
    scores = materialize(update_scores(store, store.live_table(STORE_SCORES)))
    appended_dfs = (
        table.read(
            [load for load in table.versions() if load.label.startswith(_LABEL_PREFIX)]
        )
        for table in (store.complaints, store.recalls)
    )
    new_counts = aggregate_combined_totals(*appended_dfs, VEHICLE_KEY).toDF(
        *VEHICLE_KEY, "new_complaints", "new_recalls"
    )
    alert_state = store.alert_state.read().where(F.col("alert_name") == rule.name)
    alert_vehicles = build_alert_payload(scores, rule).select(
        *alias_columns(DISPLAY_VEHICLE_KEY, VEHICLE_KEY),
        F.col("position").alias("alert_position"),
        alert_state.select("last_payload_hash").scalar().alias("payload_hash"),
    )
    return (
        scores.join(new_counts, list(VEHICLE_KEY), "left")
        .select(*scores.columns, or_zero("new_complaints"), or_zero("new_recalls"))
        .join(alert_vehicles, list(VEHICLE_KEY), "left")
    )
