"""Critical-vehicle alert job. Alerts are written to an outbox table for a mailer to consume."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.operators.alerts import AlertRule, build_alert_if_changed
from recallgap.operators.state import upsert
from recallgap.sources.store import Store
from recallgap.sources.versions import AppendResult


def _save_alert_state(store: Store, alert: DataFrame) -> None:
    state_update = alert.select(
        "alert_name",
        F.col("payload_hash").alias("last_payload_hash"),
        F.col("created_at").alias("updated_at"),
    )
    store.alert_state.publish(
        upsert(store.alert_state.read(), state_update, "alert_name"), "alert"
    )


def _recover_alert_state(store: Store) -> None:
    """Save the latest alert's hash if the state still holds the previous hash."""
    latest_version = store.alert_outbox.latest()
    if latest_version is None:
        return
    unrecorded_alerts = (
        store.alert_outbox.read([latest_version])
        .join(store.alert_state.read(), "alert_name", "left")
        .where(F.col("previous_hash").eqNullSafe(F.col("last_payload_hash")))
    )
    if not unrecorded_alerts.isEmpty():
        _save_alert_state(store, unrecorded_alerts)


def enqueue_alert(
    store: Store, scores: DataFrame, run_time: datetime, rule: AlertRule = AlertRule()
) -> AppendResult:
    """Append an alert to the outbox if its payload is non-empty and has changed.

    The hash is saved after the outbox row. If a run fails between the two writes, the next run
    recovers the hash first, so alerts are neither lost nor duplicated.
    """
    _recover_alert_state(store)
    alert = build_alert_if_changed(scores, store.alert_state.read(), run_time, rule)
    result = store.alert_outbox.append(alert, "alert")
    if result.inserted:
        _save_alert_state(store, result.rows)
    return result
