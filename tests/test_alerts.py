"""Tests for alert payloads, trigger conditions and detection of risk increases."""

import hashlib

import pytest

from recallgap.jobs.alert import enqueue_alert
from recallgap.operators import alerts, history, risk
from tests.support import RUN_TIME, sorted_rows, make_summary_df, table

HIGH_RISK_ROWS = [
    ("ALFA", "TWO", "2021", 500, 0),
    ("ALFA", "ONE", "2021", 501, 0),
    ("BRAVO", "VAN", "2022", 200, 2),
    ("BRAVO", "T-100", "2020", 343, 2),
]
BELOW_THRESHOLD_ROWS = [
    ("CHARLIE", "A", "2020", 2499, 25),
    ("CHARLIE", "B", "2020", 200, 0),
]


def make_scores_df(spark, rows):
    return risk.score(make_summary_df(spark, rows))


def test_payload_hash_covers_row_order_and_value_formatting(spark):
    serialized_payload = (
        "ALFA-ONE-2021-501-ZERO_RECALL|ALFA-TWO-2021-500-ZERO_RECALL"
        "|BRAVO-T-100-2020-171.5-RATIO_RISK|BRAVO-VAN-2022-100.0-RATIO_RISK"
    )
    for num_partitions in (1, 5):
        scores_df = make_scores_df(
            spark, HIGH_RISK_ROWS + BELOW_THRESHOLD_ROWS
        ).repartition(num_partitions)
        fingerprint_df = alerts.compute_alert_fingerprint(
            alerts.build_alert_payload(scores_df)
        )
        assert (
            fingerprint_df.first()["payload_hash"]
            == hashlib.sha256(serialized_payload.encode()).hexdigest()
        )


def test_payload_limits_rows_per_alert_type_and_breaks_ties_by_name(spark):
    rows = [("Z", f"{n:02}", "2020", 300, 0) for n in range(8)]
    rows += [("R", f"{n:02}", "2020", 100_000 + n, 1000) for n in range(12)]
    payload = sorted_rows(
        alerts.build_alert_payload(make_scores_df(spark, rows)),
        "position",
        "make",
        "model",
    )
    assert payload[:5] == [(n + 1, "Z", f"{n:02}") for n in range(5)]
    assert payload[5:] == [(n + 6, "R", f"{n:02}") for n in range(10)]


def test_message_has_a_section_for_each_alert_type_present(spark):
    def build_message_lines(rows):
        alert_df = alerts.build_alert_if_changed(
            make_scores_df(spark, rows), table(spark, "alert_state"), RUN_TIME
        )
        return alert_df.first()["message"].splitlines()

    assert build_message_lines(HIGH_RISK_ROWS[1:3]) == [
        "Vehicle safety alert, 2026-01-05 03:30 UTC",
        "",
        "High-risk vehicles without any recall",
        "  1. 2021 ALFA ONE: 501 complaints",
        "",
        "Vehicles with far more complaints than recalls",
        "  2. 2022 BRAVO VAN: 100.0 complaints for each recall",
    ]
    assert (
        len(build_message_lines(HIGH_RISK_ROWS[:1]))
        == len(build_message_lines(HIGH_RISK_ROWS[2:3]))
        == 4
    )


def test_alerts_only_on_changed_payload_and_empty_payload_preserves_state(spark, store):
    store.alert_state.publish(
        table(spark, "alert_state", [("other", "kept", None)]), "test"
    )
    original = HIGH_RISK_ROWS
    changed = HIGH_RISK_ROWS[1:]
    empty = BELOW_THRESHOLD_ROWS
    inserted_counts = [
        enqueue_alert(store, make_scores_df(spark, rows), RUN_TIME).inserted
        for rows in (original, original, empty, original, changed, original)
    ]
    assert inserted_counts == [1, 0, 0, 0, 1, 1]
    latest_alert = store.alert_outbox.read([store.alert_outbox.latest()]).first()
    assert sorted_rows(store.alert_state.read()) == [
        ("critical_vehicle_risk", latest_alert["payload_hash"], RUN_TIME),
        ("other", "kept", None),
    ]


@pytest.mark.parametrize("failing", ["alert_outbox", "alert_state"])
def test_alert_is_enqueued_exactly_once_after_crash(
    spark, store, crash_before_commit, failing
):
    crash_before_commit(getattr(store, failing))
    with pytest.raises(RuntimeError, match="simulated crash"):
        enqueue_alert(store, make_scores_df(spark, HIGH_RISK_ROWS), RUN_TIME)
    assert store.alert_state.read().isEmpty()

    enqueue_alert(store, make_scores_df(spark, HIGH_RISK_ROWS), RUN_TIME)
    outbox_hashes = sorted_rows(store.alert_outbox.read(), "payload_hash")
    assert len(outbox_hashes) == 1
    assert sorted_rows(store.alert_state.read(), "last_payload_hash") == outbox_hashes


def test_detects_risk_increases_between_snapshots(spark):
    # model: ((previous complaints, previous recalls), (current complaints, current recalls))
    counts = {
        "surge": ((10, 0), (60, 0)),
        "small surge": ((11, 0), (60, 0)),
        "jump": ((61, 3), (121, 3)),
        "small jump": ((61, 3), (120, 3)),
        "left low": ((60, 6), (61, 6)),
        "was not scored": ((50, 6), (61, 6)),
    }
    previous, current = (
        [("M", model, "2020", *pair[snapshot_index]) for model, pair in counts.items()]
        for snapshot_index in (0, 1)
    )
    comparison_df = history.compare_snapshots(
        make_summary_df(spark, previous),
        make_summary_df(spark, [*current, ("M", "new", "2020", 51, 0)]),
    )
    flag_columns = ("complaint_surge", "ratio_jump", "left_low")
    assert sorted_rows(
        history.risk_changes(comparison_df), "modeltxt", *flag_columns
    ) == [
        ("jump", False, True, False),
        ("left low", False, False, True),
        ("new", True, False, False),
        ("surge", True, False, False),
    ]
