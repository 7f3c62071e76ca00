"""Alerts for the highest-risk vehicles, raised only when the vehicles or their metrics change."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallgap.frames.columns import alias_columns
from recallgap.frames.ranking import descending_order, top
from recallgap.functions.dates import to_naive_utc, utc_literal
from recallgap.operators.risk import has_no_recall, is_high_risk, rounded_ratio
from recallgap.schemas import (
    ALERT_OUTBOX,
    ALERT_PAYLOAD,
    DISPLAY_VEHICLE_KEY,
    VEHICLE_KEY,
)

ZERO_RECALL = "ZERO_RECALL"
RATIO_RISK = "RATIO_RISK"

# Maps each alert category to its section heading and value unit.
_MESSAGE_SECTIONS = {
    ZERO_RECALL: ("High-risk vehicles without any recall", "complaints"),
    RATIO_RISK: (
        "Vehicles with far more complaints than recalls",
        "complaints for each recall",
    ),
}


@dataclass(frozen=True)
class AlertRule:
    """Alert configuration: state table key, vehicle limit per category and minimum ratio."""

    name: str = "critical_vehicle_risk"
    zero_recall_vehicles: int = 5
    ratio_vehicles: int = 10
    min_ratio: int = 100


def _entries(
    ranked: DataFrame, value_col: str, category: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build payload rows, casting values to string so a union cannot add decimals to counts."""
    return ranked.select(
        *group_cols,
        "position",
        *alias_columns(VEHICLE_KEY, DISPLAY_VEHICLE_KEY),
        F.col(value_col).cast("string").alias("value"),
        F.lit(category).alias("category"),
    )


def select_zero_recall_alerts(
    scores: DataFrame, rule: AlertRule = AlertRule(), group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top high-risk vehicles with no recalls, ranked by complaint count."""
    candidates = scores.where(has_no_recall() & is_high_risk())
    sort_order = descending_order("total_complaints", *VEHICLE_KEY)
    ranked = top(candidates, rule.zero_recall_vehicles, sort_order, group_cols)
    return _entries(ranked, "total_complaints", ZERO_RECALL, group_cols)


def select_ratio_alerts(
    scores: DataFrame, rule: AlertRule = AlertRule(), group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top vehicles by complaint-to-recall ratio.

    The exact ratio is checked against `rule.min_ratio`; the rounded ratio is used for ranking.
    """
    meets_min_ratio = F.col("total_complaints") >= rule.min_ratio * F.col(
        "total_recalls"
    )
    candidates = scores.where(~has_no_recall() & meets_min_ratio).withColumn(
        "shown", rounded_ratio()
    )
    ranked = top(
        candidates,
        rule.ratio_vehicles,
        descending_order("shown", *VEHICLE_KEY),
        group_cols,
    )
    return _entries(ranked, "shown", RATIO_RISK, group_cols)


def build_alert_payload(
    scores: DataFrame, rule: AlertRule = AlertRule(), group_cols: Sequence[str] = ()
) -> DataFrame:
    """Combine zero-recall and ratio alerts, in that order, into a sequentially numbered payload.

    If `scores` holds multiple snapshots, pass `group_cols` to build one payload per snapshot.
    """
    entries = select_zero_recall_alerts(scores, rule, group_cols).unionByName(
        select_ratio_alerts(scores, rule, group_cols)
    )
    position_window = Window.partitionBy(*group_cols).orderBy(
        F.col("category") != ZERO_RECALL, "position"
    )
    return entries.withColumn("position", F.row_number().over(position_window))


def compute_alert_fingerprint(
    payload: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty payload, with a sorted `payload` array and its `payload_hash`.

    The hash is the SHA-256 of the entries, with fields joined by '-' and entries joined by '|'.
    """
    entries = F.sort_array(F.collect_list(F.struct(*ALERT_PAYLOAD.names)))
    hashed_fields = (*DISPLAY_VEHICLE_KEY, "value", "category")
    serialized = F.transform(
        "payload", lambda e: F.concat_ws("-", *(e[name] for name in hashed_fields))
    )
    return (
        payload.groupBy(*group_cols)
        .agg(entries.alias("payload"))
        .where(F.size("payload") > 0)
        .withColumn("payload_hash", F.sha2(F.array_join(serialized, "|"), 256))
    )


def _filter_payload_entries(category: str) -> Column:
    return F.filter("payload", lambda entry: entry["category"] == category)


def _format_section(category: str) -> Column:
    heading, unit = _MESSAGE_SECTIONS[category]
    fields = ("position", "year", "make", "model", "value")
    lines = F.transform(
        _filter_payload_entries(category),
        lambda entry: F.format_string(
            f"%3d. %s %s %s: %s {unit}", *(entry[f] for f in fields)
        ),
    )
    return F.when(F.size(lines) > 0, F.concat_ws("\n", F.lit(heading), lines))


def build_alert_if_changed(
    scores: DataFrame,
    alert_state: DataFrame,
    run_time: datetime,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Build the outbox row, or no rows if the payload is empty or matches the last one sent."""
    last_sent_hash = alert_state.where(F.col("alert_name") == rule.name).select(
        "last_payload_hash"
    )
    title = f"Vehicle safety alert, {to_naive_utc(run_time):%Y-%m-%d %H:%M} UTC"
    return (
        compute_alert_fingerprint(build_alert_payload(scores, rule))
        .withColumns(
            {
                "alert_name": F.lit(rule.name),
                "previous_hash": last_sent_hash.scalar(),
                "zero_recall_vehicles": F.size(
                    _filter_payload_entries(ZERO_RECALL)
                ).cast("long"),
                "ratio_vehicles": F.size(_filter_payload_entries(RATIO_RISK)).cast(
                    "long"
                ),
                "created_at": utc_literal(run_time),
                "message": F.concat_ws(
                    "\n\n", F.lit(title), *map(_format_section, _MESSAGE_SECTIONS)
                ),
            }
        )
        .where(~F.col("payload_hash").eqNullSafe(F.col("previous_hash")))
        .select(*ALERT_OUTBOX.names)
    )
