"""Risk scoring to identify vehicles with many complaints but few or no recalls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recallgap import rules
from recallgap.operators import alerts, history, risk
from recallgap.sources.tables import read_tables

# Default date range for replaying the weekly alert. Both dates are Mondays.
FIRST_REPLAY = date(2020, 1, 6)
LAST_REPLAY = date(2025, 12, 29)


def _read_complaints_and_recalls(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "complaints", "recalls")


def vehicle_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints and recall campaigns per vehicle for model years 2010 to 2025."""
    return risk.vehicle_risk_summary(*_read_complaints_and_recalls(spark, data_dir))


def vehicle_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complaints per recall and risk tier for recent vehicles with over 50 complaints."""
    return risk.vehicle_risk_scores(*_read_complaints_and_recalls(spark, data_dir))


def bootstrap_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vehicles of model years 2010 to 2025 using the bootstrap snapshot's tier scheme."""
    return risk.bootstrap_risk_scores(vehicle_risk_summary(spark, data_dir))


def zero_recall_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vehicles in the bootstrap snapshot that have no recalls, regardless of tier."""
    return risk.zero_recall_vehicles(bootstrap_risk_scores(spark, data_dir))


def documented_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent vehicles using the documented ratio thresholds instead of the weekly tiers."""
    tables = _read_complaints_and_recalls(spark, data_dir)
    return risk.vehicle_risk_scores(*tables, scheme=rules.documented_tier)


def tier_scheme_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the three tier schemes classify the same vehicles."""
    return risk.compare_tier_schemes(vehicle_risk_scores(spark, data_dir))


def incident_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag vehicles that would drop a tier if complaints were deduplicated by incident."""
    return risk.incident_risk_scores(*_read_complaints_and_recalls(spark, data_dir))


def risk_score_history(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2020, 3, 31),
    last: date = date(2025, 6, 30),
) -> DataFrame:
    """Compute each vehicle's risk score as of every quarter end."""
    tables = _read_complaints_and_recalls(spark, data_dir)
    return history.risk_score_history(
        *tables, history.quarter_end_calendar(first, last)
    )


def risk_changes(
    spark: SparkSession, data_dir: str, since: date = date(2024, 12, 31)
) -> DataFrame:
    """Return vehicles whose risk has increased materially since the given date."""
    tables = _read_complaints_and_recalls(spark, data_dir)
    return history.risk_changes(history.compare_with_date(*tables, since))


def alert_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert payload from the current vehicle risk scores."""
    return alerts.build_alert_payload(vehicle_risk_scores(spark, data_dir))


def alert_history(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_REPLAY,
    last: date = LAST_REPLAY,
) -> DataFrame:
    """Replay the weekly alert over historical data, flagging the Mondays it would have fired."""
    tables = _read_complaints_and_recalls(spark, data_dir)
    return history.alert_history(*tables, history.weekly_calendar(first, last))


def alert_follow_up(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_REPLAY,
    last: date = LAST_REPLAY,
) -> DataFrame:
    """Report whether, and how soon, vehicles flagged by the weekly alert were recalled."""
    tables = _read_complaints_and_recalls(spark, data_dir)
    return history.alert_follow_up(*tables, history.weekly_calendar(first, last))
