"""Defect signals from recent complaints, and a backtest of the risk tiers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recallgap.operators import history, signals
from recallgap.sources.tables import read_table, read_tables

# Default 12-month window for recent complaints.
FIRST_RECENT_DAY = date(2024, 7, 1)
LAST_RECENT_DAY = date(2025, 6, 30)


def emerging_defects(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RECENT_DAY,
    last: date = LAST_RECENT_DAY,
) -> DataFrame:
    """Flag vehicle systems with a disproportionate share of recent complaints versus the fleet."""
    return signals.emerging_defects(
        read_table(spark, data_dir, "complaints"), first, last
    )


def investigation_priorities(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RECENT_DAY,
    last: date = LAST_RECENT_DAY,
) -> DataFrame:
    """Rank scored vehicles by the volume and severity of their recent complaints."""
    tables = read_tables(spark, data_dir, "complaints", "recalls")
    return signals.investigation_priorities(*tables, first, last)


def risk_tier_backtest(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2020, 3, 31),
    last: date = date(2024, 6, 30),
) -> DataFrame:
    """Backtest each quarter-end tier against the following year's severe complaints and recalls."""
    tables = read_tables(spark, data_dir, "complaints", "recalls")
    return history.backtest_tiers(*tables, history.quarter_end_calendar(first, last))
