"""Plans for the dashboard pages, served from published summary tables when available."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recallgap import rules
from recallgap.jobs.refresh import SUMMARY_TABLES
from recallgap.operators import dashboard, state
from recallgap.operators.targets import get_high_volume_vehicles
from recallgap.sources.store import Store
from recallgap.sources.tables import read_table, read_tables


def summary_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the latest published version of a summary table, or compute it if none exists."""
    summaries = Store(spark, data_dir).summaries
    if latest_version := summaries.latest():
        return summaries.read(name, latest_version)
    operator, input_tables = SUMMARY_TABLES[name]
    return operator(*read_tables(spark, data_dir, *input_tables))


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs for the overview page."""
    tables = read_tables(spark, data_dir, "complaints", "recalls")
    scores = summary_table(spark, data_dir, "vehicle_risk_scores")
    return dashboard.overview_metrics(*tables, scores)


def ratio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored vehicles that have recalls by complaints per recall."""
    return dashboard.ratio_ranking(
        summary_table(spark, data_dir, "vehicle_risk_scores")
    )


def zero_recall_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-risk vehicles without any recall, ranked by complaints."""
    return dashboard.zero_recall_watchlist(
        summary_table(spark, data_dir, "vehicle_risk_scores")
    )


def list_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the makes available in the vehicle filter."""
    if Store(spark, data_dir).summaries.latest():
        scored_vehicles = summary_table(spark, data_dir, "vehicle_risk_scores")
    else:
        scored_vehicles = get_high_volume_vehicles(
            read_table(spark, data_dir, "complaints"), rules.SCORED_VEHICLE_SCOPE
        )
    return dashboard.list_makes(scored_vehicles)


def vehicles_by_make(
    spark: SparkSession,
    data_dir: str,
    makes: Sequence[str] | None = None,
    models: Sequence[str] | None = None,
    years: Sequence[str] | None = None,
) -> DataFrame:
    """Filter scored vehicles by make, model and year, defaulting to the first five makes."""
    scores = summary_table(spark, data_dir, "vehicle_risk_scores")
    return dashboard.vehicles_by_make(scores, makes, models, years)


def most_recalled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vehicles by recall count."""
    return dashboard.rank_most_recalled(
        summary_table(spark, data_dir, "top_recalled_vehicles")
    )


def repeat_offender_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List models with persistently high complaint counts, worst first."""
    return dashboard.list_repeat_offenders(
        summary_table(spark, data_dir, "repeat_offenders")
    )


def cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank components by estimated cost, flagging the top 15 for the chart."""
    return dashboard.rank_components_by_cost(
        summary_table(spark, data_dir, "component_cost_impact")
    )


def component_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 components by complaint count, with their cumulative percentage."""
    return dashboard.compute_component_pareto(
        summary_table(spark, data_dir, "component_analysis")
    )


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot yearly complaints, crashes and fires to long format for a line chart."""
    return dashboard.trend_series(summary_table(spark, data_dir, "yearly_trends"))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last recall fetch time and the total number of recalls loaded."""
    return state.get_data_freshness(read_table(spark, data_dir, "etl_state"))
