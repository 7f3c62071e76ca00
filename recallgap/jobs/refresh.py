"""Job that rebuilds the six summary tables used by the dashboard and the alert."""

from pyspark.sql import DataFrame

from recallgap.jobs.rollup import update_totals
from recallgap.operators.components import component_analysis, component_cost_impact
from recallgap.operators.offenders import repeat_offenders
from recallgap.operators.recalls import top_recalled_vehicles
from recallgap.operators.risk import vehicle_risk_scores
from recallgap.operators.trends import yearly_trends
from recallgap.sources.store import Store

# Maps each summary table to its operator and input base tables.
SUMMARY_TABLES = {
    "vehicle_risk_scores": (vehicle_risk_scores, ("complaints", "recalls")),
    "component_analysis": (component_analysis, ("complaints",)),
    "yearly_trends": (yearly_trends, ("complaints",)),
    "top_recalled_vehicles": (top_recalled_vehicles, ("recalls",)),
    "repeat_offenders": (repeat_offenders, ("complaints",)),
    "component_cost_impact": (component_cost_impact, ("complaints",)),
}


def refresh_summaries(store: Store) -> dict[str, DataFrame]:
    """Rebuild all summary tables, publish them together, and return the published tables.

    Summaries use the stored complaint totals, so only new complaints are scanned, and only once.
    """
    base_tables = {"complaints": update_totals(store), "recalls": store.recalls.read()}
    summaries = {
        name: operator(*(base_tables[table] for table in inputs))
        for name, (operator, inputs) in SUMMARY_TABLES.items()
    }
    return store.summaries.publish(summaries, "refresh")
