"""Sort orders for displaying and exporting results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.schemas import VEHICLE_KEY

# Leading sort keys for results without a `position` column. A "-" prefix means descending.
_SORT_ORDERS = {
    "yearly_trends": "year",
    "trend_series": "year",
    "complaint_trends": "-complaint_year -complaint_quarter",
    "complaint_velocity": "-month_start -complaint_count",
    "severity_trends": "maketxt model_year",
    "repeat_offenders": "-years_in_top10 -total_complaints",
    "component_cost_impact": "-estimated_cost",
    "top_recalled_vehicles": "-recall_count",
    "recall_response_time": "-recall_date",
    "complaints_around_recalls": "-recall_date",
    "recall_effectiveness": "-recall_date",
    "repeat_recalls": "-complaints_between",
    "make_responsiveness": "-unanswered_complaints",
    "recall_likelihood": "-recall_probability",
    "narrative_urgency": "-urgency",
    "risk_score_history": "-as_of -total_complaints",
    "emerging_defects": "-is_emerging -system_complaints",
    "investigation_priorities": "priority -recent_complaints",
}


def get_sort_order(name: str, df: DataFrame) -> list[Column]:
    """Return a result's declared sort order, defaulting to `position` or descending complaint count.

    Nulls come first in descending keys. Ties are broken by vehicle, component and then the
    remaining columns.
    """
    default_keys = [
        key
        for key in ("position", "-total_complaints")
        if key.lstrip("-") in df.columns
    ]
    leading_keys = _SORT_ORDERS[name].split() if name in _SORT_ORDERS else default_keys
    if "table_name" in df.columns:
        leading_keys = ["table_name", *leading_keys]
    tiebreakers = [
        column
        for column in (*VEHICLE_KEY, "compdesc")
        if column in df.columns and leading_keys
    ]
    return [
        F.desc_nulls_first(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in dict.fromkeys([*leading_keys, *tiebreakers, *df.columns])
    ]
