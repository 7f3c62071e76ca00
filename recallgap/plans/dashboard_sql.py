"""DuckDB SQL reference queries for the `dashboard` plans."""

from recallgap.plans.components_sql import (
    ORDER_BY_COMPLAINTS,
    ORDER_BY_COST,
    COMPONENT_ANALYSIS,
    COMPONENT_COST_IMPACT,
)
from recallgap.plans.recalls_sql import TOP_RECALLED_VEHICLES
from recallgap.plans.shared_sql import (
    ROUNDED_RATIO,
    SCORED_CTE,
    VEHICLE_KEY,
    weekly_tier_sql,
)
from recallgap.plans.trends_sql import (
    OFFENDER_POSITION,
    REPEAT_OFFENDERS,
    YEARLY_TRENDS,
)

_DISPLAY_COLUMNS = 'maketxt AS make, modeltxt AS model, yeartxt AS "year"'

OVERVIEW_METRICS = f"""
WITH {SCORED_CTE}
SELECT (SELECT count(*) FROM recalls) AS total_recalls,
    (SELECT count(*) FROM complaints) AS total_complaints, count(*) AS vehicles_tracked,
    count(*) FILTER ({weekly_tier_sql()} IN ('HIGH', 'CRITICAL')) AS high_risk_vehicles,
    count(*) FILTER (r = 0 AND c > 200) AS zero_recall_high_risk
FROM scored"""

RATIO_RANKING = f"""
WITH {SCORED_CTE}
SELECT row_number() OVER (ORDER BY {ROUNDED_RATIO} DESC, {VEHICLE_KEY}) AS "position", {_DISPLAY_COLUMNS},
    c AS total_complaints, r AS total_recalls, {ROUNDED_RATIO}::DOUBLE AS risk_ratio,
    {weekly_tier_sql()} AS risk_category
FROM scored WHERE r > 0"""

ZERO_RECALL_WATCHLIST = f"""
WITH {SCORED_CTE}
SELECT row_number() OVER (ORDER BY c DESC, {VEHICLE_KEY}) AS "position", {_DISPLAY_COLUMNS},
    c AS total_complaints, {weekly_tier_sql()} AS risk_category
FROM scored WHERE r = 0 AND c > 200"""

LIST_MAKES = f"""
WITH {SCORED_CTE}
SELECT row_number() OVER (ORDER BY maketxt) AS "position", maketxt FROM scored GROUP BY maketxt"""

VEHICLES_BY_MAKE = f"""
WITH {SCORED_CTE}
SELECT row_number() OVER (ORDER BY c DESC, {VEHICLE_KEY}) AS "position", {_DISPLAY_COLUMNS},
    c AS total_complaints, r AS total_recalls, {weekly_tier_sql()} AS risk_category
FROM (SELECT * FROM scored QUALIFY dense_rank() OVER (ORDER BY maketxt) <= 5)"""

MOST_RECALLED = f"""
SELECT row_number() OVER (ORDER BY recall_count DESC, {VEHICLE_KEY})::INT AS "position", {_DISPLAY_COLUMNS},
    recall_count, total_units_affected
FROM ({TOP_RECALLED_VEHICLES}) QUALIFY "position" <= 20"""

REPEAT_OFFENDER_LIST = f"""
SELECT {OFFENDER_POSITION}, maketxt AS make, modeltxt AS model, years_in_top10, total_complaints,
    problem_years
FROM ({REPEAT_OFFENDERS})"""

COST_RANKING = f"""
SELECT row_number() OVER ({ORDER_BY_COST})::INT AS "position", compdesc AS component,
    * EXCLUDE (compdesc), "position" <= 15 AS in_chart
FROM ({COMPONENT_COST_IMPACT})"""

COMPONENT_PARETO = f"""
SELECT row_number() OVER ({ORDER_BY_COMPLAINTS})::INT AS "position", compdesc AS component,
    total_complaints, crash_related, fire_related, total_injuries,
    100 * sum(total_complaints) OVER ({ORDER_BY_COMPLAINTS}) / sum(total_complaints) OVER ()
        AS cumulative_pct
FROM (SELECT * FROM ({COMPONENT_ANALYSIS}) {ORDER_BY_COMPLAINTS} LIMIT 20)"""

TREND_SERIES = f"""
SELECT "year", unnest(['total_complaints', 'crashes', 'fires']) AS "variable",
    unnest([total_complaints, crashes, fires]) AS "value"
FROM ({YEARLY_TRENDS})"""

DATA_FRESHNESS = """
SELECT * FROM etl_state WHERE state_key IN ('last_recall_fetch', 'total_recalls_loaded')"""
