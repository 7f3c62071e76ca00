"""DuckDB SQL equivalents of the `exports` plans. The write/read round trip must be lossless."""

from recallgap.plans.components_sql import COMPONENT_ANALYSIS
from recallgap.plans.dry_runs_sql import new_recalls_cte
from recallgap.plans.risk_sql import VEHICLE_RISK_SCORES
from recallgap.plans.shared_sql import LISTED_IDS_CTE, json_integer_sql

EXPORT_RISK_SCORES_CSV = VEHICLE_RISK_SCORES

EXPORT_COMPONENT_ANALYSIS_CSV = COMPONENT_ANALYSIS

EXPORT_NEW_RECALLS_JSON = f"""
WITH {LISTED_IDS_CTE}, {new_recalls_cte()}
SELECT campno AS campaign_number, item ->> '$.Make' AS make, item ->> '$.Model' AS model,
    item ->> '$.ModelYear' AS model_year, item ->> '$.Component' AS component,
    item ->> '$.Summary' AS summary, item ->> '$.ReportReceivedDate' AS report_received_date,
    {json_integer_sql("PotentialUnitsAffected", absent="NULL")} AS units_affected
FROM new_recalls"""
