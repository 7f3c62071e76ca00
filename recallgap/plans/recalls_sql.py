"""DuckDB SQL equivalents of the `recalls` plans."""

from recallgap.plans.feeds_sql import RECALL_TARGETS
from recallgap.plans.shared_sql import (
    IS_VALID_VEHICLE,
    RECALL_RECORDS_CTE,
    IS_RECENT_MODEL_YEAR,
    SCORED_CTE,
    IS_SEVERE,
    VEHICLE_KEY,
    parse_date_sql,
    system,
    weekly_tier_sql,
)

_DATED_CTE = f"""
filed AS (
    SELECT {VEHICLE_KEY}, injured, {IS_SEVERE} AS severe, {system("compdesc")} AS system_name,
        {parse_date_sql("ldate")} AS day
    FROM complaints
),
issued AS (
    SELECT campno, {VEHICLE_KEY}, {system("compname")} AS system_name,
        {parse_date_sql("rcdate")} AS recall_date
    FROM recalls
)"""

_REQUESTED_VEHICLE_COLUMNS = "make AS maketxt, model AS modeltxt, model_year AS yeartxt"

TOP_RECALLED_VEHICLES = f"""
SELECT {VEHICLE_KEY}, count(*) AS recall_count, sum(potaff)::BIGINT AS total_units_affected
FROM recalls WHERE {IS_RECENT_MODEL_YEAR} GROUP BY ALL HAVING recall_count > 1
ORDER BY recall_count DESC, {VEHICLE_KEY} LIMIT 100"""

UNRECALLED_DEFECTS = f"""
WITH {_DATED_CTE},
defects AS (
    SELECT {VEHICLE_KEY}, system_name, count(*) AS total_complaints,
        count(*) FILTER (severe) AS severe_complaints
    FROM filed ANTI JOIN issued USING ({VEHICLE_KEY}, system_name)
    WHERE yeartxt BETWEEN '2010' AND '2025' AND {IS_VALID_VEHICLE} AND system_name IS NOT NULL
    GROUP BY ALL HAVING count(*) > 50
)
SELECT defects.*, count(campno) AS other_recalls
FROM defects LEFT JOIN recalls USING ({VEHICLE_KEY}) GROUP BY ALL"""

RECALL_RESPONSE_TIME = f"""
WITH {_DATED_CTE}
SELECT campno, system_name, recall_date, count(*) FILTER (day <= recall_date) AS prior_complaints,
    coalesce(sum(injured) FILTER (day <= recall_date), 0)::BIGINT AS prior_injuries,
    min(day) FILTER (day <= recall_date) AS first_complaint_date,
    (recall_date - first_complaint_date)::INT AS days_to_recall
FROM issued LEFT JOIN filed USING ({VEHICLE_KEY}, system_name)
WHERE recall_date IS NOT NULL AND system_name IS NOT NULL
GROUP BY campno, system_name, recall_date"""

COMPLAINTS_AROUND_RECALLS = f"""
WITH {_DATED_CTE}
SELECT campno, recall_date,
    count(*) FILTER (recall_date - day BETWEEN 1 AND 180) AS complaints_before,
    count(*) FILTER (day - recall_date BETWEEN 0 AND 179) AS complaints_after,
    complaints_after / nullif(complaints_before, 0) AS after_ratio
FROM issued LEFT JOIN filed USING ({VEHICLE_KEY})
WHERE recall_date IS NOT NULL GROUP BY campno, recall_date"""

REPEAT_RECALLS = f"""
WITH {_DATED_CTE},
repeated AS (
    SELECT later.*, max(earlier.recall_date) AS previous_recall_date
    FROM issued later JOIN issued earlier USING ({VEHICLE_KEY}, system_name)
    WHERE earlier.recall_date < later.recall_date GROUP BY ALL
)
SELECT repeated.*,
    count(*) FILTER (day >= previous_recall_date AND day < recall_date) AS complaints_between,
    count(*) FILTER (day >= previous_recall_date AND day < recall_date AND severe)
        AS severe_between,
    (recall_date - previous_recall_date)::INT AS days_between
FROM repeated LEFT JOIN filed USING ({VEHICLE_KEY}, system_name) GROUP BY ALL"""

MAKE_RESPONSIVENESS = f"""
WITH {_DATED_CTE},
defects AS (
    SELECT {VEHICLE_KEY}, system_name, count(*) AS n, min(day) AS since FROM filed
    WHERE yeartxt BETWEEN '2010' AND '2025' AND {IS_VALID_VEHICLE} AND system_name IS NOT NULL
    GROUP BY ALL HAVING n > 50
),
answered AS (
    SELECT defects.*, count(campno) > 0 AS recalled, min(recall_date - since) AS wait
    FROM defects LEFT JOIN issued USING ({VEHICLE_KEY}, system_name) GROUP BY ALL
)
SELECT maketxt, count(*) AS defects, count(*) FILTER (recalled) AS recalled_defects,
    recalled_defects / count(*) AS recalled_share,
    sum(if(recalled, 0, n))::BIGINT AS unanswered_complaints,
    sum(if(wait < 0, 0, wait)) / count(wait) AS mean_days_to_recall
FROM answered GROUP BY maketxt"""

TARGET_RECALL_HISTORY = f"""
SELECT {VEHICLE_KEY}, recall_year, count(*) AS campaigns, sum(potaff)::BIGINT AS units_affected,
    sum(count(*)) OVER (PARTITION BY {VEHICLE_KEY} ORDER BY recall_year)::BIGINT AS campaigns_so_far
FROM (SELECT *, year({parse_date_sql("rcdate")})::INT AS recall_year FROM recalls)
JOIN ({RECALL_TARGETS}) ON maketxt = make AND modeltxt = model AND yeartxt = "year"
WHERE recall_year IS NOT NULL GROUP BY {VEHICLE_KEY}, recall_year"""

RECALL_CAMPAIGN_VEHICLES = f"""
WITH {RECALL_RECORDS_CTE}
SELECT campno, {VEHICLE_KEY}, bool_or(response_id IS NULL) AS is_stored,
    min(response_id) AS first_response_id
FROM (
    SELECT campno, {VEHICLE_KEY}, response_id FROM recall_records
    UNION ALL SELECT campno, {VEHICLE_KEY}, NULL FROM recalls
) GROUP BY ALL"""

RISK_SCORES_ALL_CAMPAIGNS = f"""
WITH {SCORED_CTE}, {RECALL_RECORDS_CTE},
credited AS (
    SELECT {VEHICLE_KEY}, c, r, count(campno) AS n
    FROM scored LEFT JOIN (
        SELECT campno, {_REQUESTED_VEHICLE_COLUMNS} FROM recall_records UNION SELECT campno, {VEHICLE_KEY} FROM recalls
    ) USING ({VEHICLE_KEY}) GROUP BY ALL
)
SELECT {VEHICLE_KEY}, c AS total_complaints, r AS stored_recalls, n AS total_recalls,
    c / nullif(n, 0) AS risk_ratio, {weekly_tier_sql("n")} AS risk_category,
    r = 0 AND n > 0 AS false_zero
FROM credited"""

ZERO_RECALL_EVIDENCE = f"""
WITH {SCORED_CTE}, {RECALL_RECORDS_CTE}
SELECT {VEHICLE_KEY}, c AS total_complaints, count(response_id) AS tries,
    max(fetched_at) FILTER (listed IS NOT NULL) AS last_success_at,
    CASE WHEN tries = 0 THEN 'NEVER_ASKED' WHEN count(listed) = 0 THEN 'LOOKUP_FAILED'
        WHEN sum(listed) > 0 THEN 'RECALLS_LISTED' ELSE 'NONE_LISTED' END AS evidence
FROM scored
LEFT JOIN (SELECT {_REQUESTED_VEHICLE_COLUMNS}, response_id, fetched_at, listed FROM recall_answers)
    USING ({VEHICLE_KEY})
WHERE r = 0 GROUP BY {VEHICLE_KEY}, c"""

RECALL_VEHICLE_FAMILIES = f"""
WITH RECURSIVE {RECALL_RECORDS_CTE},
ties AS (SELECT DISTINCT campno, [make, model, model_year] AS vehicle FROM recall_records),
links AS (SELECT DISTINCT a.vehicle AS a, b.vehicle AS b FROM ties a JOIN ties b USING (campno)),
reach AS (
    SELECT a AS origin, b AS reached FROM links
    UNION SELECT origin, b FROM reach JOIN links ON a = reached
),
members AS (SELECT origin AS vehicle, min(reached) AS head FROM reach GROUP BY origin),
sizes AS (
    SELECT head, count(DISTINCT vehicle) AS family_vehicles,
        count(DISTINCT campno) AS family_campaigns
    FROM members JOIN ties USING (vehicle) GROUP BY head
)
SELECT vehicle[1] AS make, vehicle[2] AS model, vehicle[3] AS model_year, head[1] AS family_make,
    head[2] AS family_model, head[3] AS family_year, family_vehicles, family_campaigns
FROM members JOIN sizes USING (head)"""

RECALL_EFFECTIVENESS = f"""
WITH counts AS (
    SELECT campno, system_name, recall_date,
        count(*) FILTER (about = system_name AND recall_date - filed BETWEEN 1 AND 180)
            AS system_before,
        count(*) FILTER (about = system_name AND filed - recall_date BETWEEN 0 AND 179)
            AS system_after,
        count(*) FILTER (about <> system_name AND recall_date - filed BETWEEN 1 AND 180)
            AS other_before,
        count(*) FILTER (about <> system_name AND filed - recall_date BETWEEN 0 AND 179)
            AS other_after
    FROM (
        SELECT campno, {VEHICLE_KEY}, {system("compname")} AS system_name,
            {parse_date_sql("rcdate")} AS recall_date
        FROM recalls WHERE system_name IS NOT NULL AND recall_date IS NOT NULL
    ) LEFT JOIN (
        SELECT {VEHICLE_KEY}, {system("compdesc")} AS about, {parse_date_sql("ldate")} AS filed
        FROM complaints
    ) USING ({VEHICLE_KEY}) GROUP BY ALL
)
SELECT *, CASE WHEN least(system_before, other_before, other_after) > 0
    THEN system_after * other_before / (system_before * other_after) END AS relative_ratio,
    relative_ratio < 1 AS fell
FROM counts"""
