"""DuckDB SQL equivalents of the `feeds` plans."""

from recallgap.plans.shared_sql import (
    COMPLAINT_RECORDS_CTE,
    IS_VALID_VEHICLE,
    RECALL_FEED_COLUMNS,
    RECALL_RECORDS_CTE,
    IS_RECENT_MODEL_YEAR,
    VEHICLE_KEY,
)


def recall_candidates_sql(complaints_table: str = "complaints") -> str:
    """Build a query that ranks all vehicles eligible for a recall lookup by complaint count."""
    return f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, {VEHICLE_KEY})::INT AS "position",
    maketxt AS make, modeltxt AS model, yeartxt AS "year", count(*) AS complaint_count
FROM {complaints_table}
WHERE yeartxt BETWEEN '2015' AND '2024' AND maketxt NOT IN ('UNKNOWN', 'FIRESTONE', 'GOODYEAR')
    AND modeltxt <> 'UNKNOWN'
GROUP BY {VEHICLE_KEY} HAVING complaint_count > 50"""


COMPLAINT_TARGETS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, {VEHICLE_KEY})::INT AS "position", {VEHICLE_KEY}
FROM complaints WHERE {IS_RECENT_MODEL_YEAR} AND {IS_VALID_VEHICLE}
GROUP BY {VEHICLE_KEY} HAVING count(*) > 50 QUALIFY "position" <= 50"""

RECALL_TARGETS = f'{recall_candidates_sql()} QUALIFY "position" <= 20'

PARSE_COMPLAINT_RESPONSES = (
    f"WITH {COMPLAINT_RECORDS_CTE} SELECT * FROM complaint_records"
)

PARSE_RECALL_RESPONSES = f"""
WITH {RECALL_RECORDS_CTE}
SELECT response_id, result_index, {RECALL_FEED_COLUMNS} FROM recall_records"""

FEED_HEALTH = f"""
WITH {COMPLAINT_RECORDS_CTE}, {RECALL_RECORDS_CTE}
SELECT feed, date_trunc('week', fetched_at)::DATE AS week_start, count(*) AS responses,
    count(*) - count(http_status) AS timeouts, count(*) FILTER (http_status <> 200) AS http_errors,
    count(*) FILTER (http_status = 200) - count(listed) AS unreadable,
    count(*) FILTER (listed = 0) AS empty_answers, count(*) FILTER (listed > 0) AS filled_answers,
    coalesce(sum(listed), 0)::BIGINT AS records,
    count(DISTINCT [make, model, model_year]) AS vehicles
FROM (
    SELECT 'complaints' AS feed, * FROM complaint_answers
    UNION ALL BY NAME SELECT 'recalls' AS feed, * FROM recall_answers
) GROUP BY ALL"""

_NUMERIC_ID = (
    "CASE WHEN regexp_full_match(cmplid, '[0-9]{1,18}') THEN cmplid::BIGINT END"
)

AFTER_HIGH_WATER_MARK = f"""
WITH {COMPLAINT_RECORDS_CTE},
stored AS (SELECT {_NUMERIC_ID} AS odi_number FROM complaints),
delivered AS (
    SELECT {_NUMERIC_ID} AS odi_number, min(response_id) AS first_response_id,
        (SELECT max(odi_number) FROM stored) AS mark
    FROM complaint_records GROUP BY 1
)
SELECT *, mark IS NULL OR odi_number > mark AS above_mark
FROM delivered ANTI JOIN stored USING (odi_number) WHERE odi_number IS NOT NULL"""
