"""DuckDB SQL equivalents of the `risk` plans."""

from recallgap.plans.shared_sql import (
    IS_VALID_VEHICLE,
    IS_RECENT_MODEL_YEAR,
    ROUNDED_RATIO,
    SCORE_COLUMNS,
    SCORED_CTE,
    VEHICLE_KEY,
    parse_date_sql,
    payload_cte,
    weekly_tier_sql,
)

_BOOTSTRAP_TIER = """CASE WHEN r = 0 AND c >= 300 THEN 'CRITICAL'
    WHEN c / greatest(r, 1) >= 100 THEN 'HIGH'
    WHEN c / nullif(r, 0) >= 50 THEN 'MEDIUM' ELSE 'LOW' END"""

_DOCUMENTED_TIER = """CASE WHEN r = 0 AND c >= 200 THEN 'CRITICAL'
    WHEN c / nullif(r, 0) > 150 THEN 'HIGH'
    WHEN c / nullif(r, 0) >= 100 THEN 'MEDIUM' ELSE 'LOW' END"""

_EVENTS_CTE = f"""
dated AS (
    SELECT {VEHICLE_KEY}, {parse_date_sql("ldate")} AS day, 1 AS complaint, 0 AS recall FROM complaints
    UNION ALL SELECT {VEHICLE_KEY}, {parse_date_sql("rcdate")}, 0, 1 FROM recalls
)"""

_HISTORY_CTE = f"""{_EVENTS_CTE},
history AS (
    SELECT snapshot, {VEHICLE_KEY}, sum(complaint)::BIGINT AS c, sum(recall)::BIGINT AS r
    FROM calendar JOIN dated ON day <= snapshot
    WHERE {IS_RECENT_MODEL_YEAR} AND {IS_VALID_VEHICLE} GROUP BY ALL HAVING c > 50
)"""

VEHICLE_RISK_SUMMARY = f"""
WITH {SCORED_CTE} SELECT {VEHICLE_KEY}, c AS total_complaints, r AS total_recalls FROM counted"""

VEHICLE_RISK_SCORES = (
    f"WITH {SCORED_CTE} SELECT {VEHICLE_KEY}, {SCORE_COLUMNS} FROM scored"
)

BOOTSTRAP_RISK_SCORES = f"""
WITH {SCORED_CTE}
SELECT {VEHICLE_KEY}, c AS total_complaints, r AS total_recalls,
    CASE WHEN r > 0 THEN {ROUNDED_RATIO}::DOUBLE END AS risk_ratio,
    {_BOOTSTRAP_TIER} AS risk_category, r = 0 AS zero_recall_flag
FROM counted WHERE c > 50"""

ZERO_RECALL_VEHICLES = f"""
SELECT {VEHICLE_KEY}, total_complaints, risk_category
FROM ({BOOTSTRAP_RISK_SCORES}) WHERE zero_recall_flag"""

DOCUMENTED_RISK_TIERS = f"""
WITH {SCORED_CTE}
SELECT {VEHICLE_KEY}, c AS total_complaints, r AS total_recalls, c / nullif(r, 0) AS risk_ratio,
    {_DOCUMENTED_TIER} AS risk_category
FROM scored"""

TIER_SCHEME_COMPARISON = f"""
WITH {SCORED_CTE}
SELECT {weekly_tier_sql()} AS refresh_tier, {_BOOTSTRAP_TIER} AS bootstrap_tier,
    {_DOCUMENTED_TIER} AS documented_tier, count(*) AS vehicles, sum(c)::BIGINT AS total_complaints
FROM scored GROUP BY ALL"""

INCIDENT_RISK_SCORES = f"""
SELECT {VEHICLE_KEY}, total_complaints, c AS incidents, r AS total_recalls, risk_category,
    {weekly_tier_sql()} AS incident_category, incident_category <> risk_category AS overstated
FROM (
    SELECT {VEHICLE_KEY}, total_complaints, total_recalls AS r, risk_category,
        count(DISTINCT coalesce(odino, cmplid)) AS c
    FROM ({VEHICLE_RISK_SCORES}) JOIN complaints USING ({VEHICLE_KEY}) GROUP BY ALL
)"""

RISK_SCORE_HISTORY = f"""
WITH calendar AS (
    SELECT next_quarter::DATE - 1 AS snapshot
    FROM generate_series(DATE '2020-04-01', DATE '2025-07-01', INTERVAL 3 MONTH) t(next_quarter)
), {_HISTORY_CTE}
SELECT snapshot AS as_of, {VEHICLE_KEY}, {SCORE_COLUMNS} FROM history"""

RISK_CHANGES = f"""
WITH {SCORED_CTE}, {_EVENTS_CTE},
compared AS (
    SELECT {VEHICLE_KEY}, c, r,
        sum(if(day > DATE '2024-12-31', 0, complaint))::BIGINT AS pc,
        sum(if(day > DATE '2024-12-31', 0, recall))::BIGINT AS pr
    FROM scored JOIN dated USING ({VEHICLE_KEY}) GROUP BY ALL
)
SELECT {VEHICLE_KEY}, pc AS previous_complaints, pr AS previous_recalls,
    c AS total_complaints, r AS total_recalls,
    r = 0 AND c - pc >= 50 AS complaint_surge,
    pr > 0 AND c * pr - pc * r >= 20 * r * pr AS ratio_jump,
    pc > 50 AND pc <= 10 * pr AND c > 10 * r AS left_low
FROM compared WHERE complaint_surge OR ratio_jump OR left_low"""

ALERT_PAYLOAD = (
    f"WITH {SCORED_CTE}, {payload_cte()} SELECT * EXCLUDE (snapshot) FROM payload"
)

_REPLAY_CTE = f"""
calendar AS (
    SELECT monday::DATE AS snapshot
    FROM generate_series(DATE '2020-01-06', DATE '2025-12-29', INTERVAL 7 DAY) t(monday)
), {_HISTORY_CTE}, {payload_cte("history")}"""

ALERT_HISTORY = f"""
WITH {_REPLAY_CTE},
sent AS (
    SELECT *, payload_hash IS DISTINCT FROM lag(payload_hash) OVER (ORDER BY snapshot) AS changed
    FROM fingerprint
)
SELECT snapshot AS run_date, coalesce(payload_rows, 0) AS payload_rows, payload_hash,
    coalesce(changed, false) AS alerted
FROM calendar LEFT JOIN sent USING (snapshot)"""

ALERT_FOLLOW_UP = f"""
WITH {_REPLAY_CTE},
first_alerts AS (
    SELECT {VEHICLE_KEY}, min(snapshot) AS first_named, arg_min(category, snapshot) AS first_category,
        count(*) AS times_named
    FROM chosen GROUP BY ALL
)
SELECT a.*, min(day) FILTER (recall = 1 AND day > first_named) AS next_recall,
    (next_recall - first_named)::INT AS days_to_recall
FROM first_alerts a JOIN dated USING ({VEHICLE_KEY})
GROUP BY {VEHICLE_KEY}, first_named, first_category, times_named"""
