"""DuckDB SQL equivalents of the `signals` queries."""

from recallgap.plans.risk_sql import (
    RISK_SCORE_HISTORY,
    VEHICLE_RISK_SCORES,
    VEHICLE_RISK_SUMMARY,
)
from recallgap.plans.shared_sql import IS_SEVERE, VEHICLE_KEY, parse_date_sql, system

_IS_RECENTLY_FILED = (
    f"{parse_date_sql('ldate')} BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'"
)

EMERGING_DEFECTS = f"""
WITH counts AS (
    SELECT {VEHICLE_KEY}, {system("compdesc")} AS system_name, count(*)::HUGEINT AS a
    FROM complaints SEMI JOIN ({VEHICLE_RISK_SUMMARY}) USING ({VEHICLE_KEY})
    WHERE {_IS_RECENTLY_FILED} AND system_name IS NOT NULL GROUP BY ALL
),
cells AS (
    SELECT *, sum(a) OVER (PARTITION BY {VEHICLE_KEY}) AS n,
        sum(a) OVER (PARTITION BY system_name) - a AS b, sum(a) OVER () - n AS m,
        (n + m) * (a * m - b * n) * (a * m - b * n) AS top,
        n * m * (a + b) * (n + m - a - b) AS bottom
    FROM counts
)
SELECT {VEHICLE_KEY}, system_name, a::BIGINT AS system_complaints, n::BIGINT AS vehicle_complaints,
    b::BIGINT AS fleet_system_complaints, m::BIGINT AS fleet_complaints,
    CASE WHEN b > 0 THEN (a / n) / (b / m) END AS reporting_ratio,
    (n + m)::DOUBLE * (a * m - b * n) * (a * m - b * n)
        / nullif(n::DOUBLE * m * (a + b) * (n + m - a - b), 0) AS chi_square,
    a >= 3 AND a * m >= 2 * b * n AND bottom > 0 AND top >= 4 * bottom AS is_emerging
FROM cells"""

INVESTIGATION_PRIORITIES = f"""
WITH RECURSIVE measured AS (
    SELECT {VEHICLE_KEY}, risk_category, count(*) FILTER ({_IS_RECENTLY_FILED}) AS n,
        count(*) FILTER ({_IS_RECENTLY_FILED} AND {IS_SEVERE}) AS s
    FROM ({VEHICLE_RISK_SCORES}) JOIN complaints USING ({VEHICLE_KEY}) GROUP BY ALL
),
chains AS (
    SELECT DISTINCT n, s, 1 AS depth FROM measured
    UNION
    SELECT low.n, low.s, depth + 1 FROM chains high JOIN measured low
        ON high.n >= low.n AND high.s * greatest(low.n, 1) >= low.s * greatest(high.n, 1)
        AND (high.n <> low.n OR high.s <> low.s)
)
SELECT {VEHICLE_KEY}, risk_category, n AS recent_complaints, s AS recent_severe,
    s / greatest(n, 1) AS severe_share, max(depth) AS priority
FROM measured JOIN chains USING (n, s) GROUP BY ALL"""

RISK_TIER_BACKTEST = f"""
WITH happenings AS (
    SELECT {VEHICLE_KEY}, {parse_date_sql("ldate")} AS day, false AS is_recall, {IS_SEVERE} AS severe
    FROM complaints
    UNION ALL SELECT {VEHICLE_KEY}, {parse_date_sql("rcdate")}, true, false FROM recalls
),
outlooks AS (
    SELECT as_of, {VEHICLE_KEY}, risk_category, total_complaints,
        count(*) FILTER (is_later AND NOT is_recall) AS later,
        count(*) FILTER (is_later AND severe) AS harm,
        count(*) FILTER (is_later AND is_recall) AS hits
    FROM (
        SELECT *, day > as_of AND day <= as_of + INTERVAL 1 YEAR AS is_later
        FROM ({RISK_SCORE_HISTORY}) JOIN happenings USING ({VEHICLE_KEY})
        WHERE as_of <= DATE '2024-06-30'
    ) GROUP BY ALL
)
SELECT as_of, risk_category, count(*) AS vehicles,
    sum(total_complaints)::BIGINT AS prior_complaints,
    sum(later)::BIGINT AS later_complaints, sum(harm)::BIGINT AS later_severe,
    count(*) FILTER (hits > 0) AS recalled_vehicles, later_severe / vehicles AS severe_per_vehicle,
    recalled_vehicles / vehicles AS recalled_share
FROM outlooks GROUP BY as_of, risk_category"""
