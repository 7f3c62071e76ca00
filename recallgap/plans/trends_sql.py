"""DuckDB SQL equivalents of the `trends` queries."""

from recallgap.plans.shared_sql import (
    IS_KNOWN_YEAR,
    IS_RECENT_MODEL_YEAR,
    IS_SEVERE,
    VEHICLE_KEY,
    HAS_COMPLETE_VEHICLE_KEY,
    parse_date_sql,
    parse_compact_date_sql,
)


def _top_ten_sql(predicate: str) -> str:
    return f"""
SELECT {VEHICLE_KEY}, count(*) AS n FROM complaints WHERE {predicate} GROUP BY {VEHICLE_KEY}
QUALIFY row_number() OVER (PARTITION BY yeartxt ORDER BY n DESC, maketxt, modeltxt) <= 10"""


def _repeat_offenders_sql(separator: str) -> str:
    return f"""
SELECT maketxt, modeltxt, count(*) AS years_in_top10, sum(n)::BIGINT AS total_complaints,
    string_agg(yeartxt, '{separator}' ORDER BY yeartxt) AS problem_years
FROM ({_top_ten_sql(IS_RECENT_MODEL_YEAR)}) GROUP BY ALL HAVING count(*) >= 3"""


OFFENDER_POSITION = """row_number() OVER (
    ORDER BY years_in_top10 DESC, total_complaints DESC, maketxt, modeltxt)::INT AS "position" """

YEARLY_TRENDS = f"""
SELECT yeartxt AS "year", count(*) AS total_complaints, count(*) FILTER (crash = 'Y') AS crashes,
    count(*) FILTER (fire = 'Y') AS fires, sum(injured)::BIGINT AS injuries,
    sum(deaths)::BIGINT AS deaths
FROM complaints WHERE {IS_RECENT_MODEL_YEAR} GROUP BY yeartxt"""

COMPLAINT_TRENDS = f"""
SELECT {VEHICLE_KEY}, year(filed) AS complaint_year, quarter(filed) AS complaint_quarter,
    count(*) AS complaint_count
FROM (SELECT *, {parse_compact_date_sql("ldate")} AS filed FROM complaints)
WHERE filed IS NOT NULL AND yeartxt BETWEEN '2015' AND '2024'
    AND maketxt IN ('FORD', 'CHEVROLET', 'SUBARU', 'HONDA', 'TOYOTA')
GROUP BY ALL"""

COMPLAINT_VELOCITY = f"""
WITH monthly AS (
    SELECT {VEHICLE_KEY}, date_trunc('month', {parse_date_sql("ldate")})::DATE AS month_start, count(*) AS n
    FROM complaints WHERE {HAS_COMPLETE_VEHICLE_KEY} GROUP BY ALL
)
SELECT {VEHICLE_KEY}, m.month_start, m.n AS complaint_count, sum(e.n)::BIGINT AS running_total,
    coalesce(sum(e.n) FILTER (date_diff('month', e.month_start, m.month_start) BETWEEN 1 AND 12),
        0)::BIGINT AS previous_12_months,
    12 * m.n / nullif(previous_12_months, 0) AS velocity
FROM monthly m JOIN monthly e USING ({VEHICLE_KEY})
WHERE e.month_start <= m.month_start GROUP BY {VEHICLE_KEY}, m.month_start, m.n"""

SEVERITY_TRENDS = f"""
WITH shares AS (
    SELECT maketxt, try_cast(yeartxt AS INT) AS model_year, count(*) AS total_complaints,
        count(*) FILTER ({IS_SEVERE}) AS severe_complaints,
        coalesce(sum(deaths), 0)::BIGINT AS deaths,
        severe_complaints / total_complaints AS severe_share
    FROM complaints WHERE maketxt IS NOT NULL AND {IS_KNOWN_YEAR} GROUP BY 1, 2
)
SELECT s.*, p.severe_share AS previous_share, s.severe_share > p.severe_share AS worsened
FROM shares s LEFT JOIN shares p ON p.maketxt = s.maketxt AND p.model_year = s.model_year - 1"""

REPEAT_OFFENDERS = _repeat_offenders_sql(",")

REPEAT_OFFENDERS_REPORT = (
    f"SELECT {OFFENDER_POSITION}, * FROM ({_repeat_offenders_sql(', ')})"
)

TOP_TEN_STREAKS = f"""
WITH kept AS (
    SELECT *, try_cast(yeartxt AS INT) AS y
    FROM ({_top_ten_sql(f"maketxt <> 'UNKNOWN' AND modeltxt <> 'UNKNOWN' AND {IS_KNOWN_YEAR}")})
),
marked AS (
    SELECT *, if(lag(y) OVER (PARTITION BY maketxt, modeltxt ORDER BY y) = y - 1, NULL, y) AS opens
    FROM kept
)
SELECT maketxt, modeltxt, first_year, max(y) AS last_year, count(*)::INT AS streak_years,
    sum(n)::BIGINT AS total_complaints
FROM (
    SELECT *, max(opens) OVER (PARTITION BY maketxt, modeltxt ORDER BY y) AS first_year FROM marked
) GROUP BY ALL HAVING count(*) >= 3"""
