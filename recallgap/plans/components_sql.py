"""DuckDB SQL reference queries for the `components` plans."""

from recallgap.plans.shared_sql import IS_KNOWN_YEAR, system


def _component_totals_sql(
    first_year: str = "2020", more_excluded: str = ", 'GOODYEAR'"
) -> str:
    return f"""
SELECT compdesc, count(*) AS total_complaints, count(*) FILTER (crash = 'Y') AS crash_related,
    count(*) FILTER (fire = 'Y') AS fire_related, sum(injured)::BIGINT AS total_injuries,
    sum(deaths)::BIGINT AS total_deaths
FROM complaints
WHERE yeartxt BETWEEN '{first_year}' AND '2024'
    AND maketxt NOT IN ('UNKNOWN', 'FIRESTONE'{more_excluded})
GROUP BY compdesc"""


ORDER_BY_COST = "ORDER BY estimated_cost DESC NULLS FIRST, compdesc NULLS LAST"
ORDER_BY_COMPLAINTS = "ORDER BY total_complaints DESC, compdesc NULLS LAST"


def _component_costs_sql(totals_query: str) -> str:
    return f"""
SELECT compdesc, total_complaints, crash_related AS crash_count, total_injuries,
    5000 * total_complaints + 50000 * crash_related + 100000 * total_injuries AS estimated_cost,
    estimated_cost // 10 AS savings_if_reduced_10pct
FROM ({totals_query})"""


COMPONENT_ANALYSIS = f"{_component_totals_sql()} {ORDER_BY_COMPLAINTS} LIMIT 50"

BOOTSTRAP_COMPONENT_ANALYSIS = (
    f"{_component_totals_sql(first_year='2015')} {ORDER_BY_COMPLAINTS} LIMIT 50"
)

COMPONENT_COST_IMPACT = (
    f"{_component_costs_sql(_component_totals_sql())} {ORDER_BY_COST} LIMIT 50"
)

COMPONENT_COST_REPORT = f"""
SELECT row_number() OVER ({ORDER_BY_COST})::INT AS "position", compdesc, total_complaints, crash_count,
    total_injuries, '$' || format('{{:,}}', estimated_cost) AS total_cost,
    '$' || format('{{:,}}', savings_if_reduced_10pct) AS savings_if_reduced_10pct
FROM ({_component_costs_sql(_component_totals_sql(more_excluded=""))}) QUALIFY "position" <= 10"""

COMPONENT_HIERARCHY_TOTALS = """
WITH split AS (
    SELECT crash, fire, injured, deaths,
        [upper(trim(part, ' ')) FOR part IN string_split(compdesc, ':') IF trim(part, ' ') <> '']
            AS levels
    FROM complaints
),
nodes AS (
    SELECT levels[1:depth] AS path, count(*) AS total_complaints,
        count(*) FILTER (crash = 'Y') AS crashes, count(*) FILTER (fire = 'Y') AS fires,
        coalesce(sum(injured), 0)::BIGINT AS injuries, coalesce(sum(deaths), 0)::BIGINT AS deaths
    FROM (SELECT *, generate_subscripts(levels, 1) AS depth FROM split) GROUP BY 1
)
SELECT array_to_string(node.path, ':') AS component_path, len(node.path)::INT AS depth,
    node.* EXCLUDE (path),
    node.total_complaints / coalesce(
        parent.total_complaints, (SELECT count(*) FROM split WHERE len(levels) > 0)
    ) AS share_of_parent
FROM nodes node LEFT JOIN nodes parent ON parent.path = array_pop_back(node.path)"""

SUPPLIER_QUALITY = f"""
WITH per_model AS (
    SELECT supplier_name, system_name, maketxt, modeltxt, count(DISTINCT cmplid) AS n
    FROM complaints JOIN model_catalog USING (maketxt, modeltxt)
    JOIN component_suppliers USING (model_id)
    WHERE system_name = {system("compdesc")} AND {IS_KNOWN_YEAR}
        AND try_cast(yeartxt AS INT) BETWEEN first_year AND coalesce(last_year, 9999)
    GROUP BY ALL
)
SELECT supplier_name, system_name, sum(n)::BIGINT AS total_complaints, count(*) AS models,
    count(*) FILTER (n > 50) AS affected_models, affected_models >= 5 AS vendor_issue
FROM per_model GROUP BY supplier_name, system_name"""
