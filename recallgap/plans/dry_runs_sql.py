"""DuckDB SQL equivalents of the `dry_runs` plans."""

from collections.abc import Mapping

from recallgap.plans import (
    cleaning_sql,
    components_sql,
    recalls_sql,
    risk_sql,
    trends_sql,
)
from recallgap.plans.dashboard_sql import DATA_FRESHNESS
from recallgap.plans.feeds_sql import COMPLAINT_TARGETS, recall_candidates_sql
from recallgap.plans.shared_sql import (
    COMPLAINT_FEED_COLUMNS,
    COMPLAINT_RECORDS_CTE,
    DUMP_COLUMNS,
    DUMP_LINES_CTE,
    LISTED_IDS_CTE,
    RECALL_FEED_COLUMNS,
    RECALL_RECORDS_CTE,
    SCORED_CTE,
    VEHICLE_KEY,
    payload_cte,
    system,
)

_RUN_TIME = "TIMESTAMP '2026-01-05 03:30:00'"

_SUMMARY_QUERIES = {
    "vehicle_risk_scores": risk_sql.VEHICLE_RISK_SCORES,
    "component_analysis": components_sql.COMPONENT_ANALYSIS,
    "yearly_trends": trends_sql.YEARLY_TRENDS,
    "top_recalled_vehicles": recalls_sql.TOP_RECALLED_VEHICLES,
    "repeat_offenders": trends_sql.REPEAT_OFFENDERS,
    "component_cost_impact": components_sql.COMPONENT_COST_IMPACT,
}


def _row_counts_sql(table_queries: Mapping[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
        for name, query in table_queries.items()
    )


_NEW_COMPLAINTS_CTE = f"""{COMPLAINT_RECORDS_CTE},
new_complaints AS (
    SELECT {COMPLAINT_FEED_COLUMNS}
    FROM complaint_records JOIN ({COMPLAINT_TARGETS}) USING ({VEHICLE_KEY})
    WHERE cmplid NOT IN (SELECT cmplid FROM complaints)
        AND cmplid NOT IN (SELECT seen_id FROM listed_ids WHERE state_key = 'seen_odi_numbers')
    QUALIFY row_number() OVER (
        PARTITION BY cmplid ORDER BY "position", response_id, result_index) = 1
)"""


def new_recalls_cte(complaints_table: str = "complaints") -> str:
    """Build the `new_recalls` CTE: the records a recall ingest inserts, deduplicated by campaign."""
    return f"""{RECALL_RECORDS_CTE},
new_recalls AS (
    SELECT {RECALL_FEED_COLUMNS}, item
    FROM recall_records JOIN ({recall_candidates_sql(complaints_table)}) USING (make, model)
    WHERE "year" = model_year AND "position" <= 20 AND campno NOT IN (SELECT campno FROM recalls)
        AND campno NOT IN (SELECT seen_id FROM listed_ids WHERE state_key = 'seen_campaign_numbers')
    QUALIFY row_number() OVER (
        PARTITION BY campno ORDER BY "position", response_id, result_index) = 1
)"""


def _with_ingested_tables(query: str) -> str:
    """Wrap the query so that `complaints` and `recalls` include the newly ingested rows."""
    return f"""
WITH {LISTED_IDS_CTE}, {_NEW_COMPLAINTS_CTE},
all_complaints AS (FROM complaints UNION ALL BY NAME FROM new_complaints),
{new_recalls_cte("all_complaints")},
all_recalls AS (FROM recalls UNION ALL BY NAME FROM new_recalls)
SELECT * FROM (
    WITH complaints AS (FROM all_complaints), recalls AS (FROM all_recalls) SELECT * FROM ({query})
)"""


BOOTSTRAP_STORE = _row_counts_sql(
    {
        "complaints": "FROM complaints",
        "recalls": "FROM recalls",
        "etl_state": """SELECT state_key FROM etl_state UNION SELECT unnest(['last_recall_fetch',
            'last_complaint_check', 'total_recalls_loaded', 'seen_campaign_numbers'])""",
        "alert_state": "FROM alert_state",
        "vehicle_risk_summary": risk_sql.VEHICLE_RISK_SUMMARY,
        "bootstrap_risk_scores": risk_sql.BOOTSTRAP_RISK_SCORES,
        "zero_recall_vehicles": risk_sql.ZERO_RECALL_VEHICLES,
        "bootstrap_component_analysis": components_sql.BOOTSTRAP_COMPONENT_ANALYSIS,
        "complaint_trends": trends_sql.COMPLAINT_TRENDS,
    }
)

COMPLAINT_FILE_AUDIT = f"""
WITH {DUMP_LINES_CTE},
classed AS (
    SELECT file_name, CASE WHEN status <> 'accepted' THEN status
        WHEN cmplid IN (SELECT cmplid FROM complaints) THEN 'stored'
        WHEN line_id > min(line_id) OVER (PARTITION BY status, cmplid) THEN 'repeated'
        ELSE 'new' END AS kind
    FROM dump_lines
)
SELECT file_name, count(*) FILTER (kind <> 'header') AS data_lines,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'malformed') AS malformed_lines,
    count(*) FILTER (kind = 'missing_id') AS missing_id_lines,
    count(*) FILTER (kind = 'stored') AS stored_lines,
    count(*) FILTER (kind = 'repeated') AS repeated_lines,
    count(*) FILTER (kind = 'new') AS new_lines
FROM classed GROUP BY file_name"""

LOAD_COMPLAINT_FILE = f"""
WITH {DUMP_LINES_CTE}
SELECT {DUMP_COLUMNS} FROM accepted ANTI JOIN complaints USING (cmplid)
QUALIFY line_id = min(line_id) OVER (PARTITION BY cmplid)"""

FULL_SYNC_WITH_FALLBACK = f"""
WITH {COMPLAINT_RECORDS_CTE}
SELECT {COMPLAINT_FEED_COLUMNS}, 'feed' AS "source"
FROM complaint_records ANTI JOIN complaints USING (cmplid)
QUALIFY row_number() OVER (PARTITION BY cmplid ORDER BY response_id, result_index) = 1
UNION ALL BY NAME
SELECT *, 'file' AS "source"
FROM ({LOAD_COMPLAINT_FILE}) ANTI JOIN complaint_records USING (cmplid)"""

INGEST_COMPLAINT_FEED = f"""
WITH {LISTED_IDS_CTE}, {_NEW_COMPLAINTS_CTE} SELECT * FROM new_complaints"""

INGEST_RECALL_FEED = f"""
WITH {LISTED_IDS_CTE}, {new_recalls_cte()} SELECT {RECALL_FEED_COLUMNS} FROM new_recalls"""

ADVANCE_RECALL_STATE = f"""
WITH fetched AS (SELECT count(*) AS n FROM ({INGEST_RECALL_FEED})),
counted_before AS (
    SELECT try_cast(state_value AS BIGINT) FROM etl_state
    WHERE state_key = 'total_recalls_loaded' AND regexp_full_match(state_value, '[0-9]{{1,18}}')
)
{DATA_FRESHNESS} AND (SELECT n FROM fetched) = 0
UNION ALL
SELECT 'last_recall_fetch', '2026-01-05T03:30:00', {_RUN_TIME} FROM fetched WHERE n > 0
UNION ALL
SELECT 'total_recalls_loaded', (n + coalesce((FROM counted_before), 0))::VARCHAR, {_RUN_TIME}
FROM fetched WHERE n > 0"""

MERGE_SEEN_IDS = f"""
WITH {LISTED_IDS_CTE}, {COMPLAINT_RECORDS_CTE}, {RECALL_RECORDS_CTE}
SELECT *, false AS is_new FROM listed_ids
UNION ALL
SELECT *, true FROM (
    SELECT 'seen_odi_numbers', cmplid FROM complaint_records
    UNION SELECT 'seen_campaign_numbers', campno FROM recall_records
    EXCEPT SELECT * FROM listed_ids
)"""

UPSERT_STATE = """
SELECT * FROM etl_state ANTI JOIN state_writes USING (state_key)
UNION ALL
SELECT state_key, state_value, written_at FROM state_writes
QUALIFY row_number() OVER (PARTITION BY state_key ORDER BY written_at DESC, write_id DESC) = 1"""

REFRESH_SUMMARY_TABLES = _row_counts_sql(_SUMMARY_QUERIES)


def _alert_section_sql(category: str, heading: str, unit: str) -> str:
    line_expr = f"""printf('%3d. %s %s %s: %s {unit}', "position", "year", make, model, "value")"""
    return f"""'{heading}' || chr(10)
        || string_agg({line_expr}, chr(10) ORDER BY "position") FILTER (category = '{category}')"""


_ZERO_RECALL_SECTION = _alert_section_sql(
    "ZERO_RECALL", "High-risk vehicles without any recall", "complaints"
)
_RATIO_SECTION = _alert_section_sql(
    "RATIO_RISK",
    "Vehicles with far more complaints than recalls",
    "complaints for each recall",
)

CRITICAL_VEHICLE_ALERT = f"""
WITH {SCORED_CTE}, {payload_cte()}
SELECT * FROM (
    SELECT 'critical_vehicle_risk' AS alert_name, payload_hash,
        (SELECT s.last_payload_hash FROM alert_state s WHERE s.alert_name = 'critical_vehicle_risk')
            AS previous_hash,
        count(*) FILTER (category = 'ZERO_RECALL') AS zero_recall_vehicles,
        count(*) FILTER (category = 'RATIO_RISK') AS ratio_vehicles, {_RUN_TIME} AS created_at,
        concat_ws(repeat(chr(10), 2), 'Vehicle safety alert, 2026-01-05 03:30 UTC',
            {_ZERO_RECALL_SECTION}, {_RATIO_SECTION}) AS message
    FROM payload JOIN fingerprint USING (snapshot) GROUP BY payload_hash
) WHERE payload_hash IS DISTINCT FROM previous_hash"""

WEEKLY_RUN = _with_ingested_tables(f"""
SELECT *, NULL::BIGINT AS rows_added FROM ({REFRESH_SUMMARY_TABLES})
UNION ALL SELECT 'complaints', count(*), (SELECT count(*) FROM new_complaints) FROM complaints
UNION ALL SELECT 'recalls', count(*), (SELECT count(*) FROM new_recalls) FROM recalls
UNION ALL SELECT 'alert_outbox', count(*), count(*) FROM ({CRITICAL_VEHICLE_ALERT})""")

WEEKLY_RUN_RESTART = _with_ingested_tables(risk_sql.VEHICLE_RISK_SCORES)

BACKFILL_RECALL_COVERAGE = f"""
WITH {RECALL_RECORDS_CTE}
SELECT {RECALL_FEED_COLUMNS}, campno NOT IN (SELECT campno FROM recalls) AS new_campaign
FROM recall_records
WHERE to_json([campno, {VEHICLE_KEY}]) NOT IN (SELECT to_json([campno, {VEHICLE_KEY}]) FROM recalls)
QUALIFY row_number() OVER (PARTITION BY campno, {VEHICLE_KEY} ORDER BY response_id, result_index) = 1"""


def _record_audit_sql(
    record_type: str, id_field: str, id_column: str, seen_ids_key: str
) -> str:
    kinds = ("missing_id", "stored", "seen_only", "repeated", "new")
    return f"""
SELECT '{record_type}s' AS feed, date_trunc('week', fetched_at)::DATE AS week_start, count(*) AS records,
    {", ".join(f"count(*) FILTER (kind = '{kind}') AS {kind}_records" for kind in kinds)},
    bool_and(kind = 'missing_id') AS id_field_missing
FROM (
    SELECT fetched_at, coalesce(item ->> '$.{id_field}', '') AS id, CASE WHEN id = '' THEN 'missing_id'
        WHEN id IN (SELECT {id_column} FROM {record_type}s) THEN 'stored'
        WHEN id IN (SELECT seen_id FROM listed_ids WHERE state_key = '{seen_ids_key}') THEN 'seen_only'
        WHEN row_number() OVER (PARTITION BY id ORDER BY response_id, result_index) > 1
        THEN 'repeated' ELSE 'new' END AS kind
    FROM {record_type}_elements JOIN {record_type}_answers USING (response_id) WHERE json_type(item) = 'OBJECT'
) GROUP BY ALL"""


FEED_RECORD_AUDIT = f"""
WITH {LISTED_IDS_CTE}, {COMPLAINT_RECORDS_CTE}, {RECALL_RECORDS_CTE}
{_record_audit_sql("complaint", "odiNumber", "cmplid", "seen_odi_numbers")}
UNION ALL {_record_audit_sql("recall", "CampaignNumber", "campno", "seen_campaign_numbers")}"""

BUILD_INCIDENT_TABLE = f"""
SELECT coalesce(nullif(odino, ''), cmplid) AS incident_id, count(*) AS complaint_rows,
    first(make ORDER BY cmplid) AS make, first(model ORDER BY cmplid) AS model,
    first(model_year ORDER BY cmplid) AS model_year,
    min(filed_date) AS filed_date, min(failed_date) AS failed_date,
    count(*) FILTER (upper(trim(crash, ' ')) = 'Y') > 0 AS crash,
    count(*) FILTER (upper(trim(fire, ' ')) = 'Y') > 0 AS fire,
    max(coalesce(injured, 0)) AS injured, max(coalesce(deaths, 0)) AS deaths,
    string_agg(DISTINCT {system("compdesc")}, ';' ORDER BY {system("compdesc")}) AS systems
FROM complaints JOIN ({cleaning_sql.NORMALIZE_VEHICLES}) USING (cmplid)
    JOIN ({cleaning_sql.NORMALIZE_DATES}) USING (cmplid)
GROUP BY incident_id"""

COMPARE_PUBLISHED_SCORES = f"""
WITH loaded AS (FROM complaints UNION ALL BY NAME FROM ({LOAD_COMPLAINT_FILE})),
later AS (WITH complaints AS (FROM loaded) SELECT * FROM ({WEEKLY_RUN_RESTART})),
earlier AS (
    SELECT {VEHICLE_KEY}, total_complaints AS pc, total_recalls AS pr,
        risk_category AS previous_category
    FROM ({risk_sql.VEHICLE_RISK_SCORES})
)
SELECT {VEHICLE_KEY}, CASE WHEN pc IS NULL THEN 'NEW' WHEN total_complaints IS NULL THEN 'DROPPED'
        ELSE 'CHANGED' END AS "change",
    pc AS previous_complaints, pr AS previous_recalls, previous_category,
    total_complaints, total_recalls, risk_category,
    coalesce(total_recalls = 0 AND total_complaints - pc >= 50, false) AS complaint_surge,
    coalesce(pr > 0 AND total_recalls > 0
        AND total_complaints * pr - pc * total_recalls >= 20 * pr * total_recalls,
        false) AS ratio_jump,
    coalesce(previous_category = 'LOW' AND risk_category <> 'LOW', false) AS left_low
FROM earlier FULL JOIN later USING ({VEHICLE_KEY})
WHERE pc IS DISTINCT FROM total_complaints OR pr IS DISTINCT FROM total_recalls"""

_STORED_RESULT_QUERIES = {
    **_SUMMARY_QUERIES,
    "yearly_trends": f'SELECT "year" AS yeartxt FROM ({trends_sql.YEARLY_TRENDS})',
    "bootstrap_risk_scores": risk_sql.BOOTSTRAP_RISK_SCORES,
    "bootstrap_component_analysis": components_sql.BOOTSTRAP_COMPONENT_ANALYSIS,
    "complaint_trends": trends_sql.COMPLAINT_TRENDS,
}
_STORED_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, * FROM ({query})"
    for name, query in _STORED_RESULT_QUERIES.items()
)

# The union fills each table's missing columns with nulls, so one ORDER BY works for every table.
LIST_STORED_RESULTS = f"""
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY
        estimated_cost DESC NULLS FIRST, recall_count DESC, years_in_top10 DESC,
        if(table_name = 'component_cost_impact', 0, total_complaints) DESC,
        complaint_year DESC, complaint_quarter DESC, {VEHICLE_KEY}, compdesc) AS "position",
    {VEHICLE_KEY}, compdesc, complaint_year, complaint_quarter
FROM ({_STORED_ROWS})"""
