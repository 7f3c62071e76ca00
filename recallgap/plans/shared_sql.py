"""DuckDB SQL fragments shared by the `_sql` modules. `*_CTE` fragments go after `WITH`."""

VEHICLE_KEY = "maketxt, modeltxt, yeartxt"
IS_RECENT_MODEL_YEAR = "yeartxt BETWEEN '2020' AND '2024'"
IS_VALID_VEHICLE = """
    maketxt NOT IN ('UNKNOWN', 'FIRESTONE', 'GOODYEAR', 'MICHELIN')
    AND modeltxt NOT LIKE '%CHILD SEAT%'"""
HAS_COMPLETE_VEHICLE_KEY = (
    "maketxt IS NOT NULL AND modeltxt IS NOT NULL AND yeartxt IS NOT NULL"
)
IS_KNOWN_YEAR = "regexp_full_match(yeartxt, '[0-9]{4}') AND yeartxt <> '9999'"
IS_SEVERE = "coalesce(crash = 'Y' OR fire = 'Y' OR injured > 0 OR deaths > 0, false)"
ROUNDED_RATIO = "((20 * c + r) // (2 * r) * 0.1)"


def parse_compact_date_sql(column: str) -> str:
    """Return SQL that parses a YYYYMMDD string as a date."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') AND {column} NOT LIKE '0000%'
        THEN try_strptime({column}, '%Y%m%d')::DATE END"""


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a date string in any supported format."""
    timestamp_pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    )
    return f"""coalesce({parse_compact_date_sql(column)},
        CASE WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            AND {column} NOT LIKE '%0000' THEN try_strptime({column}, '%m/%d/%Y')::DATE END,
        CASE WHEN regexp_full_match({column}, '{timestamp_pattern}') AND {column} NOT LIKE '0000%'
            THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S')::DATE END)"""


def system(component: str) -> str:
    """Return SQL that extracts the top-level system name from a component description."""
    return f"nullif(upper(trim(split_part({component}, ':', 1), ' ')), '')"


def weekly_tier_sql(recall_count: str = "r") -> str:
    """Return SQL for the weekly risk tier, reading the complaint count from column `c`."""
    return f"""CASE WHEN {recall_count} = 0 AND c > 500 THEN 'CRITICAL'
        WHEN {recall_count} = 0 AND c > 200 THEN 'HIGH'
        WHEN c > 10 * {recall_count} THEN 'MEDIUM' ELSE 'LOW' END"""


SCORE_COLUMNS = f"""c AS total_complaints, r AS total_recalls, c / nullif(r, 0) AS risk_ratio,
    {weekly_tier_sql()} AS risk_category"""


def scored_cte(
    complaints_table: str = "complaints", recalls_table: str = "recalls"
) -> str:
    """Build the `counted` and `scored` CTEs.

    `counted` has the complaint count `c` and recall count `r` per vehicle. `scored` filters it to
    recent model years with more than 50 complaints.
    """
    return f"""
counted AS (
    SELECT {VEHICLE_KEY}, c, coalesce(r, 0) AS r
    FROM (SELECT {VEHICLE_KEY}, count(DISTINCT cmplid) AS c FROM {complaints_table} GROUP BY ALL)
    LEFT JOIN (SELECT {VEHICLE_KEY}, count(DISTINCT campno) AS r FROM {recalls_table} GROUP BY ALL)
        USING ({VEHICLE_KEY})
    WHERE yeartxt BETWEEN '2010' AND '2025' AND {IS_VALID_VEHICLE}
),
scored AS (SELECT * FROM counted WHERE {IS_RECENT_MODEL_YEAR} AND c > 50)"""


SCORED_CTE = scored_cte()


def payload_cte(snapshots: str = "(SELECT 0 AS snapshot, * FROM scored)") -> str:
    """Build the alert `payload` and `fingerprint` CTEs for each `snapshot` of scored vehicles."""
    return f"""
chosen AS (
    SELECT snapshot, {VEHICLE_KEY}, c::VARCHAR AS "value", 'ZERO_RECALL' AS category,
        row_number() OVER (PARTITION BY snapshot ORDER BY c DESC, {VEHICLE_KEY}) AS place
    FROM {snapshots} WHERE r = 0 AND c > 200 QUALIFY place <= 5
    UNION ALL
    SELECT snapshot, {VEHICLE_KEY}, {ROUNDED_RATIO}::VARCHAR, 'RATIO_RISK',
        row_number() OVER (PARTITION BY snapshot ORDER BY {ROUNDED_RATIO} DESC, {VEHICLE_KEY}) AS place
    FROM {snapshots} WHERE r > 0 AND c / r >= 100 QUALIFY place <= 10
),
payload AS (
    SELECT snapshot,
        row_number() OVER (PARTITION BY snapshot ORDER BY category DESC, place)::INT AS "position",
        maketxt AS make, modeltxt AS model, yeartxt AS "year", "value", category
    FROM chosen
),
fingerprint AS (
    SELECT snapshot, count(*) AS payload_rows,
        sha256(string_agg(concat_ws('-', make, model, "year", "value", category), '|'
            ORDER BY "position")) AS payload_hash
    FROM payload GROUP BY snapshot
)"""


def _responses_cte(name: str) -> str:
    return f"""
{name}_answers AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT'
        THEN coalesce(json_array_length(document, '$.results'), 0)::BIGINT END AS listed
    FROM (
        SELECT DISTINCT *,
            CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
        FROM {name}_responses
    )
),
{name}_elements AS (
    SELECT response_id, make, model, model_year, unnest(items) AS item,
        (generate_subscripts(items, 1) - 1)::INT AS result_index
    FROM (SELECT *, json_extract(document, '$.results[*]') AS items FROM {name}_answers)
    WHERE listed > 0
)"""


def json_integer_sql(field: str, absent: str = "0") -> str:
    """Return SQL that extracts an integer JSON field from `item`, or `absent` if it is missing."""
    return f"""CASE WHEN NOT json_exists(item, '$.{field}') THEN {absent}
        WHEN json_type(item, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(item ->> '$.{field}' AS BIGINT) END"""


def _json_text_sql(field: str, absent: str) -> str:
    return f"if(json_exists(item, '$.{field}'), item ->> '$.{field}', '{absent}')"


COMPLAINT_FEED_COLUMNS = (
    f"cmplid, {VEHICLE_KEY}, crash, fire, injured, deaths, compdesc, cdescr, ldate"
)

COMPLAINT_RECORDS_CTE = f"""{_responses_cte("complaint")},
complaint_records AS (
    SELECT response_id, result_index, item ->> '$.odiNumber' AS cmplid,
        make AS maketxt, model AS modeltxt, model_year AS yeartxt,
        if((item -> '$.crash')::VARCHAR = 'true', 'Y', 'N') AS crash,
        if((item -> '$.fire')::VARCHAR = 'true', 'Y', 'N') AS fire,
        {json_integer_sql("numberOfInjuries")} AS injured, {json_integer_sql("numberOfDeaths")} AS deaths,
        item ->> '$.components' AS compdesc, item ->> '$.summary' AS cdescr,
        item ->> '$.dateComplaintFiled' AS ldate
    FROM complaint_elements WHERE cmplid <> ''
)"""

RECALL_FEED_COLUMNS = f"campno, {VEHICLE_KEY}, compname, desc_defect, rcdate, potaff"

RECALL_RECORDS_CTE = f"""{_responses_cte("recall")},
recall_records AS (
    SELECT *, item ->> '$.CampaignNumber' AS campno,
        {_json_text_sql("Make", "UNKNOWN")} AS maketxt, {_json_text_sql("Model", "UNKNOWN")} AS modeltxt,
        coalesce(item ->> '$.ModelYear', '9999') AS yeartxt,
        {_json_text_sql("Component", "")} AS compname, {_json_text_sql("Summary", "")} AS desc_defect,
        {_json_text_sql("ReportReceivedDate", "")} AS rcdate,
        {json_integer_sql("PotentialUnitsAffected")} AS potaff
    FROM recall_elements WHERE campno <> ''
)"""

LISTED_IDS_CTE = """
listed_ids AS (
    SELECT DISTINCT state_key, element ->> '$' AS seen_id FROM (
        SELECT state_key,
            unnest(json_extract(if(json_valid(state_value), state_value, '[]'), '$[*]')) AS element
        FROM etl_state WHERE state_key IN ('seen_odi_numbers', 'seen_campaign_numbers')
    ) WHERE seen_id <> '' AND json_type(element) NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
)"""

DUMP_COLUMNS = f"cmplid, {VEHICLE_KEY}, crash, fire, injured, deaths, compdesc, ldate"


def _dump_field_sql(name: str) -> str:
    value_sql = f"nullif(fields[list_position(header, '{name.upper()}')], '')"
    if name in ("injured", "deaths"):
        digits_sql = rf"regexp_extract({value_sql}, '^([0-9]{{1,18}})(\.0)?$', 1)"
        return f"coalesce(try_cast({digits_sql} AS BIGINT), 0) AS {name}"
    return f"{value_sql} AS {name}"


_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^"|][^|]*|)\|'

DUMP_LINES_CTE = f"""
decoded AS (
    SELECT line_id, file_name, coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(line_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)), ''), '')
        AS line
    FROM complaint_file_lines
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line || '|', '(?:{_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(line || '|', '{_FIELD_PATTERN}', 1),
        lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM decoded
),
headers AS (
    SELECT file_name, line_id AS header_id, fields AS header FROM split
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
),
dump_lines AS (
    SELECT line_id, file_name, header_id, {", ".join(map(_dump_field_sql, DUMP_COLUMNS.split(", ")))},
        CASE WHEN line_id = header_id THEN 'header' WHEN line = '' THEN 'blank'
            WHEN NOT coalesce(len(fields) <= len(header), false) THEN 'malformed'
            WHEN cmplid IS NULL THEN 'missing_id' ELSE 'accepted' END AS status
    FROM split JOIN headers USING (file_name)
),
accepted AS (SELECT * FROM dump_lines WHERE status = 'accepted')"""
