"""DuckDB SQL reference queries for the `cleaning` plans."""

from recallgap.plans.shared_sql import (
    DUMP_COLUMNS,
    DUMP_LINES_CTE,
    IS_KNOWN_YEAR,
    SCORE_COLUMNS,
    VEHICLE_KEY,
    parse_date_sql,
)

_INVALID_CONDITIONS = {
    "cmplid": "false",
    "maketxt": "maketxt = 'UNKNOWN'",
    "modeltxt": "modeltxt = 'UNKNOWN'",
    "yeartxt": f"NOT ({IS_KNOWN_YEAR})",
    "crash": "crash NOT IN ('Y', 'N')",
    "fire": "fire NOT IN ('Y', 'N')",
    "injured": "injured < 0",
    "deaths": "deaths < 0",
    "compdesc": "false",
    "cdescr": "false",
    "ldate": f"{parse_date_sql('ldate')} IS NULL",
}


def _column_profile_sql(column: str) -> str:
    count_exprs = ", ".join(
        f"count(*) FILTER (kind = '{kind}') AS {kind}_count"
        for kind in ("null", "blank", "padded", "invalid", "valid")
    )
    text_expr = f"{column}::VARCHAR"
    return f"""
SELECT '{column}' AS column_name, count(*) AS row_count, {count_exprs}
FROM (
    SELECT CASE WHEN {column} IS NULL THEN 'null' WHEN trim({text_expr}, ' ') = '' THEN 'blank'
        WHEN trim({text_expr}, ' ') <> {text_expr} THEN 'padded' WHEN {_INVALID_CONDITIONS[column]} THEN 'invalid'
        ELSE 'valid' END AS kind
    FROM complaints
)"""


def _column_diff_sql(column: str) -> str:
    is_count = column in ("injured", "deaths")
    stored_expr = f"coalesce(s.{column}, 0)" if is_count else f"nullif(s.{column}, '')"
    return f"""
SELECT cmplid, '{column}' AS column_name, {stored_expr}::VARCHAR AS stored_value,
    f.{column}::VARCHAR AS file_value
FROM complaints s JOIN latest f USING (cmplid) WHERE stored_value IS DISTINCT FROM file_value"""


def _normalize_name_sql(column: str) -> str:
    return f"nullif(upper(regexp_replace(trim({column}, ' '), ' +', ' ', 'g')), '')"


def _standardise_vehicles_sql(source_query: str) -> str:
    return rf"""
SELECT t.*, coalesce((
        SELECT min(k.modeltxt) FROM model_catalog k
        WHERE k.maketxt = t.make AND translate(k.modeltxt, ' -', '') = t.form
    ), tidy_model) AS model
FROM (
    SELECT s.*, coalesce(a.maketxt, {_normalize_name_sql("s.maketxt")}) AS make,
        {_normalize_name_sql("modeltxt")} AS tidy_model, translate(tidy_model, ' -', '') AS form,
        CASE WHEN regexp_full_match(yeartxt, ' *[0-9]{{4}}(\.0)? *')
            THEN nullif(trim(yeartxt)[1:4]::INT, 9999) END AS model_year
    FROM ({source_query}) s LEFT JOIN make_aliases a ON alias_name = {_normalize_name_sql("s.maketxt")}
) t"""


def _extract_digits_sql(column: str) -> str:
    return f"regexp_replace({column}, '[^0-9]', '', 'g')"


def _within_one_edit_sql(a: str, b: str) -> str:
    """Build a predicate for an edit distance of at most 1.

    Checks each character position because DuckDB's `levenshtein` counts bytes.
    """
    return f"""list_bool_or([
        left({a}, i) = left({b}, i) AND (
            substr({a}, i + 2) IN (substr({b}, i + 1), substr({b}, i + 2))
            OR substr({a}, i + 1) = substr({b}, i + 2)
        ) FOR i IN range(length({a}) + 1)])"""


_SPELLINGS_CTE = """
spellings AS (
    SELECT maketxt, modeltxt, count(*) AS complaint_count FROM complaints
    WHERE maketxt IS NOT NULL AND modeltxt IS NOT NULL GROUP BY ALL
)"""

COMPLAINT_QUALITY_PROFILE = " UNION ALL ".join(
    map(_column_profile_sql, _INVALID_CONDITIONS)
)

CROSS_FEED_DUPLICATES = """
SELECT f.cmplid, f.maketxt, f.modeltxt, f.yeartxt, count(*) AS matching_rows,
    min(i.cmplid) AS first_match,
    bool_or(f.compdesc IS NOT DISTINCT FROM i.compdesc) AS same_component
FROM complaints f JOIN complaints i ON f.cmplid = i.odino WHERE f.odino IS NULL GROUP BY ALL"""

FILE_STORE_DIFFERENCES = f"""
WITH {DUMP_LINES_CTE},
latest AS (SELECT * FROM accepted QUALIFY line_id = max(line_id) OVER (PARTITION BY cmplid))
{" UNION ALL ".join(map(_column_diff_sql, DUMP_COLUMNS.split(", ")[1:]))}"""

NORMALIZE_DATES = f"""
SELECT cmplid, {parse_date_sql("ldate")} AS filed_date, {parse_date_sql("faildate")} AS failed_date,
    {parse_date_sql("datea")} AS added_date,
    CASE WHEN filed_date IS NULL THEN NULL WHEN length(ldate) = 8 THEN 'yyyyMMdd'
        WHEN length(ldate) = 10 THEN 'MM/dd/yyyy' ELSE 'yyyy-MM-dd HH:mm:ss' END AS filed_format
FROM complaints"""

NORMALIZE_VEHICLES = f"""
SELECT cmplid, make, model, model_year
FROM ({_standardise_vehicles_sql(f"SELECT cmplid, {VEHICLE_KEY} FROM complaints")})"""

_COMPLAINTS_UNION_RECALLS = f"""
SELECT {VEHICLE_KEY}, true AS is_complaint FROM complaints
UNION ALL SELECT {VEHICLE_KEY}, false FROM recalls"""

CLEANED_RISK_SCORES = f"""
SELECT make, model, model_year, {SCORE_COLUMNS}, spellings
FROM (
    SELECT make, model, model_year, count(*) FILTER (is_complaint) AS c, count(*) - c AS r,
        count(DISTINCT [{VEHICLE_KEY}]) FILTER (is_complaint) AS spellings
    FROM ({_standardise_vehicles_sql(_COMPLAINTS_UNION_RECALLS)})
    WHERE model_year BETWEEN 2020 AND 2024 AND NOT contains(model, 'CHILD SEAT')
        AND make NOT IN ('UNKNOWN', 'FIRESTONE', 'GOODYEAR', 'MICHELIN')
    GROUP BY make, model, model_year
) WHERE c > 50"""

MATCH_MODEL_VARIANTS = f"""
WITH {_SPELLINGS_CTE},
unlisted AS (
    SELECT *, upper(trim(modeltxt, ' ')) AS tidy
    FROM spellings ANTI JOIN model_catalog USING (maketxt, modeltxt)
),
nearest AS (
    SELECT maketxt, u.modeltxt, k.modeltxt AS matched_model, (tidy <> k.modeltxt)::INT AS edits
    FROM unlisted u JOIN model_catalog k USING (maketxt)
    WHERE {_extract_digits_sql("tidy")} = {_extract_digits_sql("k.modeltxt")} AND {_within_one_edit_sql("tidy", "k.modeltxt")}
    QUALIFY row_number() OVER (PARTITION BY maketxt, u.modeltxt ORDER BY edits, k.modeltxt) = 1
)
SELECT maketxt, modeltxt, complaint_count, matched_model, edits
FROM unlisted LEFT JOIN nearest USING (maketxt, modeltxt)"""

MODEL_VARIANT_CLUSTERS = f"""
WITH RECURSIVE {_SPELLINGS_CTE},
forms AS (
    SELECT *, translate(upper(modeltxt), ' -', '') AS form, {_extract_digits_sql("modeltxt")} AS digits
    FROM spellings
),
links AS (
    SELECT maketxt, a.modeltxt AS a, b.modeltxt AS b
    FROM forms a JOIN forms b USING (maketxt, digits)
    WHERE abs(length(a.form) - length(b.form)) <= 1 AND {_within_one_edit_sql("a.form", "b.form")}
),
reach AS (
    SELECT maketxt, a AS origin, b AS reached FROM links
    UNION SELECT maketxt, origin, b FROM reach JOIN links USING (maketxt) WHERE a = reached
)
SELECT s.*, first(m.modeltxt ORDER BY m.complaint_count DESC, m.modeltxt) AS cluster_model,
    count(*) AS cluster_size, sum(m.complaint_count)::BIGINT AS cluster_complaints
FROM spellings s JOIN reach ON reach.maketxt = s.maketxt AND origin = s.modeltxt
JOIN spellings m ON m.maketxt = s.maketxt AND m.modeltxt = reached GROUP BY ALL"""
