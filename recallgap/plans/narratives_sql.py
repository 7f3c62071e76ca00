"""DuckDB SQL equivalents of the `narratives` plans that have exact results."""

from recallgap.plans.shared_sql import VEHICLE_KEY, HAS_COMPLETE_VEHICLE_KEY


def _keyword_mentions_sql(keyword: str) -> str:
    pattern = "".join(
        r"[ \t\r\n]+" if c == " " else f"[{c}{c.upper()}]" for c in keyword
    )
    return rf"""
SELECT {VEHICLE_KEY}, '{keyword}' AS keyword,
    count(*) FILTER (regexp_matches(cdescr, '(^|[^\pL\p{{Nd}}]){pattern}')) AS mentions,
    count(*) AS narratives, mentions / narratives AS mention_share
FROM complaints WHERE {HAS_COMPLETE_VEHICLE_KEY} AND trim(cdescr, ' ') <> ''
GROUP BY {VEHICLE_KEY} HAVING mentions > 0"""


NARRATIVE_KEYWORDS = " UNION ALL ".join(
    map(_keyword_mentions_sql, ["fire", "smoke", "stall", "brake failure"])
)
