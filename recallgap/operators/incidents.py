"""Deduplicate complaints into incidents with normalized vehicle names and parsed dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.functions.complaints import extract_system
from recallgap.functions.dates import parse_date
from recallgap.functions.text import null_if_empty
from recallgap.operators.names import normalize_vehicles
from recallgap.schemas import INCIDENTS, VEHICLE_KEY


def _any_yes(flag: str) -> Column:
    return F.bool_or(F.trim(flag).isin("Y", "y").eqNullSafe(True)).alias(flag)


def _encode_vehicle_path() -> Column:
    """Encode the vehicle key as a string like 'FORD/ONE/2021'.

    A string compresses far better than a struct. Null fields are encoded as empty strings; both
    are later normalized to null.
    """
    return F.concat_ws(
        "/", *(F.url_encode(F.coalesce(name, F.lit(""))) for name in VEHICLE_KEY)
    )


def _decode_vehicle_path(path_col: str) -> dict[str, Column]:
    """Decode the output of `_encode_vehicle_path` back into vehicle key columns."""
    return {
        name: F.url_decode(F.split(path_col, "/")[i])
        for i, name in enumerate(VEHICLE_KEY)
    }


def _incident_sort_key() -> Column:
    """Build a key that sorts an incident's rows by `cmplid` without repeating the incident ID."""
    cmplid = F.col("cmplid")
    incident_id = F.col("incident_id")
    return (
        F.when(cmplid < incident_id, F.concat(F.lit("1"), cmplid))
        .when(cmplid == incident_id, "2")
        .when(cmplid > incident_id, F.concat(F.lit("3"), cmplid))
    )


def incidents_of(
    complaints: DataFrame, aliases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate complaints to one row per incident, keyed by `odino` or, if missing, `cmplid`.

    An incident has one complaint row per component, each repeating the same harm values, so injury
    and death counts use max rather than sum. The vehicle comes from the row with the minimum
    `cmplid`. Rows are partially aggregated before the shuffle, and names are normalized only
    afterwards. Incidents have few rows to combine, so shuffle size depends mainly on row width.
    """
    incident_id = F.coalesce(null_if_empty(F.col("odino")), "cmplid")
    systems = F.array_join(F.sort_array(F.collect_set("system_name")), ";")
    incidents = (
        complaints.withColumns(
            {"incident_id": incident_id, "system_name": extract_system("compdesc")}
        )
        .withColumns(
            {"vehicle": _encode_vehicle_path(), "row_order": _incident_sort_key()}
        )
        .groupBy("incident_id")
        .agg(
            F.count("*").alias("complaint_rows"),
            *map(_any_yes, ("crash", "fire")),
            *(
                F.max(F.zeroifnull(count_col)).alias(count_col)
                for count_col in ("injured", "deaths")
            ),
            F.min(parse_date("faildate")).alias("failed_date"),
            F.min(parse_date("ldate")).alias("filed_date"),
            F.min_by("vehicle", "row_order").alias("vehicle"),
            systems.alias("systems"),
        )
        .withColumns(_decode_vehicle_path("vehicle"))
        .withColumn("systems", null_if_empty(F.col("systems")))
    )
    return normalize_vehicles(incidents, aliases, catalog).select(*INCIDENTS.names)
