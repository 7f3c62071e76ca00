"""Tests that incidents resolve to the correct vehicle for edge-case IDs and names."""

from itertools import combinations, product

from pyspark.sql import functions as F

from recallgap.operators.incidents import incidents_of
from recallgap.operators.names import STANDARD_VEHICLE_KEY, normalize_vehicles
from recallgap.schemas import VEHICLE_KEY
from tests.support import count_rows, make_complaints, sorted_rows, table


def make_input_tables(spark, complaint_rows):
    lookup_dfs = table(spark, "make_aliases"), table(spark, "model_catalog")
    return table(spark, "complaints", complaint_rows), *lookup_dfs


def test_incident_vehicle_matches_normalized_complaint_vehicle(spark):
    # Synthetic names. The last is a placeholder that is replaced with invalid UTF-8 below.
    raw_names = [
        None,
        "",
        " ",
        "/",
        "a/b",
        "%",
        "%2F",
        "a+b  c",
        "é😀\n",
        " 2021.0 ",
        "BROKEN",
    ]
    rows = [
        row
        for vehicle in product(raw_names, repeat=3)
        for row in make_complaints(vehicle)
    ]
    complaints, *lookup_dfs = make_input_tables(spark, rows)
    invalid_utf8 = F.lit(b"A\xe9").cast("string")
    complaints = complaints.withColumns(
        {name: F.replace(name, F.lit("BROKEN"), invalid_utf8) for name in VEHICLE_KEY}
    )
    expected = count_rows(
        normalize_vehicles(complaints, *lookup_dfs), "cmplid", *STANDARD_VEHICLE_KEY
    )
    assert (
        count_rows(
            incidents_of(complaints, *lookup_dfs), "incident_id", *STANDARD_VEHICLE_KEY
        )
        == expected
    )


def test_min_complaint_id_determines_vehicle_whether_above_or_below_incident_id(spark):
    suffix_pairs = list(combinations(["", "10", "4", "5", "50", "9"], 2))
    rows = [
        row
        for n, pair in enumerate(suffix_pairs)
        for suffix, model in zip(pair, ("LEAST", "OTHER"))
        for row in make_complaints(
            ("A", model, "2021"), cmplid=f"{n}-{suffix}", odino=f"{n}-5"
        )
    ]
    assert count_rows(incidents_of(*make_input_tables(spark, rows)), "model") == {
        ("LEAST",): len(suffix_pairs)
    }


def test_handles_null_and_duplicate_ids(spark):
    vehicle_a = ("A", "ONE", "2021")
    vehicle_b = ("B", "TWO", "2022")
    rows = make_complaints(vehicle_a, 2, cmplid="1") + make_complaints(
        vehicle_b, cmplid=None, odino="1"
    )
    rows += make_complaints((None, None, None), cmplid="2")
    rows += make_complaints(vehicle_a, cmplid="3", odino="2") + make_complaints(
        vehicle_a, 2, cmplid=None
    )
    incidents = incidents_of(*make_input_tables(spark, rows))
    assert sorted_rows(
        incidents, "incident_id", "complaint_rows", *STANDARD_VEHICLE_KEY
    ) == [
        ("1", 3, "A", "ONE", 2021),
        ("2", 2, None, None, None),
        (None, 2, None, None, None),
    ]
