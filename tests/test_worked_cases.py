"""Test catalog plans on small synthetic tables against hand-computed expected rows."""

import hashlib
from datetime import date

import pytest

from recallgap.plans.catalog import discover_plans
from tests.support import (
    RUN_TIME,
    make_complaints,
    make_recalls,
    response,
    sorted_rows,
    write_tables,
)

A, B, C, D = ((make, "ONE", "2021") for make in "ABCD")
RUN_DATE = RUN_TIME.date()
NAME_LOOKUP_TABLES = {
    "make_aliases": [("CHEVY", "CHEVROLET")],
    "model_catalog": [(1, "CHEVROLET", "ZK-137")],
}


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a named plan on the given tables and returns its sorted rows."""

    def run_plan(name: str, options: dict | None = None, **tables) -> list[tuple]:
        return sorted_rows(
            discover_plans()[name](
                spark, write_tables(tmp_path, tables), **options or {}
            )
        )

    return run_plan


def make_complaints_for_models(*model_counts: tuple[str, int]) -> list[dict]:
    return [
        row
        for model, n in model_counts
        for row in make_complaints(("A", model, "2021"), n)
    ]


def campaigns(*campaign_numbers: str) -> list[dict]:
    return [{"CampaignNumber": number} for number in campaign_numbers]


def make_odi_records(*odi_numbers) -> list[dict]:
    return [{"odiNumber": number} for number in odi_numbers]


def test_normalize_vehicles(result):
    rows = make_complaints((" chevy ", "zk  137", " 2021.0"), cmplid="1")
    rows += make_complaints(("kia", "zk  137", "21"), cmplid="2")
    rows += make_complaints((" ", None, "9999"), cmplid="3")
    assert result("normalize_vehicles", complaints=rows, **NAME_LOOKUP_TABLES) == [
        ("1", "CHEVROLET", "ZK-137", 2021),
        ("2", "KIA", "ZK 137", None),
        ("3", None, None, None),
    ]


def test_cleaned_risk_scores(result):
    rows = make_complaints(("CHEVY", "ZK137", "2021"), 30)
    rows += make_complaints(("chevrolet", "ZK-137", "2021.0"), 22)
    recalls = make_recalls(("Chevy", "zk 137", "2021"), 2)
    assert result(
        "cleaned_risk_scores", complaints=rows, recalls=recalls, **NAME_LOOKUP_TABLES
    ) == [("CHEVROLET", "ZK-137", 2021, 52, 2, 26.0, "MEDIUM", 2)]


def test_match_model_variants(result):
    catalog = [
        (n, "A", name) for n, name in enumerate(["F-150", "F250", "MAXA", "MAXI"])
    ]
    rows = make_complaints_for_models(
        ("F150", 2), ("F350", 1), (" maxi", 1), ("MAXO", 1), ("MXO", 1), ("F250", 5)
    )
    assert result("match_model_variants", complaints=rows, model_catalog=catalog) == [
        ("A", " maxi", 1, "MAXI", 0),
        ("A", "F150", 2, "F-150", 1),
        ("A", "F350", 1, None, None),
        ("A", "MAXO", 1, "MAXA", 1),
        ("A", "MXO", 1, None, None),
    ]


def test_model_variant_clusters(result):
    rows = make_complaints_for_models(
        ("COLD", 1), ("cord", 5), ("W-ORD", 2), ("X1", 1), ("X2", 3)
    )
    assert result("model_variant_clusters", complaints=rows) == [
        ("A", "COLD", 1, "cord", 3, 8),
        ("A", "W-ORD", 2, "cord", 3, 8),
        ("A", "X1", 1, "X1", 1, 1),
        ("A", "X2", 3, "X2", 1, 3),
        ("A", "cord", 5, "cord", 3, 8),
    ]


def test_long_model_names_are_compared_without_truncation(result):
    long_name = "LONG" * 2000
    rows = make_complaints_for_models(
        (long_name + "A", 2), (long_name + "B", 1), (long_name + "CC", 1)
    )
    assert result(
        "match_model_variants", complaints=rows, model_catalog=[(1, "A", long_name)]
    ) == [
        ("A", long_name + "A", 2, long_name, 1),
        ("A", long_name + "B", 1, long_name, 1),
        ("A", long_name + "CC", 1, None, None),
    ]
    clusters = result("model_variant_clusters", complaints=rows)
    assert [row[3] for row in clusters] == [
        long_name + "A",
        long_name + "A",
        long_name + "CC",
    ]


def test_colon_in_make_or_model_does_not_cause_key_collision(result):
    rows = make_complaints(("A:B", "C", "2021")) + make_complaints(("A", "B:C", "2021"))
    assert result("model_variant_clusters", complaints=rows) == [
        ("A", "B:C", 1, "B:C", 1, 1),
        ("A:B", "C", 1, "C", 1, 1),
    ]


def test_merge_seen_ids(result):
    state = [("seen_odi_numbers", '["1", "12", true, {"a": 1}, [3], ""]', None)]
    state += [("seen_campaign_numbers", '["cut off', None)]
    assert result(
        "merge_seen_ids",
        etl_state=state,
        complaint_responses=[response(1, A, *make_odi_records(12, 13, "13", None))],
        recall_responses=[response(1, A, *campaigns("x"))],
    ) == [
        ("seen_campaign_numbers", "x", True),
        ("seen_odi_numbers", "1", False),
        ("seen_odi_numbers", "12", False),
        ("seen_odi_numbers", "13", True),
    ]


def test_after_high_water_mark(result):
    existing_rows = [{"cmplid": complaint_id} for complaint_id in ("9", "100", "x999")]
    responses = [
        response(2, A, *make_odi_records(9, 50, 101, "abc")),
        response(1, A, *make_odi_records("101")),
    ]
    assert result(
        "after_high_water_mark", complaints=existing_rows, complaint_responses=responses
    ) == [
        (50, 2, 100, False),
        (101, 1, 100, True),
    ]


def test_feed_health(result):
    responses = [response(1, A, {}, 5)] * 2 + [
        response(2, B),
        response(3, A, body="<html>"),
    ]
    responses += [
        response(4, A, {}, http_status=503),
        response(5, A, http_status=None, body=None),
    ]
    assert result("feed_health", recall_responses=responses) == [
        ("recalls", RUN_DATE, 5, 1, 1, 1, 1, 1, 2, 2)
    ]


def test_feed_record_audit(result):
    next_week = RUN_TIME.replace(day=18)
    responses = [response(2, A, *make_odi_records(1, 2, 3, 4, 4, ""), "no record")] * 2
    assert result(
        "feed_record_audit",
        complaints=[{"cmplid": "1"}],
        etl_state=[("seen_odi_numbers", '["1", "2"]', None)],
        complaint_responses=[
            *responses,
            response(1, A, *make_odi_records(3), fetched_at=next_week),
        ],
        recall_responses=[response(1, A, {"campaignNumber": "x"})],
    ) == [
        ("complaints", RUN_DATE, 6, 1, 1, 1, 2, 1, False),
        ("complaints", date(2026, 1, 12), 1, 0, 0, 0, 0, 1, False),
        ("recalls", RUN_DATE, 1, 1, 0, 0, 0, 0, True),
    ]


def test_file_store_differences(result):
    lines = [b"CMPLID|MAKETXT|INJURED", b"1|old|7", b"1|a|2.0", b"2||", b"3|new|1"]
    assert result(
        "file_store_differences",
        complaint_file_lines=[(n, "f", line) for n, line in enumerate(lines)],
        complaints=[{"cmplid": "1", "maketxt": "A"}, {"cmplid": "2", "maketxt": ""}],
    ) == [("1", "injured", "0", "2"), ("1", "maketxt", "A", "a")]


def test_cross_feed_duplicates(result):
    rows = make_complaints(A, cmplid="7", compdesc="X") + make_complaints(A, cmplid="8")
    rows += make_complaints(B, cmplid="9", odino="7", compdesc="X")
    rows += make_complaints(B, cmplid="10", odino="7", compdesc="Y")
    assert result("cross_feed_duplicates", complaints=rows) == [
        ("7", *A, 2, "10", True)
    ]


def test_complaint_quality_profile(result):
    flags = [None, "", " ", "Y ", "y", "Y", "N"]
    rows = [row for flag in flags for row in make_complaints(A, crash=flag, injured=-1)]
    profile = {
        row[0]: row[1:] for row in result("complaint_quality_profile", complaints=rows)
    }
    assert profile["crash"] == (7, 1, 2, 1, 1, 2) and profile["injured"] == (
        7,
        0,
        0,
        0,
        7,
        0,
    )


def test_build_incident_table(result):
    common_fields = {"odino": "5", "injured": 2}
    rows = make_complaints(
        ("chevy", "zk137", "21"), cmplid="10", compdesc="b:x", **common_fields
    )
    rows += make_complaints(
        A, cmplid="9", compdesc=" a", crash=" y", ldate="20230102", **common_fields
    )
    rows += make_complaints(A, cmplid="5", odino="", compdesc="B", ldate="01/01/2023")
    rows += make_complaints(A, cmplid="6")
    assert result("build_incident_table", complaints=rows, **NAME_LOOKUP_TABLES) == [
        (
            "5",
            3,
            "CHEVROLET",
            "ZK-137",
            None,
            date(2023, 1, 1),
            None,
            True,
            False,
            2,
            0,
            "A;B",
        ),
        ("6", 1, "A", "ONE", 2021, None, None, False, False, 0, 0, None),
    ]


def test_top_recalled_vehicles(result):
    rows = (
        make_recalls(A, 2, potaff=10)
        + make_recalls(A)
        + make_recalls(B, 2)
        + make_recalls(C, potaff=9)
    )
    rows += make_recalls(("A", "ONE", "2019"), 5)
    assert result("top_recalled_vehicles", recalls=rows) == [(*A, 3, 20), (*B, 2, None)]


def test_unrecalled_defects_and_make_responsiveness(result):
    rows = make_complaints(A, 50, compdesc="seats:x") + make_complaints(
        A, compdesc="SEATS", fire="Y"
    )
    rows += make_complaints(A, 60, compdesc="ENGINE", ldate="20230101")
    rows += make_complaints(A, 50, compdesc="LAMPS")
    tables = {
        "complaints": rows,
        "recalls": make_recalls(A, 2, compname="Engine:Y", rcdate="20230111"),
    }
    assert result("unrecalled_defects", **tables) == [(*A, "SEATS", 51, 1, 2)]
    assert result("make_responsiveness", **tables) == [("A", 2, 1, 0.5, 51, 10.0)]


def test_recall_vehicle_families(result):
    vehicle_campaigns = [(C, "y"), (B, "xy"), (A, "x"), (D, "z")]
    responses = [
        response(n, vehicle, *campaigns(*ids))
        for n, (vehicle, ids) in enumerate(vehicle_campaigns)
    ]
    assert result("recall_vehicle_families", recall_responses=responses) == [
        (*A, *A, 3, 2),
        (*B, *A, 3, 2),
        (*C, *A, 3, 2),
        (*D, *D, 1, 1),
    ]


def test_recall_campaign_vehicles(result):
    record = {"CampaignNumber": "x", "Make": "B", "Model": "ONE", "ModelYear": 2021}
    assert result(
        "recall_campaign_vehicles",
        recalls=make_recalls(A, campno="x"),
        recall_responses=[response(5, C, record), response(3, C, record)],
    ) == [("x", *A, True, None), ("x", *B, False, 3)]


def test_zero_recall_evidence_and_risk_scores_all_campaigns(result):
    tables = {
        "complaints": [
            row for vehicle in (A, B, C, D) for row in make_complaints(vehicle, 60)
        ],
        "recall_responses": [
            response(1, A, *campaigns("x", "y", "x")),
            response(2, B),
            response(3, B, http_status=500),
            response(4, C, *campaigns("z"), http_status=500),
        ],
    }
    assert result("zero_recall_evidence", **tables) == [
        (*A, 60, 1, RUN_TIME, "RECALLS_LISTED"),
        (*B, 60, 2, RUN_TIME, "NONE_LISTED"),
        (*C, 60, 1, None, "LOOKUP_FAILED"),
        (*D, 60, 0, None, "NEVER_ASKED"),
    ]
    assert result("risk_scores_all_campaigns", **tables)[:2] == [
        (*A, 60, 0, 2, 30.0, "MEDIUM", True),
        (*B, 60, 0, 0, None, "MEDIUM", False),
    ]


def test_overview_metrics_and_ratio_ranking(result):
    counts = {A: (201, 0), B: (61, 4), C: (100, 3), D: (50, 1)}
    tables = {
        "complaints": [
            row
            for vehicle, (n, _) in counts.items()
            for row in make_complaints(vehicle, n)
        ],
        "recalls": [
            row
            for vehicle, (_, n) in counts.items()
            for row in make_recalls(vehicle, n)
        ],
    }
    assert result("overview_metrics", **tables) == [(8, 412, 3, 1, 1)]
    assert result("ratio_ranking", **tables) == [
        (1, *C, 100, 3, 33.3, "MEDIUM"),
        (2, *B, 61, 4, 15.3, "MEDIUM"),
    ]


def test_risk_alert_and_recall_history_for_single_vehicle(result):
    tables = {
        "complaints": make_complaints(A, 201, ldate="20230331") + make_complaints(A, 9),
        "recalls": make_recalls(A, rcdate="20230411", potaff=5)
        + make_recalls(A, 2, rcdate="20240101"),
    }
    quarter_range = {"first": date(2022, 12, 31), "last": date(2023, 6, 30)}
    assert result("risk_score_history", quarter_range, **tables) == [
        (date(2023, 3, 31), *A, 201, 0, None, "HIGH"),
        (date(2023, 6, 30), *A, 201, 1, 201.0, "MEDIUM"),
    ]
    week_range = {"first": date(2023, 3, 27), "last": date(2023, 4, 17)}
    zero_recall_hash, ratio_risk_hash = (
        hashlib.sha256(b"A-ONE-2021-" + suffix).hexdigest()
        for suffix in (b"201-ZERO_RECALL", b"201.0-RATIO_RISK")
    )
    assert result("alert_history", week_range, **tables) == [
        (date(2023, 3, 27), 0, None, False),
        (date(2023, 4, 3), 1, zero_recall_hash, True),
        (date(2023, 4, 10), 1, zero_recall_hash, False),
        (date(2023, 4, 17), 1, ratio_risk_hash, True),
    ]
    assert result("alert_follow_up", week_range, **tables) == [
        (*A, date(2023, 4, 3), "ZERO_RECALL", 3, date(2023, 4, 11), 8)
    ]
    assert result("target_recall_history", **tables) == [
        (*A, 2023, 1, 5, 1),
        (*A, 2024, 2, None, 3),
    ]


def test_risk_tier_backtest(result):
    rows = make_complaints(A, 60, ldate="20230331") + make_complaints(
        B, 51, ldate="20100101"
    )
    rows += make_complaints(A, 3, ldate="20240331", deaths=1) + make_complaints(
        A, ldate="20230401"
    )
    rows += make_complaints(B, 9, ldate="20240401") + make_complaints(
        C, 99, ldate="20230401"
    )
    single_quarter = {"first": date(2023, 3, 31), "last": date(2023, 3, 31)}
    recalls = make_recalls(B, 2, rcdate="20231001") + make_recalls(A, rcdate="20240401")
    assert result(
        "risk_tier_backtest", single_quarter, complaints=rows, recalls=recalls
    ) == [(date(2023, 3, 31), "MEDIUM", 2, 111, 4, 3, 1, 1.5, 0.5)]


def test_incident_risk_scores(result):
    rows = make_complaints(A, 150, odino="one") + make_complaints(A, 60)
    assert result("incident_risk_scores", complaints=rows) == [
        (*A, 210, 61, 0, "HIGH", "MEDIUM", True)
    ]


def test_severity_trends(result):
    rows = make_complaints(("A", "", "2020"), 3) + make_complaints(
        ("A", "", "2020"), crash="Y"
    )
    rows += (
        make_complaints(A, deaths=2)
        + make_complaints(A)
        + make_complaints(("A", "", "2023"))
    )
    assert result("severity_trends", complaints=rows) == [
        ("A", 2020, 4, 1, 0, 0.25, None, None),
        ("A", 2021, 2, 1, 2, 0.5, 0.25, True),
        ("A", 2023, 1, 0, 0, 0.0, None, None),
    ]


def test_supplier_quality(result):
    supplier_rows = [(n, n, "SEATS", "ACME", 2020, None) for n in range(6)]
    supplier_rows += [
        (6, 0, "SEATS", "ACME", 2021, 2021),
        (7, 0, "SEATS", "GONE", 2010, 2020),
    ]
    rows = [
        row | {"compdesc": "Seats:x"}
        for row in make_complaints_for_models(*zip("012345", [51] * 5 + [50]))
    ]
    catalog = [(n, "A", str(n)) for n in range(6)]
    assert result(
        "supplier_quality",
        complaints=rows,
        model_catalog=catalog,
        component_suppliers=supplier_rows,
    ) == [("ACME", "SEATS", 305, 6, 5, True)]


def test_component_hierarchy_totals(result):
    rows = make_complaints(
        A, compdesc="a:: b ", crash="Y", injured=2
    ) + make_complaints(A, compdesc="A")
    rows += make_complaints(A, 3, compdesc="C") + make_complaints(A, compdesc=" :")
    assert result("component_hierarchy_totals", complaints=rows) == [
        ("A", 1, 2, 1, 0, 2, 0, 0.4),
        ("A:B", 2, 1, 1, 0, 2, 0, 0.5),
        ("C", 1, 3, 0, 0, 0, 0, 0.6),
    ]


def test_emerging_defects(result):
    rows = make_complaints(A, 3, compdesc="X", ldate="20240701")
    rows += make_complaints(B, compdesc="Y", ldate="06/30/2025")
    rows += make_complaints(B, 9, compdesc="X", ldate="20240630")
    assert result("emerging_defects", complaints=rows) == [
        (*A, "X", 3, 3, 0, 1, None, 4.0, True),
        (*B, "Y", 1, 1, 0, 3, None, 4.0, False),
    ]
    extended_window_rows = result(
        "emerging_defects", {"first": date(2024, 6, 30)}, complaints=rows
    )
    assert extended_window_rows[0] == pytest.approx(
        (*A, "X", 3, 3, 9, 10, 10 / 9, 13 * 9 / 360, False)
    )


def test_recall_effectiveness(result):
    counts = {
        ("X", "20230102"): 4,
        ("X", "20230701"): 1,
        ("Y", "20230630"): 2,
        ("Y", "20231227"): 2,
    }
    counts |= {("X", "20230101"): 9, ("Y", "20231228"): 9, (None, "20230701"): 9}
    rows = [
        r
        for (component, ldate), n in counts.items()
        for r in make_complaints(A, n, compdesc=component, ldate=ldate)
    ]
    recalls = [
        r
        for vehicle in (A, B)
        for r in make_recalls(
            vehicle, campno=vehicle[0], compname="x", rcdate="20230701"
        )
    ]
    assert result("recall_effectiveness", complaints=rows, recalls=recalls) == [
        ("A", "X", date(2023, 7, 1), 4, 1, 2, 2, 0.25, True),
        ("B", "X", date(2023, 7, 1), 0, 0, 0, 0, None, None),
    ]


def test_repeat_recalls(result):
    recall_dates = {
        "1": "20220110",
        "2": "20220120",
        "3": "01/20/2022",
        "4": "20220125",
        "5": "never",
    }
    recalls = make_recalls(A, compname="SEATS", rcdate="20220115")
    recalls += make_recalls(B, compname="BRAKES", rcdate="20220115")
    for campno, rcdate in recall_dates.items():
        recalls += make_recalls(A, campno=campno, compname="BRAKES:HOSE", rcdate=rcdate)
    rows = make_complaints(A, compdesc="BRAKES", ldate="20220109", crash="Y")
    rows += make_complaints(A, 2, compdesc="BRAKES:PAD", ldate="20220110", fire="Y")
    rows += make_complaints(A, 4, compdesc="BRAKES", ldate="20220119")
    rows += make_complaints(A, 8, compdesc="BRAKES", ldate="20220120")
    rows += make_complaints(A, 16, compdesc="SEATS", ldate="20220118")
    first_date, second_date, third_date = (date(2022, 1, day) for day in (10, 20, 25))
    assert result("repeat_recalls", complaints=rows, recalls=recalls) == [
        ("2", *A, "BRAKES", second_date, first_date, 6, 2, 10),
        ("3", *A, "BRAKES", second_date, first_date, 6, 2, 10),
        ("4", *A, "BRAKES", third_date, second_date, 8, 0, 5),
    ]


def test_investigation_priorities(result):
    counts_by_make = {
        "A": (9, 3),
        "B": (3, 1),
        "C": (3, 1),
        "D": (2, 2),
        "E": (2, 0),
        "F": (0, 0),
    }
    rows = []
    for make, (num_recent, num_severe) in counts_by_make.items():
        vehicle = (make, "ONE", "2021")
        rows += make_complaints(vehicle, 51) + make_complaints(
            vehicle, num_recent - num_severe, ldate="20250101"
        )
        rows += make_complaints(vehicle, num_severe, ldate="20250101", crash="Y")
    actual = result("investigation_priorities", complaints=rows)
    assert [row[4:] for row in actual] == [
        (9, 3, 1 / 3, 1),
        (3, 1, 1 / 3, 2),
        (3, 1, 1 / 3, 2),
        (2, 2, 1.0, 1),
        (2, 0, 0.0, 3),
        (0, 0, 0.0, 4),
    ]
