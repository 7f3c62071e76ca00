"""Example-based tests for risk scores, components, trends and the dashboard."""

from datetime import date

import pytest

from recallgap import rules
from recallgap.operators import components, dashboard, offenders, recalls, risk, trends
from tests.support import (
    make_complaints,
    make_recalls,
    sorted_rows,
    make_summary_df,
    table,
)

VEHICLE = ("FORD", "ONE", "2021")

# Maps (complaints, recalls) to the expected tier under the refresh, bootstrap and documented schemes.
TIER_CASES = {
    (51, 0): ("MEDIUM", "LOW", "LOW"),
    (99, 0): ("MEDIUM", "LOW", "LOW"),
    (100, 0): ("MEDIUM", "HIGH", "LOW"),
    (199, 0): ("MEDIUM", "HIGH", "LOW"),
    (200, 0): ("MEDIUM", "HIGH", "CRITICAL"),
    (201, 0): ("HIGH", "HIGH", "CRITICAL"),
    (299, 0): ("HIGH", "HIGH", "CRITICAL"),
    (300, 0): ("HIGH", "CRITICAL", "CRITICAL"),
    (500, 0): ("HIGH", "CRITICAL", "CRITICAL"),
    (501, 0): ("CRITICAL", "CRITICAL", "CRITICAL"),
    (60, 6): ("LOW", "LOW", "LOW"),
    (61, 6): ("MEDIUM", "LOW", "LOW"),
    (100, 2): ("MEDIUM", "MEDIUM", "LOW"),
    (200, 2): ("MEDIUM", "HIGH", "MEDIUM"),
    (300, 2): ("MEDIUM", "HIGH", "MEDIUM"),
    (301, 2): ("MEDIUM", "HIGH", "HIGH"),
    (2499, 25): ("MEDIUM", "MEDIUM", "LOW"),
}


@pytest.mark.parametrize(
    ("index", "scheme"), list(enumerate(rules.TIER_SCHEMES.values()))
)
def test_tier_boundaries(spark, index, scheme):
    summary_df = make_summary_df(
        spark, [(*VEHICLE, *counts) for counts in [*TIER_CASES, (50, 0)]]
    )
    scores_df = risk.score(summary_df, scheme)
    actual = sorted_rows(
        scores_df, "total_complaints", "total_recalls", "risk_category"
    )
    assert actual == sorted(
        (*counts, tiers[index]) for counts, tiers in TIER_CASES.items()
    )


def test_bootstrap_risk_ratio_rounds_half_up(spark):
    cases = {
        (343, 2): 171.5,
        (487, 3): 162.3,
        (245, 4): 61.3,
        (203, 20): 10.2,
        (60, 0): None,
    }
    scores_df = risk.bootstrap_risk_scores(
        make_summary_df(spark, [(*VEHICLE, *counts) for counts in cases])
    )
    actual = sorted_rows(scores_df, "total_complaints", "total_recalls", "risk_ratio")
    assert {(c, r): ratio for c, r, ratio in actual} == cases


def test_recall_join_does_not_duplicate_complaints_or_add_vehicles(spark):
    complaints_df = table(spark, "complaints", make_complaints(VEHICLE, 3))
    recalls_df = table(
        spark,
        "recalls",
        make_recalls(VEHICLE, 2) + make_recalls(("FORD", "one", "2021")),
    )
    assert sorted_rows(risk.vehicle_risk_summary(complaints_df, recalls_df)) == [
        (*VEHICLE, 3, 2)
    ]


def test_each_summary_applies_its_own_make_filter(spark):
    makes = ["MICHELIN", "GOODYEAR", "FIRESTONE", None]
    rows = [row for make in makes for row in make_complaints((make, "TIRE", "2021"))]
    complaints_df = table(spark, "complaints", rows)
    assert risk.vehicle_risk_summary(complaints_df, table(spark, "recalls")).isEmpty()
    assert sorted_rows(
        components.component_analysis(complaints_df), "total_complaints"
    ) == [(1,)]
    assert sorted_rows(
        components.build_component_cost_report(complaints_df), "total_complaints"
    ) == [(2,)]
    assert sorted_rows(trends.yearly_trends(complaints_df), "total_complaints") == [
        (4,)
    ]


def test_cost_report_ignores_deaths_and_sorts_null_costs_first(spark):
    rows = make_complaints(VEHICLE, 2, compdesc="BRAKES", injured=1, fire="Y")
    rows += make_complaints(VEHICLE, compdesc="BRAKES", crash="Y", deaths=1)
    rows += make_complaints(VEHICLE, compdesc="HORN")
    assert sorted_rows(
        components.build_component_cost_report(table(spark, "complaints", rows))
    ) == [
        (1, "HORN", 1, 0, None, None, None),
        (2, "BRAKES", 3, 1, 2, "$265,000", "$26,500"),
    ]


def test_repeat_offenders_sum_only_top_k_years_and_break_ties_by_name(spark):
    counts_by_year = {"2020": (5, 5), "2021": (4, 1), "2022": (1, 9), "2023": (3, 2)}
    rows = [
        row
        for year, counts in counts_by_year.items()
        for model, num_complaints in zip("AB", counts)
        for row in make_complaints(("FORD", model, year), num_complaints)
    ]
    offenders_df = offenders.repeat_offenders(table(spark, "complaints", rows), k=1)
    assert sorted_rows(offenders_df) == [("FORD", "A", 3, 12, "2020,2021,2023")]


def test_missing_year_breaks_streak(spark):
    years = [2010, 2011, 2012, 2014, 2015, 2017, 2018, 2019, 2020]
    rows = [
        row for year in years for row in make_complaints(("FORD", "A", str(year)), 2)
    ]
    assert sorted_rows(
        offenders.find_top_k_streaks(table(spark, "complaints", rows))
    ) == [
        ("FORD", "A", 2010, 2012, 3, 6),
        ("FORD", "A", 2017, 2020, 4, 8),
    ]


def test_quarterly_trends_count_only_valid_yyyymmdd_dates(spark):
    filing_dates = ["20230331", "20230401", "03/04/2023", "20231345", None]
    rows = [
        row for ldate in filing_dates for row in make_complaints(VEHICLE, ldate=ldate)
    ]
    trends_df = trends.complaint_trends(table(spark, "complaints", rows))
    assert sorted_rows(trends_df) == [(*VEHICLE, 2023, 1, 1), (*VEHICLE, 2023, 2, 1)]


def test_velocity_looks_back_twelve_calendar_months(spark):
    counts_by_date = {"20200115": 6, "20210101": 2, "20220201": 1}
    rows = [
        row
        for ldate, n in counts_by_date.items()
        for row in make_complaints(VEHICLE, n, ldate=ldate)
    ]
    assert sorted_rows(trends.complaint_velocity(table(spark, "complaints", rows))) == [
        (*VEHICLE, date(2020, 1, 1), 6, 6, 0, None),
        (*VEHICLE, date(2021, 1, 1), 2, 8, 6, 4.0),
        (*VEHICLE, date(2022, 2, 1), 1, 9, 0, None),
    ]


def test_pre_and_post_recall_window_boundaries(spark):
    rows = [
        row
        for power, day in enumerate(range(17, 23))
        for row in make_complaints(
            VEHICLE, 2**power, ldate=f"202306{day}", compdesc="A:B", injured=1
        )
    ]
    complaints_df = table(spark, "complaints", rows)
    recalls_df = table(
        spark,
        "recalls",
        make_recalls(VEHICLE, campno="R", rcdate="20230620", compname="a"),
    )
    assert sorted_rows(
        recalls.complaints_around_recalls(complaints_df, recalls_df, days=2)
    ) == [("R", date(2023, 6, 20), 2 + 4, 8 + 16, 4.0)]
    assert sorted_rows(recalls.recall_response_time(complaints_df, recalls_df)) == [
        ("R", "A", date(2023, 6, 20), 15, 15, date(2023, 6, 17), 3)
    ]


@pytest.fixture(params=["keys apart", "keys in one group"])
def key_groups(request, monkeypatch):
    """Run a test with the default key grouping, then with all keys sharing one recall date range."""
    if request.param == "keys in one group":
        monkeypatch.setattr(recalls, "_KEY_GROUPS", 1)


@pytest.fixture
def odd_history(spark, key_groups):
    """Return complaints and recalls with null keys, duplicate IDs, and invalid dates and components."""
    null_model_vehicle = ("FORD", None, "2021")
    component_dates = [
        ("A", "20230619"),
        ("A:X", "20230620"),
        ("B", "20230619"),
        ("C", "20230619"),
    ]
    component_dates += [
        ("B", "20230620"),
        (" :X", "20230619"),
        (None, "20230619"),
        ("A", "?"),
        ("A", None),
    ]
    complaint_rows = [
        row
        for vehicle in (VEHICLE, null_model_vehicle)
        for component, ldate in component_dates
        for row in make_complaints(
            vehicle, 2, cmplid="1", compdesc=component, ldate=ldate
        )
    ]
    recall_rows = make_recalls(
        VEHICLE, 2, campno="twice", compname="a", rcdate="20230620"
    )
    recall_rows += make_recalls(
        VEHICLE, campno="unreported", compname="D", rcdate="20230620"
    )
    recall_rows += make_recalls(
        null_model_vehicle, campno="nameless", compname="A", rcdate="20230620"
    )
    recall_rows += make_recalls(VEHICLE, compname="A") + make_recalls(
        VEHICLE, compname="", rcdate="20230620"
    )
    return table(spark, "complaints", complaint_rows), table(
        spark, "recalls", recall_rows
    )


def test_effectiveness_handles_null_keys_and_duplicate_ids(odd_history):
    recall_date = date(2023, 6, 20)
    assert sorted_rows(recalls.recall_effectiveness(*odd_history)) == [
        ("nameless", "A", recall_date, 0, 0, 0, 0, None, None),
        *[("twice", "A", recall_date, 2, 2, 4, 2, 2.0, False)] * 2,
        ("unreported", "D", recall_date, 0, 0, 6, 4, None, None),
    ]


def test_effectiveness_windows_extend_before_first_and_after_last_recall(
    spark, key_groups
):
    rows = [
        row
        for power, day in enumerate((17, 18, 19, 25, 26, 27))
        for component in "AB"
        for row in make_complaints(
            VEHICLE, 2**power, ldate=f"202306{day}", compdesc=component
        )
    ]
    recall_rows = make_recalls(VEHICLE, campno="first", rcdate="20230620", compname="A")
    recall_rows += make_recalls(VEHICLE, campno="last", rcdate="20230625", compname="A")
    tables = table(spark, "complaints", rows), table(spark, "recalls", recall_rows)
    assert sorted_rows(recalls.recall_effectiveness(*tables, days=2)) == [
        ("first", "A", date(2023, 6, 20), 2 + 4, 0, 2 + 4, 0, None, None),
        ("last", "A", date(2023, 6, 25), 0, 8 + 16, 0, 8 + 16, None, None),
    ]


def test_response_time_handles_null_keys_and_duplicate_ids(odd_history):
    recall_date = date(2023, 6, 20)
    assert sorted_rows(recalls.recall_response_time(*odd_history)) == [
        ("nameless", "A", recall_date, 0, 0, None, None),
        *[("twice", "A", recall_date, 4, 0, date(2023, 6, 19), 1)] * 2,
        ("unreported", "D", recall_date, 0, 0, None, None),
    ]


def test_response_time_counts_all_complaints_up_to_each_recall_date(spark, key_groups):
    rows = [
        row
        for power, ldate in enumerate(("19900101", "20230621", "20230625", "20230626"))
        for row in make_complaints(VEHICLE, ldate=ldate, compdesc="A", injured=2**power)
    ]
    recall_rows = make_recalls(VEHICLE, campno="first", rcdate="20230620", compname="A")
    recall_rows += make_recalls(VEHICLE, campno="last", rcdate="20230625", compname="A")
    tables = table(spark, "complaints", rows), table(spark, "recalls", recall_rows)
    columns = "campno", "prior_complaints", "prior_injuries", "first_complaint_date"
    assert sorted_rows(recalls.recall_response_time(*tables), *columns) == [
        ("first", 1, 1, date(1990, 1, 1)),
        ("last", 3, 1 + 2 + 4, date(1990, 1, 1)),
    ]


def test_pareto_percentages_are_relative_to_top_n_total(spark):
    counts = {"A": 50, "B": 30, "C": 20, "D": 10}
    rows = [
        row
        for component, n in counts.items()
        for row in make_complaints(VEHICLE, n, compdesc=component)
    ]
    analysis_df = components.component_analysis(table(spark, "complaints", rows))
    actual = sorted_rows(
        dashboard.compute_component_pareto(analysis_df, n=3),
        "component",
        "cumulative_pct",
    )
    assert actual == [("A", 50.0), ("B", 80.0), ("C", 100.0)]


@pytest.mark.parametrize(
    ("choice", "makes"),
    [
        ({}, "EDCBA"),
        ({"makes": ["G", "A", "nobody"]}, "GA"),
        ({"makes": []}, ""),
        ({"years": ["2021"]}, "DB"),
        ({"makes": ["F", "G"], "models": ["MG"]}, "G"),
    ],
)
def test_vehicles_by_make_applies_filters(spark, choice, makes):
    summary_rows = [
        (m, f"M{m}", str(2020 + n % 2), 60 + n, 1) for n, m in enumerate("ABCDEFG")
    ]
    vehicles_df = dashboard.vehicles_by_make(
        risk.score(make_summary_df(spark, summary_rows)), **choice
    )
    assert sorted_rows(vehicles_df, "position", "make") == list(
        enumerate(makes, start=1)
    )
