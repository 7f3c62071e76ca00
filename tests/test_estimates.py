"""Tests that approximate results stay within their documented error bounds."""

import math

import pytest

from recallgap.operators import sketches
from recallgap.plans import estimates
from recallgap.plans.shared_sql import VEHICLE_KEY, HAS_COMPLETE_VEHICLE_KEY, system
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import connect_duckdb, sample_data_dir, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return sample_data_dir("sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(seed=5).all()
    )


def query_exact_values(data_dir: str, sql: str, num_key_cols: int) -> dict:
    with connect_duckdb(data_dir) as connection:
        return {
            row[:num_key_cols]: row[num_key_cols:]
            for row in connection.sql(sql).fetchall()
        }


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT maketxt, count(*), count(DISTINCT coalesce(odino, cmplid)),
            count(DISTINCT [modeltxt, yeartxt]) FILTER (modeltxt || yeartxt IS NOT NULL)
        FROM complaints GROUP BY maketxt"""
    exact = query_exact_values(data_dir, sql, 1)
    for make, total, *approx_counts in estimates.approx_make_counts(
        spark, data_dir
    ).collect():
        exact_total, *exact_counts = exact.pop((make,))
        assert total == exact_total
        for estimate, exact_count in zip(approx_counts, exact_counts):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )
    assert not exact


def test_mileage_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    sql = f"""
        SELECT maketxt, {system("compdesc")} AS system_name, list(miles ORDER BY miles)
        FROM complaints WHERE miles > 0 AND maketxt IS NOT NULL AND system_name IS NOT NULL
        GROUP BY ALL"""
    exact = query_exact_values(data_dir, sql, 2)
    for make, system_name, n, *quantiles in estimates.approx_failure_mileage(
        spark, data_dir
    ).collect():
        (miles,) = exact.pop((make, system_name))
        assert n == len(miles) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = math.floor((q - 0.01) * n)
            max_rank = math.ceil((q + 0.01) * n) + 1
            assert estimate in miles[max(min_rank - 1, 0) : max_rank]
    assert not exact


def assert_frequency_estimates(result_rows, exact: dict) -> None:
    threshold = sum(exact.values()) / 1000
    approx_counts = {tuple(defect): estimate for *defect, estimate in result_rows}
    assert len(approx_counts) == len(result_rows)
    assert {defect for defect, n in exact.items() if n >= threshold} <= set(
        approx_counts
    )
    for defect, estimate in approx_counts.items():
        assert estimate >= threshold and 0 <= estimate - exact[defect] <= threshold / 3


def test_frequent_defects_have_no_false_negatives(spark, data_dir):
    sql = f"""
        SELECT {VEHICLE_KEY}, compdesc, count(*) FROM complaints
        WHERE {HAS_COMPLETE_VEHICLE_KEY} AND compdesc IS NOT NULL GROUP BY ALL"""
    exact = {defect: n for defect, (n,) in query_exact_values(data_dir, sql, 4).items()}
    assert_frequency_estimates(
        estimates.approx_frequent_defects(spark, data_dir).collect(), exact
    )


def test_frequent_defects_are_found_when_cardinality_exceeds_sketch_size(spark):
    component_sql = "CASE WHEN id % 1000 < 300 THEN id % 1000 ELSE id + 1000 END"
    complaints = spark.range(400_000, numPartitions=7).selectExpr(
        "'' AS maketxt",
        "'\"' AS modeltxt",
        "'2021' AS yeartxt",
        f"string({component_sql}) AS compdesc",
    )
    exact = {("", '"', "2021", str(n)): 400 for n in range(300)}
    exact |= {n: 1 for n in range(280_000)}
    assert_frequency_estimates(
        sketches.estimate_frequent_defects(complaints).collect(), exact
    )
