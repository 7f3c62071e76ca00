"""Tests that each plan's output exactly matches its DuckDB reference query.

Plans without reference SQL are smoke-tested on the same tables; their own tests check the output.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from recallgap.plans.catalog import discover_plans
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import assert_matches_sql, sample_data_dir, write_tables

RESULTS = discover_plans()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{RESULTS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


REFERENCE_SQL = {name: get_reference_sql(name) for name in RESULTS}


def check(spark, name: str, data_dir: str) -> None:
    result = RESULTS[name](spark, data_dir)
    if REFERENCE_SQL[name]:
        assert_matches_sql(result, REFERENCE_SQL[name], data_dir)
    else:
        result.collect()


@pytest.fixture(scope="module")
def outcomes(spark, request, tmp_path_factory):
    """Yield a future per selected check. Threads help, as checks mostly wait on small Spark jobs."""
    data_dirs = {
        "sample": sample_data_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(seed=1).all()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            check, spark, case["name"], data_dirs[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", RESULTS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_plan_runs_and_matches_reference_sql(outcomes, tables, name):
    outcomes[tables, name].result()
