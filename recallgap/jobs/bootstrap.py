"""First-time setup of a store."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from recallgap import rules
from recallgap.frames.dedup import require_unique_key, anti_join_known
from recallgap.operators import risk
from recallgap.operators.components import component_analysis
from recallgap.operators.state import seed_state, upsert
from recallgap.operators.totals import count_table_rows
from recallgap.operators.trends import complaint_trends
from recallgap.session import run_concurrently
from recallgap.sources.store import BASE_TABLE_KEYS, Store
from recallgap.sources.versions import AppendTable, conform_to_schema

INITIAL_SNAPSHOTS = (
    "bootstrap_risk_scores",
    "bootstrap_component_analysis",
    "complaint_trends",
)


def import_table(store: Store, name: str, rows: DataFrame) -> None:
    """Insert rows whose key is not already in the base table. Input keys must be unique."""
    table = store.base_table(name)
    key = BASE_TABLE_KEYS[name]
    rows = conform_to_schema(rows, table.schema)
    require_unique_key(rows, key)
    if not isinstance(table, AppendTable):
        table.publish(upsert(rows, table.read(), key), "import")
        return
    key_index = store.sorted_keys(name)
    table.append(
        anti_join_known(rows, key_index.all(), [key]) if table.latest() else rows,
        "import",
    )
    key_index.catch_up(min_loads=1)


def bootstrap(
    store: Store, imports: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    """Import base tables, seed the default state, and build the initial snapshots and views.

    `imports` maps base table names to DataFrames from any source, such as Parquet or JDBC. Omitted
    tables start empty. Rerunning preserves all stored rows and rebuilds the snapshots.
    Returns the `row_count` of each table and view, read back from the store.
    """
    run_concurrently(
        store.spark, (partial(import_table, store, *entry) for entry in imports.items())
    )
    store.etl_state.publish(seed_state(store.etl_state.read(), run_time), "seed")

    base_tables = {name: store.base_table(name).read() for name in BASE_TABLE_KEYS}
    complaints = base_tables["complaints"]
    summary = risk.vehicle_risk_summary(complaints, base_tables["recalls"])
    snapshots = store.first_snapshots.publish(
        {
            "bootstrap_risk_scores": risk.bootstrap_risk_scores(summary),
            "bootstrap_component_analysis": component_analysis(
                complaints, rules.DECADE_COMPONENT_SCOPE
            ),
            "complaint_trends": complaint_trends(complaints),
        },
        "bootstrap",
    )
    views = {
        "vehicle_risk_summary": summary,
        "zero_recall_vehicles": risk.zero_recall_vehicles(
            snapshots["bootstrap_risk_scores"]
        ),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return count_table_rows({**base_tables, **snapshots, **views})
