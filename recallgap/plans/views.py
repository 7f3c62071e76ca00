"""Expose a data directory or store to `spark.sql` as temporary views."""

from contextlib import suppress

from pyspark.sql import SparkSession

from recallgap.jobs.bootstrap import INITIAL_SNAPSHOTS
from recallgap.jobs.refresh import SUMMARY_TABLES
from recallgap.plans import components, risk, trends
from recallgap.plans.dashboard import summary_table
from recallgap.schemas import INPUT_TABLES
from recallgap.sources.store import Store
from recallgap.sources.tables import is_store, read_table

_DERIVED_VIEWS = (
    risk.vehicle_risk_summary,
    risk.bootstrap_risk_scores,
    risk.zero_recall_vehicles,
    components.bootstrap_component_analysis,
    trends.complaint_trends,
)
_METADATA_TABLES = (
    "seen_ids",
    "alert_outbox",
    "dump_log",
    "quarantine",
    "idless_records",
    "incidents",
)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the available tables and their summaries as temporary views and return the names.

    Tables maintained by a stream get a `live_` prefix (e.g. `live_vehicle_risk_scores`), and initial
    snapshots saved at bootstrap get a `first_` prefix (e.g. `first_complaint_trends`).
    """
    views = {}
    for name in INPUT_TABLES:
        with suppress(FileNotFoundError):
            views[name] = read_table(spark, data_dir, name)
    for name in SUMMARY_TABLES:
        with suppress(FileNotFoundError):
            views[name] = summary_table(spark, data_dir, name)
    for query_fn in _DERIVED_VIEWS:
        with suppress(FileNotFoundError):
            views[query_fn.__name__] = query_fn(spark, data_dir)
    store = Store(spark, data_dir)
    views.update(
        {f"live_{name}": table.read() for name, table in store.live_tables().items()}
    )
    if bootstrap_version := store.first_snapshots.latest():
        views |= {
            f"first_{name}": store.first_snapshots.read(name, bootstrap_version)
            for name in INITIAL_SNAPSHOTS
        }
    if is_store(spark, data_dir):
        views.update({name: getattr(store, name).read() for name in _METADATA_TABLES})
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
