"""Read a store's published results without scanning the complaints or recalls tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallgap.frames.columns import union_by_name
from recallgap.frames.ranking import add_global_position
from recallgap.jobs.bootstrap import INITIAL_SNAPSHOTS
from recallgap.jobs.refresh import SUMMARY_TABLES
from recallgap.operators.history import diff_risk_scores
from recallgap.plans.orders import get_sort_order
from recallgap.session import run_concurrently
from recallgap.sources.store import Store
from recallgap.sources.versions import conform_to_schema

STORED_RESULTS = (*SUMMARY_TABLES, *INITIAL_SNAPSHOTS)
_LISTING_SCHEMA = """table_name string, position long, maketxt string, modeltxt string, yeartxt string,
    compdesc string, complaint_year long, complaint_quarter long"""


def read_stored_result(store: Store, name: str) -> DataFrame:
    """Read a summary table from the latest refresh, or an initial snapshot from bootstrap."""
    return (
        store.first_snapshots if name in INITIAL_SNAPSHOTS else store.summaries
    ).read(name)


def list_results(store: Store) -> DataFrame:
    """List the key columns and `position` of each row in every stored result."""

    def build_listing(name: str) -> DataFrame:
        df = read_stored_result(store, name)
        ranked_df = add_global_position(df, get_sort_order(name, df)).withColumnRenamed(
            "year", "yeartxt"
        )
        return conform_to_schema(
            ranked_df.withColumn("table_name", F.lit(name)),
            StructType.fromDDL(_LISTING_SCHEMA),
        )

    return union_by_name(
        run_concurrently(
            store.spark, (partial(build_listing, name) for name in STORED_RESULTS)
        )
    )


def compare_refreshes(
    store: Store, from_version: int | None = None, to_version: int | None = None
) -> DataFrame:
    """Diff the risk scores of two refreshes, identified by their version folder numbers.

    `to_version` defaults to the latest version, and `from_version` to the one before `to_version`.
    """
    versions = {version.number: version for version in store.summaries.versions()}
    to_version = to_version or max(versions, default=0)
    from_version = from_version or max(
        (number for number in versions if number < to_version), default=0
    )
    if not {from_version, to_version} <= set(versions):
        raise FileNotFoundError(
            f"Two refreshes are needed; {store.root} has {list(versions)}"
        )
    return diff_risk_scores(
        *(
            store.summaries.read("vehicle_risk_scores", versions[number])
            for number in (from_version, to_version)
        )
    )
