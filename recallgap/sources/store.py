"""The table store: all tables persisted by the jobs, under one root directory."""

from posixpath import basename

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from recallgap import folders, schemas
from recallgap.sources.live import LiveTable
from recallgap.sources.sorted_keys import SortedKeyIndex
from recallgap.sources.versions import AppendTable, SnapshotGroup, SnapshotTable

# The base tables that all others are derived from, mapped to their unique key columns.
BASE_TABLE_KEYS = {
    "complaints": "cmplid",
    "recalls": "campno",
    "etl_state": "state_key",
    "alert_state": "alert_name",
}


class Store:
    """Provides access to the tables under `root`. Creating an instance performs no file I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = str(root).rstrip("/")

        self.complaints = AppendTable(spark, f"{root}/complaints", schemas.COMPLAINTS)
        self.recalls = AppendTable(spark, f"{root}/recalls", schemas.RECALLS)
        self.seen_ids = AppendTable(spark, f"{root}/seen_ids", schemas.SEEN_IDS)
        self.alert_outbox = AppendTable(
            spark, f"{root}/alert_outbox", schemas.ALERT_OUTBOX
        )
        self.dump_log = AppendTable(spark, f"{root}/dump_log", schemas.DUMP_LOG)

        self.etl_state = SnapshotTable(spark, f"{root}/etl_state", schemas.ETL_STATE)
        self.alert_state = SnapshotTable(
            spark, f"{root}/alert_state", schemas.ALERT_STATE
        )
        self.quarantine = SnapshotTable(spark, f"{root}/quarantine", schemas.QUARANTINE)
        self.idless_records = SnapshotTable(
            spark, f"{root}/idless_records", schemas.IDLESS_RECORDS
        )
        self.listed_ids = SnapshotTable(spark, f"{root}/listed_ids", schemas.SEEN_IDS)
        self.incidents = SnapshotTable(spark, f"{root}/incidents", schemas.INCIDENTS)
        self.complaint_totals = SnapshotTable(
            spark, f"{root}/complaint_totals", schemas.COMPLAINT_TOTALS
        )

        self.first_snapshots = SnapshotGroup(spark, f"{root}/first_snapshots")
        self.summaries = SnapshotGroup(spark, f"{root}/summaries")

    def base_table(self, name: str) -> AppendTable | SnapshotTable:
        """Return the base table with the given name."""
        if name not in BASE_TABLE_KEYS:
            raise KeyError(f"{name} is not one of {', '.join(BASE_TABLE_KEYS)}")
        return getattr(self, name)

    def sorted_keys(self, name: str) -> SortedKeyIndex:
        """Return the sorted key index of `complaints` or `recalls`, used for batch lookups."""
        return SortedKeyIndex(self.base_table(name), BASE_TABLE_KEYS[name])

    def live_table(self, name: str, schema: StructType | None = None) -> LiveTable:
        """Return a table maintained by a stream. With a schema, it is empty until first written."""
        return LiveTable(self.spark, f"{self.root}/live/{name}", schema)

    def live_tables(self) -> dict[str, LiveTable]:
        """Return the live tables that streams have published, keyed by name."""
        paths = folders.glob_paths(self.spark, f"{self.root}/live/*")
        tables = {name: self.live_table(name) for name in map(basename, paths)}
        return {name: table for name, table in tables.items() if table.latest()}

    def run_table(self, run_id: str, name: str) -> SnapshotTable:
        """Return a table that persists a run's intermediate results for reuse after a restart."""
        return SnapshotTable(self.spark, f"{self.root}/runs/{run_id}/{name}")

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/progress/{name}"
