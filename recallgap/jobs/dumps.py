"""Jobs that audit and load the bulk complaint dumps, or run a full sync of dumps and feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.frames.columns import union_by_name
from recallgap.frames.dedup import get_new_rows
from recallgap.frames.scratch import materialize
from recallgap.operators.dump_checks import audit_lines, get_rejected_lines
from recallgap.sources import dumps
from recallgap.sources.responses import ARRIVAL_ORDER_COLUMNS, COMPLAINT_FEED, Feed
from recallgap.sources.store import Store
from recallgap.sources.versions import AppendResult, SnapshotTable


def audit_dumps(
    lines: DataFrame, complaints: DataFrame, quarantine: SnapshotTable
) -> DataFrame:
    """Audit every line of each dump file and publish rejected lines to `quarantine`."""
    bytes_if_rejected = F.when(F.col("status") != dumps.ACCEPTED, F.col("line_bytes"))
    parsed = materialize(
        dumps.parse_lines(lines).select(
            "line_id",
            "file_name",
            "status",
            "cmplid",
            bytes_if_rejected.alias("line_bytes"),
        )
    )
    quarantine.publish(get_rejected_lines(parsed), "audit")
    return audit_lines(parsed, complaints)


def load_dump_lines(store: Store, lines: DataFrame) -> AppendResult:
    """Insert the first accepted line for each complaint that is not already stored."""
    accepted_rows = dumps.get_accepted_rows(dumps.parse_lines(lines)).drop("file_name")
    new_rows = get_new_rows(
        accepted_rows, store.sorted_keys("complaints").all(), ["cmplid"], ["line_id"]
    )
    return store.complaints.append(new_rows, "dumps")


def load_dump_folder(store: Store, folder: str) -> AppendResult:
    """Run `load_dump_lines` on a folder of dump files, ordered by file name."""
    return load_dump_lines(store, dumps.read_dump_lines(store.spark, folder))


def full_sync(
    store: Store, responses: DataFrame, lines: DataFrame, feed: Feed = COMPLAINT_FEED
) -> AppendResult:
    """Insert all new complaints, preferring the feed and falling back to the dumps.

    Deduplication keeps whole rows and never merges fields. Returned rows include a `source` column.
    """
    feed_rows = feed.rows(responses)
    dump_rows = dumps.get_accepted_rows(dumps.parse_lines(lines)).drop("file_name")
    candidates = union_by_name(
        [
            feed_rows.withColumn("is_fallback", F.lit(False)),
            dump_rows.withColumn("is_fallback", F.lit(True)),
        ]
    )
    dedup_order = ["is_fallback", *ARRIVAL_ORDER_COLUMNS, "line_id"]
    new_rows = materialize(
        get_new_rows(
            candidates, store.sorted_keys("complaints").all(), ["cmplid"], dedup_order
        )
        .withColumn("source", F.when(F.col("is_fallback"), "file").otherwise("feed"))
        .drop(*dedup_order)
    )
    return AppendResult(new_rows, store.complaints.append(new_rows, "sync").inserted)
