"""Streaming ingestion into the base tables.

Incoming IDs are deduplicated against the target table. Unlike streaming deduplication state, this
needs no expiry, covers rows written by other jobs, and makes batch replays idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recallgap.frames.dedup import get_new_rows
from recallgap.frames.scratch import materialize
from recallgap.jobs.ingest import append_new_rows
from recallgap.operators.dump_checks import build_load_log
from recallgap.operators.state import get_latest_writes, upsert
from recallgap.sources import dumps
from recallgap.sources.responses import ARRIVAL_ORDER_COLUMNS, Feed
from recallgap.sources.store import Store
from recallgap.sources.versions import SnapshotTable
from recallgap.streaming.landing import RETAINED_VERSIONS, start


def stream_feed(
    responses: DataFrame, store: Store, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Append the first record for each ID that is not already in the feed's table."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(
            store, feed, batch_df, ARRIVAL_ORDER_COLUMNS, f"stream-{batch_id}"
        )

    return start(
        feed.rows(responses), store, f"{feed.table}_feed", append_batch, "append", every
    )


def stream_dumps(
    text: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Load each file from `read_dump_stream` once, in arrival order, and log what it inserted."""

    def load_and_log(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        label = f"dumps-{query_id}-{batch_id}"
        if label in store.dump_log.labels():
            return
        lines = dumps.add_line_numbers(batch_df, file_order=("landed_at", "file_name"))
        parsed = materialize(dumps.parse_lines(lines).drop("line_bytes"))
        # On replay, exclude rows this batch already wrote so that the load log is identical.
        loads = store.complaints.versions()
        other_loads = [load for load in loads if load.label != label]
        key_index = store.sorted_keys("complaints")
        key_index.catch_up()
        existing = (
            key_index.all()
            if other_loads == loads
            else store.complaints.read(other_loads)
        )
        new_rows = materialize(
            get_new_rows(
                dumps.get_accepted_rows(parsed), existing, ["cmplid"], ["line_id"]
            )
        )
        if other_loads == loads:
            store.complaints.append(new_rows, label)
        store.dump_log.append(build_load_log(parsed, new_rows), label)

    return start(text, store, "dumps", load_and_log, "append", every)


def stream_state_writes(
    writes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert key/value writes into the state table.

    The stream tracks the latest write per key, so late or duplicate writes never overwrite it.
    """
    state_table = SnapshotTable(
        store.spark, store.etl_state.path, store.etl_state.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.publish(
            upsert(state_table.read(), batch_df, "state_key"), f"stream-{batch_id}"
        )
        state_table.prune_own(RETAINED_VERSIONS)

    return start(
        get_latest_writes(writes), store, "state_writes", upsert_batch, "update", every
    )
