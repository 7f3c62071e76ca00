"""Job state maintenance: merging writes and exploding the stored id lists."""

from pyspark.sql import DataFrame

from recallgap.operators.state import apply_writes, listed_ids
from recallgap.sources.store import Store

# State versions with this label prefix only update the recall counter and the fetch time.
RECALL_STATE_LABEL_PREFIX = "recalls-"


def merge_state_writes(store: Store, writes: DataFrame) -> DataFrame:
    """Upsert the latest write for each key into the state, and return the published state."""
    store.etl_state.publish(apply_writes(store.etl_state.read(), writes), "writes")
    return store.etl_state.read()


def get_exploded_id_lists(store: Store) -> DataFrame:
    """Return the ids in the state's JSON lists as a sorted table.

    Each list is a single value that one task must parse, so the result is persisted and rebuilt
    only after a state import or an external write.
    """
    versions = [
        v
        for v in store.etl_state.versions()
        if not v.label.startswith(RECALL_STATE_LABEL_PREFIX)
    ]
    if (
        versions
        and (label := f"state-{versions[-1].number}") not in store.listed_ids.labels()
    ):
        ids = listed_ids(store.etl_state.read()).hint("rebalance")
        store.listed_ids.publish(ids.sortWithinPartitions("seen_id"), label)
    return store.listed_ids.read()
