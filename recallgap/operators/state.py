"""Key/value job state, maintained through table upserts."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallgap.frames.dedup import last_per_key
from recallgap.functions.dates import to_naive_utc, utc_literal
from recallgap.functions.json_values import parse_text_list
from recallgap.functions.text import whole_number
from recallgap.schemas import SEEN_CAMPAIGNS_KEY, SEEN_COMPLAINTS_KEY

LAST_RECALL_FETCH = "last_recall_fetch"
TOTAL_RECALLS_LOADED = "total_recalls_loaded"

# Initial state for a new store.
DEFAULT_STATE = {
    "last_recall_fetch": "2024-01-01",
    "last_complaint_check": "2024-Q4",
    "total_recalls_loaded": "0",
    "seen_campaign_numbers": "[]",
}


def build_state_rows(
    spark: SparkSession, values: Mapping[str, str | Column], updated_at: datetime
) -> DataFrame:
    """Build state rows from a small mapping of keys to strings or scalar expressions."""
    state_map = F.create_map(
        *(F.lit(part) for entry in values.items() for part in entry)
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(state_map).alias("state_key", "state_value"),
        utc_literal(updated_at).alias("updated_at"),
    )


def upsert(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert `updates` into `current`. Both inputs must be unique on `key`."""
    combined_df = current.withColumn("_is_update", F.lit(False)).unionByName(
        updates.withColumn("_is_update", F.lit(True))
    )
    return last_per_key(combined_df, [key], ["_is_update"]).drop("_is_update")


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write per key as a state row. `writes` may be a streaming DataFrame."""
    return last_per_key(writes, ["state_key"], ["written_at", "write_id"]).select(
        "state_key", "state_value", F.col("written_at").alias("updated_at")
    )


def apply_writes(state: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply a batch of writes to the state. A write always overwrites the stored row."""
    return upsert(state, get_latest_writes(writes), "state_key")


def seed_state(
    state: DataFrame, run_time: datetime, defaults: Mapping[str, str] = DEFAULT_STATE
) -> DataFrame:
    """Add default values for any keys missing from the state."""
    return upsert(
        build_state_rows(state.sparkSession, defaults, run_time), state, "state_key"
    )


def read_counter(state: DataFrame, key: str) -> DataFrame:
    """Return a single row with the counter stored under `key`, or 0 if missing or unparseable."""
    counter_df = state.where(F.col("state_key") == key)
    return counter_df.agg(
        F.zeroifnull(F.max(whole_number(F.col("state_value")))).alias(key)
    )


def advance_recall_state(
    state: DataFrame, inserted_count: int, run_time: datetime
) -> DataFrame:
    """Update the last fetch time and loaded recall count. No-op if no campaigns were inserted."""
    if not inserted_count:
        return state
    values = {
        LAST_RECALL_FETCH: to_naive_utc(run_time).isoformat(),
        TOTAL_RECALLS_LOADED: (
            read_counter(state, TOTAL_RECALLS_LOADED).scalar() + inserted_count
        ).cast("string"),
    }
    return upsert(
        state, build_state_rows(state.sparkSession, values, run_time), "state_key"
    )


def get_data_freshness(
    state: DataFrame, keys: Sequence[str] = (LAST_RECALL_FETCH, TOTAL_RECALLS_LOADED)
) -> DataFrame:
    """Return the state rows for `keys`, which default to the data freshness indicators."""
    return state.where(F.col("state_key").isin(*keys))


def listed_ids(
    state: DataFrame, keys: Sequence[str] = (SEEN_COMPLAINTS_KEY, SEEN_CAMPAIGNS_KEY)
) -> DataFrame:
    """Explode the JSON arrays stored under `keys` into `state_key` and `seen_id` rows.

    Imported state stores its seen IDs in these arrays. They are read but never appended to, because
    a single cell cannot hold an unbounded set; new IDs go to a table. A malformed array is treated
    as empty.
    """
    seen_id = F.explode(parse_text_list(F.col("state_value"))).alias("seen_id")
    exploded_df = state.where(F.col("state_key").isin(*keys)).select(
        "state_key", seen_id
    )
    return exploded_df.where(F.col("seen_id") != "")


def merge_seen_ids(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate on `state_key` and `seen_id`; `is_new` flags IDs only in `incoming`."""
    combined_df = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    return combined_df.groupBy("state_key", "seen_id").agg(
        F.bool_and("is_new").alias("is_new")
    )
