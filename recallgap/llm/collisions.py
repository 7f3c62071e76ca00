"""Find records with duplicate hash keys in large datasets where most keys are unique.

Records are shuffled as packed binary batches, and only colliding records are expanded into rows.
To avoid skew, each task routes only its first record for a key by that key. The rest are already
known to collide and are partitioned by document instead, so a hot key reaches its reducer only
once per million records.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.llm.arrays import RaggedArray, splitmix64, run_start_mask
from recallgap.llm.tasks import Columns, make_batch_builder, release_memory

_MAX_BATCH_RECORDS = 2**20
# A record's collision status so far: unique key, first of several, or a later duplicate.
_ALONE, _FIRST, _LATER = range(3)
_PACKED_SCHEMA = "shard int, records binary"

RecordExtractor = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


def make_record_dtype(**fields: str) -> np.dtype:
    """Build a record dtype with a `key`, its location (`doc_id`, `place`) and extra integer fields."""
    base_fields = {"key": "<u8", "doc_id": "<i8", "standing": "u1", "place": "<u4"}
    return np.dtype(list((base_fields | fields).items()))


def _mark_collision_status(records: np.ndarray) -> np.ndarray:
    """Update each record's collision status (the `standing` field) in place and return it."""
    keys = np.ascontiguousarray(records["key"])
    status = records["standing"]
    key_order = np.argsort(keys)
    is_new_key = run_start_mask(keys[key_order])
    colliding = key_order[~(is_new_key & np.append(is_new_key[1:], True))]
    colliding = colliding[
        np.lexsort(
            (records["place"][colliding], records["doc_id"][colliding], keys[colliding])
        )
    ]
    local_status = np.where(run_start_mask(keys[colliding]), _FIRST, _LATER)
    status[colliding] = np.maximum(status[colliding], local_status)
    return status


def _pack_records(
    records: np.ndarray, shard_keys: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    shard_ids = (splitmix64(shard_keys) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    packed = RaggedArray(
        records.take(order), np.append(starts, len(records))
    ).to_binary()
    return pa.record_batch(
        [shard_ids[order][starts].astype(np.int32), packed], ["shard", "records"]
    )


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for records in arrays:
        buffer.append(records)
        count += len(records)
        if count >= _MAX_BATCH_RECORDS:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _shard_records(
    df: DataFrame, extract_records: RecordExtractor, expected_records: float
) -> tuple[DataFrame, int]:
    """Return the records extracted from `df`, packed by shard, and the number of shards."""
    num_shards = _get_shuffle_partitions(df) * max(
        1, ceil(expected_records / _MAX_BATCH_RECORDS / _get_shuffle_partitions(df))
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_arrays(
            chunk for batch in batches for chunk in extract_records(batch)
        ):
            is_later = _mark_collision_status(records) == _LATER
            shard_keys = np.where(
                is_later, records["doc_id"].astype(np.uint64), records["key"]
            )
            yield _pack_records(records, shard_keys, num_shards)
        release_memory()

    return df.mapInArrow(pack_partition, _PACKED_SCHEMA), num_shards


def _apply_per_shard(
    packed_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return (
        packed_df.repartitionById(_get_shuffle_partitions(packed_df), "shard")
        .groupBy("shard")
        .applyInArrow(func, schema)
    )


def _filter_collisions(shard: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    records = RaggedArray.from_binary(shard["records"], record_dtype).values.copy()
    return records.take(np.flatnonzero(_mark_collision_status(records) != _ALONE))


def find_colliding_records(
    df: DataFrame,
    extract_records: RecordExtractor,
    record_dtype: np.dtype,
    expected_records: float,
) -> DataFrame:
    """Return the records whose key occurs more than once, with an `is_first` flag.

    The first occurrence is determined by `doc_id`, then `place`. `expected_records` is used to
    size the reducer groups.
    """
    packed_df, _ = _shard_records(df, extract_records, expected_records)
    field_names = [name for name in record_dtype.names if name != "standing"]

    def unpack_collisions(shard: pa.Table) -> pa.Table:
        records = _filter_collisions(shard, record_dtype)
        columns = {name: records[name].astype(np.int64) for name in field_names}
        return pa.table(columns | {"is_first": records["standing"] == _FIRST})

    schema = ", ".join([*(f"{name} long" for name in field_names), "is_first boolean"])
    return _apply_per_shard(packed_df, unpack_collisions, schema)


def map_colliding_documents(
    df: DataFrame,
    extract_records: RecordExtractor,
    record_dtype: np.dtype,
    expected_records: float,
    func: Callable[[np.ndarray, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to colliding records and their `is_first` flags, sharded by document.

    Each call receives all colliding records (see `find_colliding_records`) of the documents in one
    shard. Records stay packed throughout, which is more efficient when most of them collide.
    """
    # Use smaller shards here, since `func` needs many times the shard size in memory.
    packed_df, num_shards = _shard_records(df, extract_records, 4 * expected_records)
    build_batch = make_batch_builder(schema)

    def reshard_collisions(shard: pa.Table) -> pa.Table:
        records = _filter_collisions(shard, record_dtype)
        return pa.Table.from_batches(
            [_pack_records(records, records["doc_id"], num_shards)]
        )

    def process_documents(shard: pa.Table) -> pa.Table:
        records = RaggedArray.from_binary(shard["records"], record_dtype).values
        batches = list(map(build_batch, func(records, records["standing"] == _FIRST)))
        release_memory()
        return pa.Table.from_batches(batches)

    return _apply_per_shard(
        _apply_per_shard(packed_df, reshard_collisions, _PACKED_SCHEMA),
        process_documents,
        schema,
    )


def join_first_occurrence(collisions_df: DataFrame) -> DataFrame:
    """Join each later duplicate to its key's first occurrence, adding `source` and `source_place`.

    Both join inputs come directly from a shuffle, so adaptive query execution can split hot keys.
    """
    first_df = collisions_df.where("is_first").select(
        "key", F.col("doc_id").alias("source"), F.col("place").alias("source_place")
    )
    return collisions_df.where(~F.col("is_first")).join(first_df.hint("merge"), "key")
