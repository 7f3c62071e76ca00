"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by `doc_id`.

    shards/<shard>.bin   raw little-endian token ids, in `doc_id` order by file name and offset
    index/<part>.mph     a `PerfectHash` over the keys in this index partition, followed by one
                         `INDEX_ENTRY_DTYPE` record per slot
    store.json           the token dtype and partition count; written last as the success marker

The index stores fingerprints rather than keys. A lookup takes one read for the index entry and one
for the token ids, regardless of store size. Tasks write to temporary files through Arrow's file
systems (local, HDFS, S3, GCS) and then rename them, so task retries are idempotent.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallgap import folders
from recallgap.frames.joins import with_join_hint
from recallgap.llm.arrays import RaggedArray, splitmix64, run_start_mask
from recallgap.llm.perfect_hash import PerfectHash
from recallgap.llm.tasks import (
    SLICE_BYTES,
    configure_worker_path,
    slice_by_bytes,
    to_utf8_bytes,
)
from recallgap.llm.tokenization import (
    ENCODING_SLICE_BYTES,
    TOKEN_DTYPE,
    encode_documents,
    get_max_token_id,
)
from recallgap.llm.workspace import TempWorkspace

# `offset` is a document's token offset within its shard; `start` is its offset in the whole store.
_LOCATION_FIELDS = ("shard", "offset", "start", "n_tokens")
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in _LOCATION_FIELDS)]
)

# Non-negative seeds are reserved for the levels of the perfect hash.
_PART_SEED, _FINGERPRINT_SEED = -2, -3
_SHARDS_PER_TASK = 10**6


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a URI. Local URIs are treated as plain paths because Hadoop does not escape them."""
    return FileSystem.from_uri(path.removeprefix("file:"))


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def _create_atomically(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, then rename the file to `path` on success."""
    file_system, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. Create a store with `write_token_store` or load one with `open`."""

    folder: str
    id_type: str
    parts: int
    _hashes: dict[int, tuple[PerfectHash, int]] = field(
        default_factory=dict, compare=False
    )

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open a completed store at a URI or absolute path. No Spark session is required."""
        with _open_input_file(f"{folder}/store.json") as stream:
            return cls(folder, **json.loads(stream.read()))

    def index_file(self, partition_id: int) -> str:
        return f"{self.folder}/index/{partition_id:06d}.mph"

    def part_of(self, keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys, _PART_SEED) % np.uint64(self.parts)).astype(np.int64)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found. Intended for data loaders."""
        key = np.array([doc_id], np.int64)
        partition_id = int(self.part_of(key)[0])
        with _open_input_file(self.index_file(partition_id)) as index:
            if partition_id not in self._hashes:
                self._hashes[partition_id] = PerfectHash.read(index), index.tell()
            perfect_hash, entries_offset = self._hashes[partition_id]
            slot = int(perfect_hash.slots(key)[0])
            if slot < 0:
                return None
            entry_bytes = index.read_at(
                INDEX_ENTRY_DTYPE.itemsize,
                entries_offset + slot * INDEX_ENTRY_DTYPE.itemsize,
            )
        entry = np.frombuffer(entry_bytes, INDEX_ENTRY_DTYPE)[0]
        if entry["fingerprint"] != splitmix64(key, _FINGERPRINT_SEED)[0]:
            return None
        with _open_input_file(_shard_path(self.folder, entry["shard"])) as shard_file:
            return self._ids_at(
                shard_file, int(entry["offset"]), int(entry["n_tokens"])
            )

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and 32-bit `ids` for each `doc_id` in `keys_df`.

        Keys are deduplicated, and null or unknown keys are dropped. Only keys and locations are
        shuffled: first by index partition, then by shard.
        """
        configure_worker_path(keys_df.sparkSession)
        distinct_keys_df = (
            keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        )
        locations_df = (
            distinct_keys_df.withColumn("part", _index_partition_column(self))
            .groupBy("part")
            .applyInArrow(
                lambda partition_keys: self._locate(partition_keys),
                ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_FIELDS)),
            )
        )
        # Locations are tiny compared with the tokens they point to, so avoid partition coalescing.
        num_partitions = int(
            keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        by_shard_df = locations_df.repartition(
            num_partitions, "shard"
        ).sortWithinPartitions("shard", "offset")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return by_shard_df.mapInArrow(self._fetch, schema)

    def _ids_at(self, shard_file: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard_file.read_at(count * itemsize, offset * itemsize), self.id_type
        )

    def _locate(self, partition_keys: pa.Table) -> pa.Table:
        with _open_input_file(
            self.index_file(partition_keys["part"][0].as_py())
        ) as index:
            perfect_hash, entries = PerfectHash.read(index), np.frombuffer(
                index.read(), INDEX_ENTRY_DTYPE
            )
        keys = partition_keys["doc_id"].to_numpy()
        slots = perfect_hash.slots(keys)
        keys, entries = keys[slots >= 0], entries[slots[slots >= 0]]
        is_match = entries["fingerprint"] == splitmix64(keys, _FINGERPRINT_SEED)
        return pa.table(
            {
                "doc_id": keys[is_match],
                **{name: entries[name][is_match] for name in _LOCATION_FIELDS},
            }
        )

    def _fetch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shards, offsets, _, counts = (
                batch[name].to_numpy() for name in _LOCATION_FIELDS
            )
            is_slice_start = run_start_mask(
                shards, np.cumsum(counts) * TOKEN_DTYPE.itemsize // SLICE_BYTES
            )
            for rows in np.split(
                np.arange(len(batch)), np.flatnonzero(is_slice_start)[1:]
            ):
                with _open_input_file(
                    _shard_path(self.folder, shards[rows[0]])
                ) as shard_file:
                    token_ids = [
                        self._ids_at(shard_file, offsets[row], counts[row])
                        for row in rows
                    ]
                packed_ids = pa.array(
                    [ids.astype(TOKEN_DTYPE).tobytes() for ids in token_ids],
                    pa.binary(),
                )
                metadata = batch.select(["doc_id", "start", "n_tokens"]).take(rows)
                yield metadata.append_column("ids", packed_ids)


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shards/{shard_id:014d}.bin"


def _index_partition_column(store: TokenStore) -> Column:
    @F.arrow_udf("long")
    def get_partition_id(keys: pa.Array) -> pa.Array:
        return pa.array(store.part_of(keys.to_numpy()))

    return get_partition_id("doc_id")


def _deduplicate_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield slices of the sorted batches, keeping only the first row for each `doc_id`."""
    previous_key = None
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], ENCODING_SLICE_BYTES):
            keys = batch["doc_id"][rows].to_numpy()
            is_first = run_start_mask(keys) & (keys != previous_key)
            previous_key = keys[-1]
            if is_first.any():
                yield batch[rows].filter(is_first)


def _write_shards(
    docs_df: DataFrame,
    folder: str,
    token_dtype: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_shard: int,
) -> DataFrame:
    """Return a DataFrame of document locations that writes the shards when it is evaluated."""

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.Array, RaggedArray]]:
        first_shard_id = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        tokens_seen = 0
        for batch in _deduplicate_sorted_batches(batches):
            token_ids = encode_documents(batch["text"], tokenizer_path, eos_id)
            shard_indices = np.minimum(
                (tokens_seen + token_ids.bounds[:-1]) // tokens_per_shard,
                _SHARDS_PER_TASK - 1,
            )
            tokens_seen += len(token_ids.values)
            for shard_index, first_row, count in zip(
                *np.unique(shard_indices, True, return_counts=True)
            ):
                rows = slice(first_row, first_row + count)
                shard_tokens = RaggedArray.from_binary(
                    token_ids.to_binary()[rows], TOKEN_DTYPE
                )
                yield first_shard_id + int(shard_index), batch["doc_id"][
                    rows
                ], shard_tokens

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, chunks in groupby(encode_batches(batches), itemgetter(0)):
            with _create_atomically(_shard_path(folder, shard_id)) as stream:
                tokens_written = 0
                for _, keys, token_ids in chunks:
                    stream.write(token_ids.values.astype(token_dtype))
                    locations = [
                        np.full(len(token_ids), shard_id),
                        tokens_written + token_ids.bounds[:-1],
                        token_ids.lengths,
                    ]
                    yield pa.record_batch(
                        [keys, *locations], ["doc_id", "shard", "offset", "n_tokens"]
                    )
                    tokens_written += len(token_ids.values)

    texts_df = docs_df.select(F.col("doc_id").cast("long"), F.col("text")).dropna(
        subset="doc_id"
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_df.select("doc_id", to_utf8_bytes("text").alias("text")).mapInArrow(
        write_partition, "doc_id long, shard long, offset long, n_tokens long"
    )


def _write_index(store: TokenStore, locations_df: DataFrame) -> None:
    def write_partition(
        group_key: tuple, _partition: pa.Table, locations: pa.Table
    ) -> pa.Table:
        keys = locations["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
        slots = perfect_hash.slots(keys)
        entries["fingerprint"][slots] = splitmix64(keys, _FINGERPRINT_SEED)
        for name in _LOCATION_FIELDS:
            entries[name][slots] = locations[name].to_numpy()
        with _create_atomically(store.index_file(group_key[0].as_py())) as stream:
            stream.write(perfect_hash.to_bytes() + entries.tobytes())
        return pa.table({"keys": [len(keys)]})

    # An unpartitioned window is safe here because its input has only one row per shard.
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes_df = locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_starts_df = with_join_hint(
        shard_sizes_df.select("shard", shard_start.alias("before"))
    )
    entries_df = locations_df.join(shard_starts_df, "shard").withColumns(
        {
            "start": F.col("before") + F.col("offset"),
            "part": _index_partition_column(store),
        }
    )
    all_partitions = locations_df.sparkSession.range(store.parts).groupBy("id")
    key_counts_df = all_partitions.cogroup(entries_df.groupBy("part")).applyInArrow(
        write_partition, "keys long"
    )
    key_counts_df.write.format("noop").mode("append").save()


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_shard: int = 2**28,
    keys_per_partition: int = 2**19,
) -> TokenStore:
    """Tokenize the `text` of each integer `doc_id`, append `eos_id`, and write a token store.

    The folder must not already exist. Token ids take two bytes if the vocabulary fits, else four.
    Shards roll over about every `tokens_per_shard` tokens, but a document is never split.
    Null or empty text is stored as just `eos_id`. For duplicate `doc_id`s, the text that sorts
    first is kept. Rows with a null `doc_id` cannot be looked up and are dropped. Other columns are
    ignored, and empty input produces an empty store.
    """
    spark: SparkSession = docs_df.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    token_dtype = (
        "<u2" if max(get_max_token_id(tokenizer_path), eos_id) < 2**16 else "<u4"
    )
    with TempWorkspace(spark, "token-locations") as workspace:
        locations_df = workspace.save(
            _write_shards(
                docs_df, folder, token_dtype, tokenizer_path, eos_id, tokens_per_shard
            )
        )
        num_partitions = max(
            ceil(locations_df.count() / keys_per_partition),
            spark.sparkContext.defaultParallelism,
        )
        store = TokenStore(folder, token_dtype, num_partitions)
        _write_index(store, locations_df)
    metadata_json = json.dumps({"id_type": token_dtype, "parts": num_partitions})
    folders.write_text_file(spark, f"{folder}/store.json", metadata_json)
    return store
