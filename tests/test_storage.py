"""Tests for the table store, checkpoint directory and exports."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from recallgap import folders, schemas
from recallgap.frames import scratch
from recallgap.sources import exports, live
from recallgap.sources.store import Store
from recallgap.sources.tables import read_table, create_scratch_store
from tests.support import (
    count_rows,
    make_complaints,
    make_df,
    sorted_rows,
    table,
    write_tables,
)

VEHICLE = ("FORD", "ONE", "2021")


def read_all_files(directory) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.complaints.read().schema == schemas.COMPLAINTS
    assert store.complaints.read().isEmpty() and store.etl_state.read().isEmpty()


def test_invalid_data_dir_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "complaints")
    with pytest.raises(FileNotFoundError):
        create_scratch_store(spark, str(tmp_path), "complaints")


def test_append_preserves_strings_and_fills_missing_columns_with_null(spark, store):
    rows = [("1", "2021"), ("2", ""), ("3", None), ("4", " 021")]
    load = store.complaints.append(
        make_df(spark, "CMPLID string, yeartxt string", rows), "test"
    )
    assert load.inserted == 4
    stored_df = read_table(spark, store.root, "complaints")
    assert sorted_rows(stored_df, "cmplid", "yeartxt", "miles") == [
        (*row, None) for row in rows
    ]


def test_empty_append_leaves_no_files(spark, store):
    assert store.complaints.append(table(spark, "complaints"), "test").inserted == 0
    assert not read_all_files(store.root)


def test_uncommitted_write_is_not_visible(spark, store, crash_before_commit):
    crash_before_commit(store.complaints)
    with pytest.raises(RuntimeError):
        store.complaints.append(
            table(spark, "complaints", [{"cmplid": "lost"}]), "test"
        )
    store.complaints.append(table(spark, "complaints", [{"cmplid": "kept"}]), "test")
    assert sorted_rows(store.complaints.read(), "cmplid") == [("kept",)]


def test_table_group_is_published_atomically(spark, store):
    store.summaries.publish({"a": spark.range(1), "b": spark.range(1)}, "test")
    snapshot_df = store.summaries.read("a")
    failing_df = spark.range(1).select(
        F.raise_error("simulated failure").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="simulated failure"):
        store.summaries.publish({"a": spark.range(2), "b": failing_df}, "test")
    assert [store.summaries.read(name).count() for name in "ab"] == [1, 1]

    store.summaries.publish({"a": spark.range(3), "b": spark.range(0)}, "test")
    assert [store.summaries.read(name).count() for name in "ab"] == [3, 0]
    assert snapshot_df.count() == 1


def test_pruning_keeps_versions_published_by_other_runs(spark, store):
    store.live_table("t").publish(spark.range(1), "earlier")
    live_table = store.live_table("t")
    for label in ("first", "second", "third"):
        live_table.publish(spark.range(1), label)
    live_table.prune_own(keep=2)
    assert [version.label for version in live_table.versions()] == [
        "earlier",
        "second",
        "third",
    ]


def test_live_table_upserts_survive_compaction_and_pruning(spark, store, monkeypatch):
    monkeypatch.setattr(live, "MOST_CHANGES", 2)
    live_table, expected = store.live_table("t"), {}
    for value, key in enumerate(["a", None, "a", "b", None, "c"]):
        live_table.apply(
            make_df(spark, "key string, value int", [(key, value)]), ["key"], "test"
        )
        live_table.prune_own(keep=1)
        expected[key] = value
        assert count_rows(store.live_table("t").read()) == dict.fromkeys(
            expected.items(), 1
        )
    assert [version.number for version in live_table.versions()] == [4, 5, 6]


def test_key_index_compaction_keeps_all_keys_and_skips_large_segment(spark, store):
    key_index = store.sorted_keys("complaints")
    for batch_size in (40, 1, 1, 1, 1, 1, 1):
        store.complaints.append(
            table(spark, "complaints", make_complaints(VEHICLE, batch_size)), "test"
        )
        key_index.catch_up(min_loads=2)
    assert [version.label for version in key_index.versions()] == [
        "loads-1-2",
        "loads-3-4",
        "loads-3-6",
    ]
    assert count_rows(key_index.all()) == count_rows(store.complaints.read(), "cmplid")
    assert len({Path(path).parent for path in key_index.all().inputFiles()}) == 3


def test_unmanaged_directory_cannot_be_claimed_or_removed(spark, tmp_path):
    manager = folders.TempFolderManager(spark)
    with pytest.raises(FileExistsError):
        manager.claim(str(tmp_path))
    with pytest.raises(PermissionError):
        manager.remove(str(tmp_path))


def test_scratch_store_does_not_modify_source(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "my tables", {"complaints": make_complaints(VEHICLE, 2)}
    )
    files_before = read_all_files(data_dir)
    clone = create_scratch_store(spark, data_dir, "complaints", "etl_state")
    clone.complaints.append(
        table(spark, "complaints", make_complaints(VEHICLE)), "test"
    )
    nested_clone = create_scratch_store(spark, clone.root, "complaints")
    nested_clone.complaints.append(
        table(spark, "complaints", make_complaints(VEHICLE)), "test"
    )
    assert [
        Store(spark, s.root).complaints.read().count() for s in (clone, nested_clone)
    ] == [3, 4]
    assert read_all_files(data_dir) == files_before


def make_stub_session(master: str, configured_dir: str | None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: configured_dir}
    )


def test_checkpoint_dir_must_be_configured_except_in_local_mode():
    assert (
        scratch.get_checkpoint_dir(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(
        scratch.get_checkpoint_dir(make_stub_session("local[2]", None))
    ).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_dir(make_stub_session(master, None))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "é😟",
    "#first",
]
EDGE_CASE_TEXTS += ["two\nlines", "two\r\nlines", "end\r", "null", "2021", "\t"]


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (exports.export_csv, exports.read_csv_export),
        (exports.export_json, exports.read_json_export),
    ],
    ids=["csv", "json"],
)
def test_export_round_trips_and_overwrites_previous_export(
    spark, tmp_path, write, read
):
    rows = [
        (text, n, n / 7 if n else None, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = make_df(spark, "name string, n long, ratio double, last string", rows)
    (tmp_path / "notes.txt").write_text("not ours")
    write(df.limit(2), str(tmp_path))
    write(df, str(tmp_path))
    assert count_rows(read(spark, str(tmp_path), df.schema)) == count_rows(df)
    assert (tmp_path / "notes.txt").exists()


def test_standard_csv_reader_sees_only_latest_export(spark, tmp_path):
    first_path = exports.export_csv(spark.range(5), str(tmp_path))
    second_path = exports.export_csv(spark.range(7, 9), str(tmp_path))
    assert first_path == second_path == f"{tmp_path}/current"
    assert sorted_rows(spark.read.csv(second_path, header=True)) == [("7",), ("8",)]
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 2
    )


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    (tmp_path / "current" / "notes.txt").write_text("not ours")
    files_before = read_all_files(tmp_path)
    with pytest.raises(FileExistsError):
        exports.export_csv(spark.range(1), str(tmp_path))
    assert read_all_files(tmp_path) == files_before


def test_csv_export_is_sorted_with_lowercase_header_and_minimal_quoting(
    spark, tmp_path
):
    df = make_df(
        spark, "NAME string, N int", [("plain", 1), ("a,b", 3), (None, 2), ("", 0)]
    )
    export_dir = Path(
        urlparse(exports.export_csv(df, str(tmp_path), [F.desc("N")])).path
    )
    text = "".join(part.read_text() for part in sorted(export_dir.glob("part-*")))
    assert text.splitlines() == ["name,n", '"a,b",3', ",2", "plain,1", '"",0']


def test_empty_json_export_writes_nothing(spark, tmp_path):
    assert exports.export_json(spark.range(0), str(tmp_path / "export")) is None
    assert not (tmp_path / "export").exists()
