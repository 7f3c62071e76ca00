"""Tests for loading and auditing dump files on disk. The malformed lines are synthetic."""

import gzip

import pytest

from recallgap.jobs import dumps
from recallgap.sources.dumps import read_dump_lines
from tests.support import response, sorted_rows, table

FIRST_DUMP = """CMPLID|MAKETXT|INJURED|COMPDESC
1|CITRO\xcbN|2.0|"A|B ""x"" "
2|short

|no id|0|
3|"open|0|
4|a|0|b|surplus
1|repeat|0|
9|stored|0|
"""
SECOND_DUMP = "MAKETXT|CMPLID\r\nlater|2\r\nlone\rreturn|5"


@pytest.fixture
def folder(spark, store, tmp_path):
    store.complaints.append(
        table(spark, "complaints", [{"cmplid": "9", "maketxt": "old"}]), "test"
    )
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    (dump_dir / "a 1+1.txt").write_bytes(FIRST_DUMP.encode("latin-1"))
    (dump_dir / "b.txt.gz").write_bytes(gzip.compress(SECOND_DUMP.encode("latin-1")))
    return str(dump_dir)


def test_load_keeps_first_valid_line_per_id_and_is_idempotent(store, folder):
    assert dumps.load_dump_folder(store, folder).inserted == 3
    assert dumps.load_dump_folder(store, folder).inserted == 0
    assert sorted_rows(
        store.complaints.read(), "cmplid", "maketxt", "injured", "compdesc"
    ) == [
        ("1", "CITROËN", 2, 'A|B "x" '),
        ("2", "short", 0, None),
        ("5", "lone\rreturn", 0, None),
        ("9", "old", None, None),
    ]


def test_audit_counts_every_line_and_quarantines_invalid_lines(spark, store, folder):
    lines_df = read_dump_lines(spark, folder)
    audit_df = dumps.audit_dumps(lines_df, store.complaints.read(), store.quarantine)
    assert sorted_rows(audit_df) == [
        ("a 1+1.txt", 8, 1, 2, 1, 1, 1, 2),
        ("b.txt.gz", 2, 0, 0, 0, 0, 1, 1),
    ]
    assert sorted_rows(store.quarantine.read(), "line_id", "reason", "line_bytes") == [
        (5, "missing_id", b"|no id|0|"),
        (6, "malformed", b'3|"open|0|'),
        (7, "malformed", b"4|a|0|b|surplus"),
    ]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    lines = [f"{n}|{'é' * (n % 40)}".encode("latin-1") for n in range(3000)]
    (tmp_path / "a.txt").write_bytes(b"\n".join(lines[:500]))
    (tmp_path / "b.txt").write_bytes(b"\n".join(lines[500:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    actual = sorted_rows(
        read_dump_lines(session, str(tmp_path)), "line_id", "line_bytes"
    )
    assert actual == list(enumerate(lines, start=1))


def test_full_sync_prefers_entire_feed_rows_and_falls_back_to_files(
    spark, store, folder
):
    vehicle = ("FEED", "ONE", "2021")
    responses = [
        response(7, vehicle, {"odiNumber": 1}, {"odiNumber": 9}),
        response(8, vehicle, {"odiNumber": 2}, http_status=503),
    ]
    sources = table(spark, "complaint_responses", responses), read_dump_lines(
        spark, folder
    )
    assert sorted_rows(
        dumps.full_sync(store, *sources).rows, "cmplid", "compdesc", "source"
    ) == [
        ("1", None, "feed"),
        ("2", None, "file"),
        ("5", None, "file"),
    ]
    assert dumps.full_sync(store, *sources).inserted == 0
