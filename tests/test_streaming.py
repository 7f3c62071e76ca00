"""Test that streaming jobs match batch results across micro-batches, restarts and replays."""

import os
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from recallgap.jobs.alert import enqueue_alert
from recallgap.operators.components import component_cost_impact
from recallgap.operators.risk import vehicle_risk_scores
from recallgap.operators.trends import complaint_trends
from recallgap.sources.responses import COMPLAINT_FEED, RECALL_FEED
from recallgap.streaming import ingest, monitor, summaries
from recallgap.streaming.landing import read_dump_stream, read_table_stream
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import (
    RUN_TIME,
    count_rows,
    make_complaints,
    response,
    sorted_rows,
    table,
    write_parquet,
)

CAR = ("FORD", "ONE", "2021")
OTHER = ("KIA", "TWO", "2020")


class LandingFolder:
    """A streaming source directory for one table. Each `land` call writes one Parquet file."""

    def __init__(self, spark, folder: Path, name: str):
        self.folder = folder / name
        self.name = name
        self.numbers = count(1)
        self.folder.mkdir()
        self.stream = read_table_stream(
            spark, str(self.folder), name, files_per_batch=1
        )

    def land(self, rows) -> None:
        file_number = next(self.numbers)
        write_parquet(self.folder / f"{file_number}.parquet", self.name, rows)
        os.utime(self.folder / f"{file_number}.parquet", (file_number, file_number))


def delete_last_commit(store) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch write."""
    commits = list(Path(store.root).glob("progress/*/commits/[0-9]*"))
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_and_replay(store, start_query) -> None:
    start_query().awaitTermination()
    delete_last_commit(store)
    start_query().awaitTermination()


@pytest.mark.parametrize(
    ("feed", "name", "field", "column"),
    [
        (COMPLAINT_FEED, "complaint_responses", "summary", "cdescr"),
        (RECALL_FEED, "recall_responses", "Summary", "desc_defect"),
    ],
    ids=["complaints", "recalls"],
)
def test_stream_feed_deduplicates_by_id(
    spark, store, tmp_path, feed, name, field, column
):
    def make_response(response_id, *record_ids):
        records = (
            {feed.id_field: record_id, field: f"from {response_id}"}
            for record_id in record_ids
        )
        return response(response_id, CAR, *records)

    target = store.base_table(feed.table)
    target.append(table(spark, feed.table, [{feed.key: "0"}]), "test")
    source = LandingFolder(spark, tmp_path, name)
    source.land([make_response(2, "1", "2"), make_response(1, "0", "1")])
    ingest.stream_feed(source.stream, store, feed).awaitTermination()
    source.land([make_response(2, "1", "2"), make_response(3, "2", "3")])
    run_and_replay(store, lambda: ingest.stream_feed(source.stream, store, feed))
    assert sorted_rows(target.read(), feed.key, column) == [
        ("0", None),
        ("1", "from 1"),
        ("2", "from 2"),
        ("3", "from 3"),
    ]


def test_reads_new_file_with_old_modification_time(spark, store, tmp_path):
    source = LandingFolder(spark, tmp_path, "complaint_responses")
    write_parquet(
        source.folder / "today.parquet",
        source.name,
        [response(1, CAR, {"odiNumber": 1})],
    )
    ingest.stream_feed(source.stream, store, COMPLAINT_FEED).awaitTermination()
    source.land([response(2, CAR, {"odiNumber": 2})])
    ingest.stream_feed(source.stream, store, COMPLAINT_FEED).awaitTermination()
    assert sorted_rows(store.complaints.read(), "cmplid") == [("1",), ("2",)]


def test_dumps_are_loaded_and_logged_exactly_once_after_crash(
    spark, store, tmp_path, crash_before_commit
):
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    files = {"z": "CMPLID\n1\n1\n\n", "a": "X|CMPLID\n|1\n|2\n", "empty": "CMPLID\n"}
    for mtime, (name, text) in enumerate(files.items(), start=1):
        (dump_dir / name).write_text(text)
        os.utime(dump_dir / name, (mtime, mtime))

    def start_query():
        return ingest.stream_dumps(
            read_dump_stream(spark, str(dump_dir), files_per_batch=2), store
        )

    crash_before_commit(store.dump_log)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        start_query().awaitTermination()
    assert store.complaints.read().count() == 2
    run_and_replay(store, start_query)
    assert sorted_rows(store.complaints.read(), "cmplid") == [("1",), ("2",)]
    assert sorted_rows(store.dump_log.read()) == [
        ("a", 2, 2, 1),
        ("empty", 0, 0, 0),
        ("z", 3, 2, 1),
    ]


def test_late_state_write_does_not_overwrite_newer_value(spark, store, tmp_path):
    earlier, later, future = (RUN_TIME + timedelta(days=days) for days in (0, 1, 999))
    initial_rows = [("a", "stored", future), ("untouched", "stored", None)]
    store.etl_state.publish(table(spark, "etl_state", initial_rows), "test")
    source = LandingFolder(spark, tmp_path, "state_writes")
    source.land([(1, "a", "new", later), (2, "b", "lower id", earlier)])
    ingest.stream_state_writes(source.stream, store).awaitTermination()
    source.land(
        [(9, "a", "old", earlier), (3, "b", "", earlier), (2, "b", "lower id", earlier)]
    )
    run_and_replay(store, lambda: ingest.stream_state_writes(source.stream, store))
    assert sorted_rows(store.etl_state.read()) == [
        ("a", "new", later),
        ("b", "", earlier),
        initial_rows[1],
    ]


@pytest.mark.parametrize(
    ("job", "batch_version"),
    [
        (summaries.stream_complaint_trends, complaint_trends),
        (summaries.stream_component_costs, component_cost_impact),
    ],
)
def test_live_tables_match_batch_results(spark, store, tmp_path, job, batch_version):
    rows = EdgeCaseTableGenerator(seed=3).complaints()
    source = LandingFolder(spark, tmp_path, "complaints")
    live_table = store.live_table(batch_version.__name__)
    source.land(rows[:900])
    job(source.stream, store).awaitTermination()
    assert count_rows(live_table.read()) == count_rows(
        batch_version(table(spark, "complaints", rows[:900]))
    )
    source.land(rows[900:])
    run_and_replay(store, lambda: job(source.stream, store))
    assert count_rows(live_table.read()) == count_rows(
        batch_version(table(spark, "complaints", rows))
    )


def test_risk_scores_include_recalls_that_arrive_before_complaints(
    spark, store, tmp_path
):
    tables = EdgeCaseTableGenerator(seed=4).all()
    complaints, recalls = (
        LandingFolder(spark, tmp_path, name) for name in ("complaints", "recalls")
    )

    def start_query():
        return summaries.stream_risk_scores(complaints.stream, recalls.stream, store)

    recalls.land(tables["recalls"])
    start_query().awaitTermination()
    assert store.live_table("vehicle_risk_scores").read().isEmpty()
    complaints.land(tables["complaints"][:200])
    complaints.land(tables["complaints"][200:])
    run_and_replay(store, start_query)
    batch_dfs = (table(spark, name, tables[name]) for name in ("complaints", "recalls"))
    assert count_rows(store.live_table("vehicle_risk_scores").read()) == count_rows(
        vehicle_risk_scores(*batch_dfs)
    )


def test_stream_alerts_only_when_payload_changes(spark, store, tmp_path):
    source = LandingFolder(spark, tmp_path, "complaints")
    for vehicle, num_complaints in [(CAR, 200), (CAR, 1), (OTHER, 60), (CAR, 4)]:
        source.land(make_complaints(vehicle, num_complaints))
    run_and_replay(store, lambda: monitor.stream_risk_alerts(source.stream, store))
    alerts_df = store.alert_outbox.read().selectExpr("payload[0].value")
    assert sorted_rows(alerts_df) == [("201",), ("205",)]


def test_single_row_batch_writes_only_the_changed_vehicle(spark, store, tmp_path):
    complaints, recalls = (
        LandingFolder(spark, tmp_path, name) for name in ("complaints", "recalls")
    )
    complaints.land(make_complaints(CAR, 60) + make_complaints(OTHER, 70))
    complaints.land(make_complaints(CAR))
    summaries.stream_risk_scores(
        complaints.stream, recalls.stream, store
    ).awaitTermination()
    live_table = store.live_table("vehicle_risk_scores")
    columns = ("maketxt", "total_complaints")
    assert sorted_rows(spark.read.parquet(live_table.latest().path), *columns) == [
        ("FORD", 61)
    ]
    assert sorted_rows(live_table.read(), *columns) == [("FORD", 61), ("KIA", 70)]


@pytest.fixture
def stored(spark, store):
    """Seed the store with complaints and an alert for two vehicles, and return the complaint rows."""
    rows = make_complaints(CAR, 300) + make_complaints(OTHER, 250)
    complaints_df = store.complaints.append(
        table(spark, "complaints", rows), "test"
    ).rows
    enqueue_alert(
        store, vehicle_risk_scores(complaints_df, store.recalls.read()), RUN_TIME
    )
    return rows


def get_alerted_values(store) -> list[list[str]]:
    alert_dfs = (
        store.alert_outbox.read([version]) for version in store.alert_outbox.versions()
    )
    return [alert_df.select("payload.value").first()[0] for alert_df in alert_dfs]


def test_stream_alerts_include_stored_complaints_without_double_counting(
    spark, store, tmp_path, stored
):
    source = LandingFolder(spark, tmp_path, "complaints")
    new_rows = make_complaints(OTHER, 2)
    for rows in (stored[:201], new_rows + new_rows, new_rows):
        source.land(rows)
    run_and_replay(store, lambda: monitor.stream_risk_alerts(source.stream, store))
    assert get_alerted_values(store) == [["300", "250"], ["300", "252"]]


def test_monitor_scores_records_ingested_before_crash(
    spark, store, tmp_path, stored, crash_before_commit
):
    complaints, recalls = (
        LandingFolder(spark, tmp_path, f"{x}_responses")
        for x in ("complaint", "recall")
    )
    complaint_response = response(
        1, CAR, {"odiNumber": 1}, {"odiNumber": stored[0]["cmplid"]}
    )
    campaign = {"CampaignNumber": "x", **dict(zip(("Make", "Model", "ModelYear"), CAR))}
    complaints.land([complaint_response])
    recalls.land([response(1, CAR, campaign)])

    def start_query():
        return monitor.stream_safety_monitor(complaints.stream, recalls.stream, store)

    crash_before_commit(store.live_table("store_risk_scores"))
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        start_query().awaitTermination()
    complaints.land([complaint_response])
    run_and_replay(store, start_query)
    assert get_alerted_values(store) == [["300", "250"], ["250", "301.0"]]
    (payload_hash,) = store.alert_state.read().select("last_payload_hash").first()
    assert sorted_rows(monitor.build_monitor_report(store)) == [
        (*CAR, 301, 1, 301.0, "MEDIUM", 1, 1, 2, payload_hash),
        (*OTHER, 250, 0, None, "HIGH", 0, 0, 1, payload_hash),
    ]
