"""Tests for store bootstrap, feed ingestion, and weekly run idempotency and crash recovery."""

from dataclasses import replace
from datetime import timedelta

import pytest

from recallgap.jobs import ingest
from recallgap.jobs.bootstrap import bootstrap
from recallgap.jobs.refresh import SUMMARY_TABLES, refresh_summaries
from recallgap.jobs.rollup import read_complaint_aggregates, update_totals
from recallgap.jobs.state import merge_state_writes
from recallgap.jobs.weekly import WeeklyRun
from recallgap.operators.state import DEFAULT_STATE, get_data_freshness
from recallgap.operators.targets import complaint_targets
from recallgap.plans.catalog import discover_plans
from recallgap.plans.dashboard import zero_recall_watchlist
from recallgap.sources.responses import RECALL_FEED
from recallgap.sources.store import BASE_TABLE_KEYS, Store
from recallgap.sources.tables import read_tables, create_scratch_store
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import (
    RUN_TIME,
    count_rows,
    make_complaints,
    response,
    sorted_rows,
    table,
    write_tables,
)

BUSIEST = ("A", "ONE", "2021")
SECOND = ("B", "TWO", "2022")
OLDER = ("C", "OLD", "2016")


def make_campaign_record(campaign_number: str, vehicle: tuple) -> dict:
    return {
        "CampaignNumber": campaign_number,
        **dict(zip(("Make", "Model", "ModelYear"), vehicle)),
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write tables where two new complaints rank BUSIEST above OLDER, changing the top recall target."""
    tables = {
        "complaints": make_complaints(BUSIEST, 300)
        + make_complaints(OLDER, 301)
        + make_complaints(SECOND, 250),
        "recalls": [{"campno": "stored"}],
        "etl_state": [
            ("seen_odi_numbers", '["3"]', None),
            ("seen_campaign_numbers", '["seen"]', None),
            ("total_recalls_loaded", "40", None),
        ],
        "complaint_responses": [
            response(
                1, SECOND, {"odiNumber": 1, "summary": "asked second"}, {"odiNumber": 4}
            ),
            response(
                2, BUSIEST, *({"odiNumber": n, "summary": "first"} for n in (1, 2, 3))
            ),
            response(3, BUSIEST, {"odiNumber": "2", "summary": "amended"}),
        ],
        "recall_responses": [
            response(1, OLDER, make_campaign_record("older", OLDER)),
            response(
                2,
                BUSIEST,
                *(
                    make_campaign_record(n, BUSIEST)
                    for n in ("x", "y", "seen", "stored")
                )
            ),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("weekly"), tables)


@pytest.fixture
def run(spark, data_dir):
    response_dfs = read_tables(
        spark, data_dir, "complaint_responses", "recall_responses"
    )
    store = create_scratch_store(spark, data_dir, *BASE_TABLE_KEYS)
    return WeeklyRun(
        store, *response_dfs, RUN_TIME, complaint_vehicles=1, recall_vehicles=1
    )


def assert_single_run_state(store: Store) -> None:
    assert store.complaints.read().count() == 853
    assert sorted_rows(store.recalls.read(), "campno") == [("stored",), ("x",), ("y",)]
    assert sorted_rows(store.seen_ids.read(), "seen_id") == [
        ("1",),
        ("2",),
        ("x",),
        ("y",),
    ]
    assert sorted_rows(get_data_freshness(store.etl_state.read())) == [
        ("last_recall_fetch", "2026-01-05T03:30:00", RUN_TIME),
        ("total_recalls_loaded", "42", RUN_TIME),
    ]
    assert sorted_rows(store.summaries.read("vehicle_risk_scores")) == [
        (*BUSIEST, 302, 2, 151.0, "MEDIUM"),
        (*SECOND, 250, 0, None, "HIGH"),
    ]
    payload_hashes = sorted_rows(store.alert_outbox.read(), "payload_hash")
    assert (
        len(payload_hashes) == 1
        and sorted_rows(store.alert_state.read(), "last_payload_hash") == payload_hashes
    )


def test_weekly_run_is_idempotent(run):
    def run_and_count_inserts():
        return {
            name: row_count
            for name, _, row_count in run.run().collect()
            if row_count is not None
        }

    assert run_and_count_inserts() == {"complaints": 2, "recalls": 2, "alert_outbox": 1}
    assert run_and_count_inserts() == {"complaints": 0, "recalls": 0, "alert_outbox": 0}
    assert_single_run_state(run.store)


@pytest.mark.parametrize(
    "failing",
    ["complaints", "recalls", "seen_ids", "etl_state", "summaries", "alert_state"],
)
def test_run_resumes_after_crash_at_any_write(spark, run, crash_before_commit, failing):
    crash_before_commit(getattr(run.store, failing))
    with pytest.raises(RuntimeError, match="simulated crash"):
        run.run()
    resumed_run = replace(run, store=Store(spark, run.store.root))
    resumed_run.run()
    assert_single_run_state(resumed_run.store)


def test_later_run_counts_partially_committed_load_exactly_once(
    run, crash_before_commit
):
    crash_before_commit(run.store.seen_ids)
    with pytest.raises(RuntimeError, match="simulated crash"):
        ingest.ingest_recalls(run.store, run.recall_source, RUN_TIME)
    next_week = RUN_TIME + timedelta(days=7)
    assert ingest.ingest_recalls(run.store, run.recall_source, next_week).inserted == 0
    assert sorted_rows(
        get_data_freshness(run.store.etl_state.read()), "state_value"
    ) == [
        ("2026-01-05T03:30:00",),
        ("43",),
    ]
    assert run.store.seen_ids.read().count() == 3


def test_resumed_run_reuses_original_targets(spark, run):
    ingest.store_complaints(run.store, run.complaint_source, RUN_TIME, vehicles=1)
    run.store.complaints.append(
        table(spark, "complaints", make_complaints(SECOND, 99)), "test"
    )
    for run_time, expected_inserted in [
        (RUN_TIME, 0),
        (RUN_TIME + timedelta(days=7), 1),
    ]:
        load = ingest.store_complaints(
            run.store, run.complaint_source, run_time, vehicles=1
        )
        assert load.inserted == expected_inserted


def test_deduplication_keeps_record_from_highest_ranked_target(run):
    load = ingest.ingest_complaints(
        run.store, run.complaint_source, RUN_TIME, vehicles=None
    )
    assert sorted_rows(load.rows, "cmplid", "maketxt", "cdescr") == [
        ("1", "A", "first"),
        ("2", "A", "first"),
        ("4", "B", None),
    ]


def test_campaign_id_field_is_configurable(spark, run):
    responses_df = table(
        spark, "recall_responses", [response(1, OLDER, {"CampaignId": "z"})]
    )
    feed = replace(RECALL_FEED, id_field="CampaignId")
    load = ingest.ingest_recalls(run.store, responses_df, RUN_TIME, feed=feed)
    assert sorted_rows(
        load.rows, "campno", "maketxt", "yeartxt", "compname", "potaff"
    ) == [("z", "UNKNOWN", "9999", "", 0)]


def test_mismatched_campaign_id_field_is_logged(spark, run, caplog):
    responses_df = table(
        spark, "recall_responses", [response(1, OLDER, {"CampaignId": "z"})] * 2
    )
    id_check = ingest.ingest_recalls(run.store, responses_df, RUN_TIME).check_ids()
    assert (id_check.records, id_check.without_id) == (1, 1)
    assert "does not seem to call it CampaignNumber" in caplog.text


def test_id_lists_are_reparsed_only_after_state_write(spark, run):
    for _ in range(2):
        ingest.ingest_recalls(run.store, run.recall_source, RUN_TIME)
    assert len(run.store.listed_ids.versions()) == 1
    writes_df = table(
        spark, "state_writes", [(1, "seen_odi_numbers", '["1", "2"]', RUN_TIME)]
    )
    merge_state_writes(run.store, writes_df)
    load = ingest.ingest_complaints(run.store, run.complaint_source, RUN_TIME)
    assert sorted_rows(load.rows, "cmplid") == [("3",), ("4",)]


def test_backfill_inserts_each_campaign_vehicle_pair_once_including_null_keys(
    spark, run
):
    null_key_vehicle = (None, None, "2021")
    records = [
        make_campaign_record("stored", BUSIEST),
        *(make_campaign_record("x", v) for v in (BUSIEST, SECOND, null_key_vehicle)),
    ]
    responses_df = table(
        spark, "recall_responses", [response(n, OLDER, *records) for n in (1, 2)]
    )
    load = ingest.backfill_recalls(run.store, responses_df)
    assert sorted_rows(load.rows, "campno", "maketxt", "new_campaign") == [
        ("stored", "A", False),
        ("x", "A", True),
        ("x", "B", True),
        ("x", None, True),
    ]
    assert ingest.backfill_recalls(run.store, responses_df).inserted == 0
    scores_df = refresh_summaries(run.store)["vehicle_risk_scores"]
    assert sorted_rows(scores_df, "maketxt", "total_recalls") == [("A", 2), ("B", 1)]


def test_incremental_refresh_matches_full_recompute(spark, store, tmp_path):
    tables = EdgeCaseTableGenerator(seed=2).all()
    edge_case_dir = write_tables(tmp_path / "tables", tables)
    store.recalls.append(table(spark, "recalls", tables["recalls"]), "test")
    for batch_index in range(3):
        store.complaints.append(
            table(spark, "complaints", tables["complaints"][batch_index::3]), "test"
        )
        if batch_index != 1:
            refresh_summaries(store)
    for name in SUMMARY_TABLES:
        expected_df = discover_plans()[name](spark, edge_case_dir)
        published_df = store.summaries.read(name)
        assert (published_df.dtypes, count_rows(published_df)) == (
            expected_df.dtypes,
            count_rows(expected_df),
        )
    watchlist_rows = count_rows(zero_recall_watchlist(spark, store.root))
    assert watchlist_rows and watchlist_rows == count_rows(
        zero_recall_watchlist(spark, edge_case_dir)
    )


def test_already_aggregated_loads_are_not_rescanned(spark, store):
    aggregated_load = store.complaints.append(
        table(spark, "complaints", make_complaints(BUSIEST, 50)), "test"
    )
    update_totals(store)
    store.complaints.append(
        table(spark, "complaints", make_complaints(BUSIEST)), "test"
    )
    targets_df = complaint_targets(read_complaint_aggregates(store))
    assert sorted_rows(targets_df) == [(1, *BUSIEST, 51)]
    assert set(targets_df.inputFiles()).isdisjoint(aggregated_load.rows.inputFiles())


def test_bootstrap_rerun_preserves_existing_rows_and_rebuilds_snapshots(spark, store):
    initial_rows = make_complaints(BUSIEST, 50)
    initial_state = [("total_recalls_loaded", "7", None)]

    def run_bootstrap(complaint_rows, state_rows):
        imports = {
            "complaints": table(spark, "complaints", complaint_rows),
            "etl_state": table(spark, "etl_state", state_rows),
        }
        return dict(bootstrap(store, imports, RUN_TIME).collect())

    row_counts = run_bootstrap(initial_rows, initial_state)
    assert (
        row_counts["complaints"],
        row_counts["recalls"],
        row_counts["zero_recall_vehicles"],
    ) == (50, 0, 0)
    changed_rows = [
        {**row, "maketxt": "CHANGED"} for row in initial_rows
    ] + make_complaints(BUSIEST)
    run_bootstrap(changed_rows, [("total_recalls_loaded", "8", None)])
    assert sorted_rows(spark.table("zero_recall_vehicles")) == [(*BUSIEST, 51, "LOW")]
    assert dict(sorted_rows(store.etl_state.read(), "state_key", "state_value")) == {
        **DEFAULT_STATE,
        "total_recalls_loaded": "7",
    }


def test_bootstrap_rejects_duplicate_keys(spark, store):
    with pytest.raises(ValueError, match="campno"):
        bootstrap(
            store, {"recalls": table(spark, "recalls", [{"campno": "x"}] * 2)}, RUN_TIME
        )
    assert store.recalls.read().isEmpty()
