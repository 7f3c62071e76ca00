"""End-to-end CLI tests, from bootstrapping a store to alerting and exporting."""

import pytest

from recallgap.cli import main
from recallgap.plans.catalog import discover_plans
from tests.support import (
    RUN_TIME,
    make_complaints,
    response,
    sorted_rows,
    write_parquet,
    write_tables,
)

VEHICLE = ("FORD", "ONE", "2021")


@pytest.fixture
def command(spark, capsys):
    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_list_prints_every_plan_with_description(command):
    assert len(command("list").splitlines()) == 2 * len(discover_plans())


def test_end_to_end_from_bootstrap_to_export(command, tmp_path):
    tables = {
        "complaints": make_complaints(VEHICLE, 200),
        "complaint_responses": [response(1, VEHICLE, {"odiNumber": 2})],
        "recall_responses": [response(1, VEHICLE, {"Id": "x"})],
        "state_writes": [(1, "note", "kept", RUN_TIME)],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    store_dir = tmp_path / "store"
    dump_dir = tmp_path / "in"
    feed_paths = (
        f"{data_dir}/complaint_responses.parquet",
        f"{data_dir}/recall_responses.parquet",
    )
    dump_dir.mkdir()
    (dump_dir / "a.txt").write_text(
        "CMPLID|MAKETXT|MODELTXT|YEARTXT\n1|FORD|ONE|2021\n"
    )

    assert "200" in command("bootstrap", store_dir, "--tables", data_dir)
    assert "a.txt" in command("audit-dumps", store_dir, dump_dir)
    assert command("load-dumps", store_dir, dump_dir) == "Inserted 1 complaints.\n"
    assert "FORD ONE: 201 complaints" in command("alert", store_dir)
    assert (
        command("ingest-complaints", store_dir, feed_paths[0])
        == "Inserted 1 complaints.\n"
    )
    assert (
        command("sync", store_dir, feed_paths[0], dump_dir)
        == "Inserted 0 complaints.\n"
    )
    assert "Inserted 1" in command(
        "ingest-recalls", store_dir, feed_paths[1], "--campaign-field", "Id"
    )
    assert "5 keys" in command(
        "merge-state", store_dir, f"{data_dir}/state_writes.parquet"
    )
    assert "yearly_trends" in command("refresh", store_dir)
    assert "alert_outbox" in command(
        "weekly", store_dir, *feed_paths, "--recall-vehicles", "all"
    )
    assert "summaries: 2 written" in command("status", store_dir)
    assert "|2  |" in command(
        "sql", store_dir, "SELECT count(*) AS n FROM alert_outbox"
    )
    assert "FORD" not in command(
        "show", "vehicles_by_make", store_dir, "--set", "makes=KIA,HONDA"
    )

    command("show", "zero_recall_watchlist", store_dir, "--csv", tmp_path / "out")
    (csv_path,) = (tmp_path / "out").glob("*/part-*")
    assert csv_path.read_text().splitlines()[1] == "1,FORD,ONE,2021,202,HIGH"


def parse_first_column(output: str) -> list[str]:
    return [line.split("|")[1].strip() for line in output.splitlines() if "|" in line][
        1:
    ]


def test_results_keep_their_sort_order_and_snapshots_persist_across_loads(
    command, tmp_path
):
    rows = make_complaints(VEHICLE, 60, compdesc="CHEAP", injured=0, ldate="20220101")
    rows += make_complaints(("KIA", "TWO", "2020"), 2, compdesc="DEAR", injured=9)
    rows += make_complaints(("KIA", "TWO", "2022"), 3, compdesc="UNKNOWN COST")
    data_dir = write_tables(tmp_path / "data", {"complaints": rows})
    store_dir = tmp_path / "store"
    command("bootstrap", store_dir, "--tables", data_dir)
    command("refresh", store_dir)
    expected_orders = {
        "yearly_trends": "2020,2021,2022",
        "component_cost_impact": "UNKNOWN COST,DEAR,CHEAP",
    }
    for name, order in expected_orders.items():
        assert parse_first_column(command("show", name, data_dir)) == order.split(",")
        assert parse_first_column(command("stored", name, store_dir)) == order.split(
            ","
        )
    with pytest.raises(SystemExit, match="Two refreshes"):
        command("compare", store_dir)

    snapshot = command("stored", "bootstrap_risk_scores", store_dir)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text(
        "CMPLID|MAKETXT|MODELTXT|YEARTXT\n1|FORD|ONE|2021\n"
    )
    command("load-dumps", store_dir, tmp_path / "in")
    command("refresh", store_dir)
    assert command("stored", "bootstrap_risk_scores", store_dir) == snapshot
    sql_output = command(
        "sql", store_dir, "SELECT total_complaints FROM first_bootstrap_risk_scores"
    )
    assert parse_first_column(sql_output) == ["60"]
    assert "|CHANGED|60 " in command("compare", store_dir)
    assert (
        parse_first_column(command("compare", store_dir, "--earlier", 2, "--later", 2))
        == []
    )
    for _ in range(2):
        assert (
            command("build-incidents", store_dir, data_dir)
            == "The store has 66 incidents.\n"
        )


def test_feeds_are_audited_and_campaigns_can_be_stored_per_vehicle(
    command, store, tmp_path
):
    tables = {
        "complaints": make_complaints(VEHICLE, 60),
        "complaint_responses": [response(1, VEHICLE, {"odiNumber": 2}, {})],
        "recall_responses": [
            response(7, VEHICLE, *({"Id": "x", "Make": make} for make in "AB"))
        ],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    feed_paths = (
        f"{data_dir}/complaint_responses.parquet",
        f"{data_dir}/recall_responses.parquet",
    )
    command("bootstrap", store.root, "--tables", data_dir)
    assert command("audit-feeds", store.root, *feed_paths).splitlines()[-2:] == [
        "1 of 2 records of complaints lack an id.",
        "2 of 2 records of recalls lack an id."
        " Warning: the service does not seem to call it CampaignNumber.",
    ]
    quarantined = [("complaints", 1, 1), ("recalls", 7, 0), ("recalls", 7, 1)]
    assert sorted_rows(store.idless_records.read()) == quarantined
    assert "2 of 2 records" in command("ingest-recalls", store.root, feed_paths[1])
    recall_args = store.root, feed_paths[1], "--campaign-field", "Id"
    assert command("ingest-recalls", *recall_args) == "Inserted 1 recalls.\n"
    assert (
        command("ingest-recalls", *recall_args, "--per-vehicle")
        == "Inserted 1 recalls.\n"
    )
    assert command("backfill-recalls", *recall_args) == "Inserted 0 recalls.\n"


def test_stream_processes_available_files(command, store, tmp_path):
    responses = [response(1, VEHICLE, {"odiNumber": 2})]
    write_parquet(tmp_path / "in" / "1.parquet", "complaint_responses", responses)
    command("bootstrap", store.root)
    command("stream", "complaints", store.root, tmp_path / "in")
    assert store.complaints.read().count() == 1


def test_streaming_output_table_is_queryable(command, store, tmp_path):
    write_parquet(
        tmp_path / "in" / "1.parquet",
        "complaints",
        make_complaints(VEHICLE, 3, injured=0),
    )
    command("bootstrap", store.root)
    command("stream", "component-costs", store.root, tmp_path / "in")
    assert "15000" in command(
        "sql", store.root, "SELECT * FROM live_component_cost_impact"
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["show", "risk_changes", "{folder}", "--set", "typo=1"],
        ["stream", "risk-scores", "{folder}", "{folder}"],
        ["bootstrap", "{folder}", "--tables", "{folder}"],
        ["refresh", "{folder}"],
    ],
)
def test_invalid_arguments_exit_with_error_message(command, tmp_path, arguments):
    with pytest.raises(
        SystemExit, match="no setting|one folder for each|holds none|not a store"
    ):
        command(*(argument.format(folder=tmp_path) for argument in arguments))
