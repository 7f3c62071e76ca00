"""Tests for physical plan properties that determine scalability on large, skewed data."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.frames.dedup import first_per_key, anti_join_known
from recallgap.frames.joins import BROADCAST_LIMIT_KEY, with_join_hint
from recallgap.frames.ranking import top
from recallgap.operators import incidents, quality, recalls, risk, trends
from recallgap.plans.catalog import discover_plans
from recallgap.sources.dumps import get_accepted_rows, get_file_layouts, parse_lines
from recallgap.sources.sorted_keys import SortedKeyIndex
from recallgap.sources.tables import read_table, read_tables
from recallgap.sources.versions import AppendTable
from tests.support import make_complaints, make_recalls, sample_data_dir, table

ROWS, TASKS = 60_000, 4


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session that prints query plans without truncation."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


def get_plan_by_name(session, name: str) -> str:
    return get_executed_plan(
        discover_plans()[name](session, sample_data_dir("sf0.001"))
    )


def test_risk_scores_prune_columns_push_down_filters_and_avoid_joins(verbose):
    plan = get_plan_by_name(verbose, "vehicle_risk_scores")
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert read_schemas == {"maketxt:string,modeltxt:string,yeartxt:string"}
    assert plan.count("GreaterThanOrEqual(yeartxt,2020)") == 2
    assert "Join" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("name", "parses"),
    [
        ("parse_complaint_responses", 1),
        ("recall_campaign_vehicles", 1),
        ("risk_scores_all_campaigns", 1),
        ("zero_recall_evidence", 1),
        ("feed_health", 2),
    ],
)
def test_each_response_body_is_parsed_once(verbose, name, parses):
    assert (
        get_plan_by_name(verbose, name).count("from_json(StructField(secret") == parses
    )


def test_response_body_is_not_a_shuffle_key(verbose):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?)\)",
        get_plan_by_name(verbose, "parse_complaint_responses"),
    )
    assert shuffle_keys and not any("body" in key for key in shuffle_keys)


def test_header_detection_avoids_sort(verbose):
    lines = read_table(verbose, sample_data_dir("sf0.001"), "complaint_file_lines")
    assert "Sort" not in get_executed_plan(get_file_layouts(lines))


def test_each_dump_line_is_split_once(verbose):
    lines = read_table(verbose, sample_data_dir("sf0.001"), "complaint_file_lines")
    assert (
        get_executed_plan(get_accepted_rows(parse_lines(lines))).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_batch_is_broadcast_only_within_broadcast_limit(spark, limit, join):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, limit)
    plan = get_executed_plan(
        anti_join_known(session.range(10), session.range(10**12), ["id"])
    )
    assert set(re.findall(r"\w+Join", plan)) == {join}


def sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Run the query and sum a metric over plan nodes named `node_name`. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName().strip() == node_name:
            total += node.metrics().apply(metric).value()
    return total


@pytest.mark.parametrize(
    ("batch", "new"),
    [("id % 500000 = 7", 1), ("id >= 1999900 OR id BETWEEN 500 AND 502", 100)],
    ids=["a few scattered ids", "rising ids of two lengths"],
)
def test_small_batch_anti_join_skips_most_stored_ids(stored_ids, batch, new):
    batch_ids = (
        stored_ids.sparkSession.range(2_000_100)
        .where(batch)
        .selectExpr("string(id) AS cmplid")
    )
    new_ids = anti_join_known(batch_ids, stored_ids, ["cmplid"])
    assert (
        0 < sum_plan_metric(new_ids, "Scan parquet", "numOutputRows") < 0.1 * 2_000_000
    )
    assert (
        new_ids.count() == new
        and "ReadSchema: struct<cmplid:string>" in get_executed_plan(new_ids)
    )


@pytest.fixture(scope="module")
def stored_ids(spark, tmp_path_factory):
    """Return the indexed keys of two million IDs (one to seven digits) appended unsorted."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ids = session.range(2_000_000).selectExpr(
        "string(id * 1000003 % 2000000) AS cmplid"
    )
    table = AppendTable(
        session, str(tmp_path_factory.mktemp("ids") / "table"), ids.schema
    )
    table.append(ids, "test")
    key_index = SortedKeyIndex(table, "cmplid")
    key_index.catch_up(min_loads=1)
    return key_index.all()


def test_uses_skew_join_when_aggregates_are_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, 0)
    # Skew means 5x the median partition size. A third of the rows needs many partitions to qualify.
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_df = session.range(ROWS, numPartitions=TASKS).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = skewed_df.join(with_join_hint(skewed_df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == ROWS
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


@pytest.fixture(scope="module")
def one_hot_key(spark):
    """Return complaint/recall rows that all share one vehicle, component, incident and date."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    constants = {"maketxt": "FORD", "modeltxt": "ONE", "yeartxt": "2021", "injured": 1}
    constants |= {
        "compdesc": "A",
        "compname": "A",
        "ldate": "20230101",
        "rcdate": "20230101",
    }
    unique_id = F.col("id").cast("string")
    return session.range(ROWS, numPartitions=TASKS).withColumns(
        {
            **{
                name: F.when(F.col("id") >= 0, value)
                for name, value in constants.items()
            },
            "cmplid": unique_id,
            "campno": unique_id,
            "odino": F.when(F.col("id") > 0, "0"),
        }
    )


HOT_KEY_CASES = {
    "scores": lambda df: risk.vehicle_risk_scores(df, df),
    "incidents": lambda df: risk.incident_risk_scores(df, df),
    "velocity": trends.complaint_velocity,
    "duplicates": quality.cross_feed_duplicates,
    "response time": lambda df: recalls.recall_response_time(df, df.where("id < 9")),
    "near recalls": lambda df: recalls.complaints_around_recalls(
        df, df.where("id < 9")
    ),
    "first per key": lambda df: first_per_key(df, ["maketxt"], ["id"]),
    "top per group": lambda df: top(df, 5, [F.asc("id")], per=["maketxt"]),
}


@pytest.mark.parametrize("case", HOT_KEY_CASES)
def test_hot_key_is_reduced_map_side_before_shuffle(one_hot_key, case):
    result = HOT_KEY_CASES[case](one_hot_key)
    assert (
        0 < sum_plan_metric(result, "Exchange", "shuffleRecordsWritten") <= 10 * TASKS
    )


def test_recall_effectiveness_reduces_hot_key_map_side_for_both_timelines(one_hot_key):
    result = recalls.recall_effectiveness(one_hot_key, one_hot_key.where("id < 9"))
    assert (
        0
        < sum_plan_metric(result, "Exchange", "shuffleRecordsWritten")
        <= 2 * 10 * TASKS
    )


@pytest.mark.parametrize(
    "analysis", [recalls.recall_effectiveness, recalls.recall_response_time]
)
def test_complaints_matching_no_recall_are_filtered_before_shuffle(spark, analysis):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    recalled_vehicle = ("FORD", "ONE", "2021")
    other_vehicle = ("FORD", "TWO", "2021")
    days = [date(2021, 1, 1), *(date(2022, 1, 1) + timedelta(n) for n in range(500))]
    complaint_rows = [
        row
        for vehicle in (recalled_vehicle, other_vehicle)
        for day in days
        for row in make_complaints(vehicle, compdesc="A", ldate=f"{day:%Y%m%d}")
    ]
    recall_rows = make_recalls(recalled_vehicle, compname="A", rcdate="20210102")
    result = analysis(
        table(session, "complaints", complaint_rows),
        table(session, "recalls", recall_rows),
    )
    assert 0 < sum_plan_metric(result, "Exchange", "shuffleRecordsWritten") <= 20


def test_recall_date_broadcast_size_is_bounded(one_hot_key, monkeypatch):
    monkeypatch.setattr(recalls, "_KEY_GROUPS", 16)
    multi_model_recalls = one_hot_key.where("id < 1000").withColumn(
        "modeltxt", F.col("campno")
    )
    result = recalls.recall_effectiveness(one_hot_key, multi_model_recalls)
    assert sum_plan_metric(result, "BroadcastExchange", "numOutputRows") == 2 * 16


def test_shuffle_bytes_per_incident_are_bounded(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table_names = "complaints", "make_aliases", "model_catalog"
    result = incidents.incidents_of(
        *read_tables(session, sample_data_dir("sf0.01"), *table_names)
    )
    assert (
        0
        < sum_plan_metric(result, "Exchange", "shuffleBytesWritten") / result.count()
        < 50
    )
