"""Tests for parsing service responses in a session without the library's Spark config.

All response bodies, including the injection attempts, are synthetic test data.
"""

import pytest
from pyspark.sql import functions as F

from recallgap.sources.lookups import Service, summarize_lookup_attempts
from recallgap.sources.responses import COMPLAINT_FEED, parse_responses, result_count
from recallgap.sources.retries import LookupResponse, RetryPolicy
from tests.support import make_df, response, sorted_rows, table

VEHICLE = ("FORD", "ONE", "2021")
DUPLICATE_KEY_BODY = '{"count":1,"count":1,"results":[{"odiNumber":6,"odiNumber":7}]}'
LONG_NUMBER = "1234567890" * 4 + "12"
# Each case is (body, result count or None if malformed, [(result_index, cmplid), ...]).
BODY_CASES = [
    (DUPLICATE_KEY_BODY, 1, [(0, "7")]),
    ('{"results":[{"odiNumber":3}]},{"end_of_text":true}] junk', None, []),
    ('{"results":[{"odiNumber":3}]},{"seal":"secret"}]} junk', None, []),
    (f'{{"results":[{{"odiNumber":{LONG_NUMBER}}}]}}', 1, [(0, LONG_NUMBER)]),
    (
        r'{"results":[null,"{\"odiNumber\":1}",[{"odiNumber":2}],{"odiNumber":"null"}]}',
        4,
        [(3, "null")],
    ),
    (r'{"results":"[{\"odiNumber\":1}]"}', 0, []),
    ('{"results":{"odiNumber":1}}', 0, []),
    ('{"results":null}', 0, []),
    (r"""{"results":[{"odiNumber":"'\"\\"}]}""", 1, [(0, "'\"\\")]),
    ('{"results":[{"odiNumber":["a",null,{"b":1}]}]}', 1, [(0, '["a",null,{"b":1}]')]),
]


@pytest.fixture(scope="module", params=["true", "false"])
def plain(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.json.enablePartialResults", request.param)
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_response_parsing_is_independent_of_session_config(plain):
    rows = [
        response(n, VEHICLE, body=body) for n, (body, _, _) in enumerate(BODY_CASES)
    ]
    responses = table(plain, "complaint_responses", rows)
    counts = sorted_rows(responses.select("response_id", result_count()))
    assert counts == [(n, count) for n, (_, count, _) in enumerate(BODY_CASES)]
    parsed = parse_responses(responses.union(responses.limit(4)), COMPLAINT_FEED)
    assert sorted_rows(parsed, "response_id", "result_index", "cmplid") == [
        (n, *record)
        for n, (_, _, records) in enumerate(BODY_CASES)
        for record in records
    ]


def test_parses_all_records_from_body_over_128_mib(spark):
    record = F.concat(
        F.lit('{"odiNumber":1,"summary":"'), F.repeat(F.lit("x"), 70_000), F.lit('"},')
    )
    records = F.repeat(record, (F.col("response_id") * 2000).cast("int"))
    body = F.concat(F.lit('{"results":['), records, F.lit('{"odiNumber":2}]}'))
    responses = table(spark, "complaint_responses", [response(1, VEHICLE)]).repartition(
        1
    )
    id_counts = (
        COMPLAINT_FEED.records(responses.withColumn("body", body))
        .groupBy("cmplid")
        .count()
    )
    assert sorted_rows(id_counts) == [("1", 2000), ("2", 1)]


def test_lookup_stops_retrying_early_only_on_success(spark, store):
    bodies = [body for body, _, _ in BODY_CASES]
    rows = [(n + 1, "MAKE", str(n), "2021") for n in range(len(bodies))]
    requests = make_df(
        spark, "position int, make string, model string, model_year string", rows
    )
    service = Service(
        lambda vehicle, *_: LookupResponse(200, bodies[int(vehicle["model"])]),
        RetryPolicy(pause=0),
    )
    summary = summarize_lookup_attempts(
        service.poll(requests, store.run_table("run", "answers"))
    )
    assert sorted_rows(summary, "model", "tries", "succeeded", "result_count") == [
        (str(n), 3 if count is None else 1, count is not None, count)
        for n, (_, count, _) in enumerate(BODY_CASES)
    ]
