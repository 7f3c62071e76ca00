"""Tests for polling a lookup service. All services are stubbed, so no network is used."""

import io
import json
import time
import uuid
from urllib import error, request

from recallgap.jobs.ingest import ingest_complaints
from recallgap.sources import retries
from recallgap.sources.lookups import Service, summarize_lookup_attempts
from recallgap.sources.retries import LookupResponse, RetryPolicy
from tests.support import RUN_TIME, make_complaints, make_df, sorted_rows, table

NO_DELAY_POLICY = RetryPolicy(pause=0)
VEHICLE = {"position": 1, "make": "A&B", "model": "É 1", "model_year": "2021"}


def make_requests_df(spark, models):
    rows = [(n, "MAKE", model, "2021") for n, model in enumerate(models, start=1)]
    return make_df(
        spark, "position int, make string, model string, model_year string", rows
    )


def test_failures_are_retried_and_distinguished_from_empty_responses(spark, store):
    success = LookupResponse(200, '{"results": [1, 2]}')
    responses_by_model = {
        "at once": [success],
        "empty": [LookupResponse(200, "{}")],
        "never": [
            LookupResponse(503, success.body),
            LookupResponse(200, "[]"),
            LookupResponse(200, '{"a": NaN}'),
            success,
        ],
        "third": [None, LookupResponse(200, '{"results": ['), success],
    }

    def lookup(vehicle, attempt, timeout):
        response = responses_by_model[vehicle["model"]][attempt - 1]
        if response is None:
            raise TimeoutError(timeout)
        return response

    attempts = Service(lookup, NO_DELAY_POLICY).poll(
        make_requests_df(spark, responses_by_model), store.live_table("t")
    )
    assert sorted_rows(
        summarize_lookup_attempts(attempts),
        "model",
        "tries",
        "succeeded",
        "result_count",
    ) == [
        ("at once", 1, True, 2),
        ("empty", 1, True, 0),
        ("never", 3, False, None),
        ("third", 3, True, 2),
    ]
    assert sorted_rows(attempts.dropna(subset=["error"]), "error") == [
        ("TimeoutError(20.0)",)
    ]
    assert attempts.select("response_id").distinct().count() == 8


def test_poll_requests_each_vehicle_once_within_concurrency_limit(
    spark, store, tmp_path
):
    def lookup(vehicle, attempt, timeout):
        start_time = time.time()
        time.sleep(0.02)
        (tmp_path / f"{uuid.uuid4()}.call").write_text(
            json.dumps([start_time, time.time()])
        )
        return LookupResponse(200, "{}")

    service = Service(lookup, RetryPolicy(pause=0, concurrency=2))
    for _ in range(2):
        attempts = service.poll(
            make_requests_df(spark, map(str, range(30))), store.live_table("t")
        )
        assert summarize_lookup_attempts(attempts).count() == 30
    calls = [json.loads(path.read_text()) for path in tmp_path.glob("*.call")]
    assert len(calls) == 30
    assert (
        max(
            sum(start <= timestamp < end for start, end in calls)
            for timestamp, _ in calls
        )
        <= 2
    )


def test_ingest_polls_lookup_service_for_target_vehicles(spark, store):
    existing_rows = make_complaints(("A", "BUSY", "2021"), 51) + make_complaints(
        ("A", "QUIET", "2021"), 50
    )
    store.complaints.append(table(spark, "complaints", existing_rows), "test")

    def lookup(vehicle, attempt, timeout):
        return LookupResponse(
            200, json.dumps({"results": [{"odiNumber": vehicle["model"]}]})
        )

    load = ingest_complaints(store, Service(lookup, NO_DELAY_POLICY), RUN_TIME)
    assert sorted_rows(load.rows, "cmplid") == [("BUSY",)]


def test_sleeps_between_attempts(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    list(
        retries.lookup_with_retries(
            lambda *_: LookupResponse(500, None), VEHICLE, RetryPolicy(spacing=0.05)
        )
    )
    assert delays == [0.05, 2.0, 2.0]


def test_http_lookup_url_encodes_params_and_returns_error_responses(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        raise error.HTTPError(url, 429, "busy", {}, io.BytesIO(b"slow down"))

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    response = retries.make_http_lookup("https://example.invalid/all")(VEHICLE, 1, 5.0)
    assert response == LookupResponse(429, "slow down")
    assert calls == [
        ("https://example.invalid/all?make=A%26B&model=%C3%89+1&modelYear=2021", 5.0)
    ]
