"""Per-vehicle API lookups with retries. This code runs on the executors."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any
from urllib import error, parse, request


@dataclass(frozen=True)
class LookupResponse:
    """An API response. `response_id` is for services that assign their own response IDs."""

    http_status: int | None
    body: str | None
    response_id: int | None = None

    def is_usable(self) -> bool:
        """Return whether the status is 200 and the entire body is one valid JSON object."""
        if self.http_status != 200 or self.body is None:
            return False
        try:
            parsed = json.loads(
                self.body, parse_int=str, parse_constant=_reject_json_constant
            )
        except (ValueError, RecursionError):
            return False
        return isinstance(parsed, dict)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Called with the request's columns, the 1-based attempt number, and the timeout in seconds.
LookupFn = Callable[[Mapping[str, Any], int, float], LookupResponse]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and rate-limit settings for API lookups. Durations are in seconds.

    `pause` is the delay between attempts for one vehicle; `spacing` is the delay between vehicles.
    At most `concurrency` lookups run at once.
    """

    tries: int = 3
    timeout: float = 20.0
    pause: float = 2.0
    spacing: float = 0.0
    concurrency: int = 8

    def __post_init__(self):
        if self.tries < 1 or self.concurrency < 1:
            raise ValueError("tries and concurrency must be at least 1")


def lookup_with_retries(
    lookup: LookupFn, vehicle: Mapping[str, Any], policy: RetryPolicy
) -> Iterator[dict]:
    """Yield one response row per attempt until one succeeds. Exceptions count as failed attempts."""
    for attempt in range(1, policy.tries + 1):
        time.sleep(policy.spacing if attempt == 1 else policy.pause)
        try:
            response, error_message = lookup(vehicle, attempt, policy.timeout), None
        except Exception as exc:
            response, error_message = LookupResponse(None, None), repr(exc)
        succeeded = response.is_usable()
        sequence_id = (vehicle["position"] - 1) * policy.tries + attempt
        yield {
            "response_id": (
                sequence_id if response.response_id is None else response.response_id
            ),
            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "make": vehicle["make"],
            "model": vehicle["model"],
            "model_year": vehicle["model_year"],
            "attempt": attempt,
            "http_status": response.http_status,
            "body": response.body,
            "error": error_message,
            "succeeded": succeeded,
        }
        if succeeded:
            return


def make_http_lookup(url: str) -> LookupFn:
    """Create a lookup that sends GET requests with `make`, `model` and `modelYear` parameters."""

    def lookup(
        vehicle: Mapping[str, Any], attempt: int, timeout: float
    ) -> LookupResponse:
        query = parse.urlencode(
            {
                "make": vehicle["make"],
                "model": vehicle["model"],
                "modelYear": vehicle["model_year"],
            }
        )
        request_url = f"{url}{'&' if '?' in url else '?'}{query}"
        try:
            response = request.urlopen(request_url, timeout=timeout)
        except error.HTTPError as http_error:
            response = http_error
        with response:
            return LookupResponse(
                response.status, response.read().decode(errors="replace")
            )

    return lookup
