"""HTTP client for per-key requests from inside a Spark task.

The module is serialized with the tasks and must not import the rest of the package.
"""

import sys
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Public services for Brazilian postal codes and national holidays.
POSTAL_URL = "https://brasilapi.com.br/api/cep/v2/{key}"
HOLIDAY_URL = "https://brasilapi.com.br/api/feriados/v1/{key}"

_HEADERS = {"Accept": "application/json", "User-Agent": "coursemart"}

Fetch = Callable[[object, float], tuple[int | None, str | None]]
"""Takes a key and a timeout in seconds; returns a status (None if no response) and a body."""

ServiceResponse = tuple[int, int | None, str | None]
"""The number of requests made for a key, and the last status and body."""


@dataclass(frozen=True)
class RequestPolicy:
    """Timeout and retry settings. Only missing responses and ``passing_statuses`` are retried.

    Once ``outage_keys`` consecutive keys exhaust their retries, the service is considered down.
    Each subsequent key is then delayed by ``outage_wait_seconds``, up to ``outage_waits`` times.
    """

    timeout_seconds: float = 10
    retries: int = 3
    first_wait_seconds: float = 1
    passing_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)
    longest_pause_seconds: float = 120
    outage_keys: int = 20
    outage_wait_seconds: float = 30
    outage_waits: int = 20

    def is_passing(self, status: int | None) -> bool:
        """Return whether ``status`` indicates a transient, retryable failure."""
        return status is None or status in self.passing_statuses

    def ask(self, fetch: Fetch, key: object) -> ServiceResponse:
        """Fetch ``key``, retrying transient failures with exponential backoff up to the limit."""
        attempts = 1
        status, body = fetch(key, self.timeout_seconds)
        while attempts <= self.retries and self.is_passing(status):
            time.sleep(self.first_wait_seconds * 2 ** (attempts - 1))
            status, body = fetch(key, self.timeout_seconds)
            attempts += 1
        return attempts, status, body


class ServiceDownError(RuntimeError):
    """Raised when a service stays down for longer than its request policy allows."""


class CircuitBreaker:
    """Fetches keys under ``policy``, throttling to one key per wait interval during an outage.

    Retrying every key through a long outage would tie up a cluster for days, so the task eventually
    fails and job-level retries take over. All threads in a task share one circuit breaker.
    """

    def __init__(self, fetch: Fetch, policy: RequestPolicy):
        self._fetch = fetch
        self._policy = policy
        self._failures_in_a_row = 0
        self._waits = 0
        self._turn = threading.RLock()

    def ask(self, key: object) -> ServiceResponse:
        """Return the service's response for ``key``."""
        policy = self._policy
        with self._turn:
            if self._failures_in_a_row >= policy.outage_keys:
                if self._waits >= policy.outage_waits:
                    raise ServiceDownError(
                        f"{self._failures_in_a_row} keys in a row got no answer"
                    )
                self._waits += 1
                time.sleep(policy.outage_wait_seconds)
                return self._counted(policy.ask(self._fetch, key))
        return self._counted(policy.ask(self._fetch, key))

    def _counted(self, response: ServiceResponse) -> ServiceResponse:
        with self._turn:
            if self._policy.is_passing(response[1]):
                self._failures_in_a_row += 1
            else:
                self._failures_in_a_row = self._waits = 0
        return response


def http_get(url_template: str, policy: RequestPolicy = RequestPolicy()) -> Fetch:
    """Return a `Fetch` that sends a GET request to the URL with ``{key}`` filled in.

    If an error response specifies ``Retry-After`` in seconds, the calling thread sleeps that long,
    capped at the policy's ``longest_pause_seconds``.
    """

    def fetch(key: object, timeout: float) -> tuple[int | None, str | None]:
        request = Request(
            url_template.format(key=quote(str(key), safe="")), headers=_HEADERS
        )
        try:
            with urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            error.close()
            retry_after = error.headers.get("Retry-After", "")
            if retry_after.isdecimal():
                time.sleep(min(int(retry_after), policy.longest_pause_seconds))
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    return fetch
