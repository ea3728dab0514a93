"""Services that resolve lookup keys through live HTTP requests or recorded responses."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from coursemart.schemas import INT, STRING, build_schema
from coursemart.sources.web import (
    HOLIDAY_URL,
    POSTAL_URL,
    Fetch,
    CircuitBreaker,
    RequestPolicy,
    http_get,
)

RESPONSE_SCHEMA = build_schema(requests=INT, http_status=INT, response_body=STRING)


class Service(Protocol):
    """Interface for fetching responses for a DataFrame of keys."""

    def answer(self, keys: DataFrame, earlier_rounds: int = 0) -> DataFrame:
        """Add each key's last response, as `RESPONSE_SCHEMA` columns, to a column of distinct keys.

        A round is one request plus its retries. ``earlier_rounds`` is the number already attempted.
        """


@dataclass(frozen=True)
class LiveService:
    """Calls ``fetch`` on the executors, with at most ``tasks * threads`` concurrent requests.

    Every evaluation of the result resends the requests, so materialize it before use.
    """

    fetch: Fetch
    policy: RequestPolicy = RequestPolicy()
    tasks: int = 4
    threads: int = 4

    def answer(self, keys: DataFrame, earlier_rounds: int = 0) -> DataFrame:
        fetch = self.fetch
        policy = self.policy
        threads = self.threads
        schema = build_schema(keys.schema, RESPONSE_SCHEMA)

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            breaker = CircuitBreaker(fetch, policy)
            with ThreadPoolExecutor(threads) as pool:
                for batch in batches:
                    batch_keys = batch.iloc[:, 0].tolist()
                    responses = pool.map(
                        lambda key: (key, *breaker.ask(key)), batch_keys
                    )
                    yield pd.DataFrame(responses, columns=schema.names, dtype=object)

        return keys.repartition(self.tasks, *keys.columns).mapInPandas(
            fetch_partition, schema
        )


LIVE_POSTAL_SERVICE = LiveService(http_get(POSTAL_URL))
LIVE_HOLIDAY_SERVICE = LiveService(http_get(HOLIDAY_URL), tasks=1)


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses as if each key were requested under ``policy``.

    ``responses`` has the key, ``attempt``, ``http_status`` and ``response_body``, and is
    deduplicated on the first two. An unrecorded key gets a single 404. A later round resumes at
    the key's first unconsumed response, or gets a null status if none is left.
    """

    responses: DataFrame
    policy: RequestPolicy = RequestPolicy()

    def answer(self, keys: DataFrame, earlier_rounds: int = 0) -> DataFrame:
        (key,) = keys.columns
        requests = col("requests")
        status = col("http_status")
        response = struct(*RESPONSE_SCHEMA.names)
        is_terminal = ~status.isin(*self.policy.passing_statuses)
        first_terminal_response = min_by(response, when(is_terminal, requests))
        window = Window.partitionBy(key).orderBy("attempt")
        max_attempts = self.policy.retries + 1
        remaining_df = (
            self.responses.dropDuplicates([key, "attempt"])
            .withColumn("requests", row_number().over(window))
            .where(requests <= max_attempts * (earlier_rounds + 1))
        )
        first_terminal_attempt = F.min(when(is_terminal, requests)).over(
            Window.partitionBy(key)
        )
        attempts_used = least(first_terminal_attempt, lit(max_attempts))
        for _ in range(earlier_rounds):
            remaining_df = remaining_df.withColumn(
                "requests", requests - attempts_used
            ).where(requests > 0)
        last_response_df = (
            remaining_df.where(requests <= max_attempts)
            .groupBy(key)
            .agg(
                coalesce(first_terminal_response, max_by(response, requests)).alias(
                    "answer"
                )
            )
        )
        default_status = None if earlier_rounds else HTTPStatus.NOT_FOUND.value
        default_response = struct(lit(1), lit(default_status), lit(None)).cast(
            RESPONSE_SCHEMA
        )
        return (
            keys.join(last_response_df, key, "left")
            .withColumn("answer", coalesce("answer", default_response))
            .select(key, "answer.*")
        )
