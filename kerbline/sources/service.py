"""Timing service clients that map a DataFrame of requests to a DataFrame of responses."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.rows import first_per_key
from kerbline.sources.schemas import INPUT_TABLES, to_ddl

# Columns that identify a request, and columns stored from its response.
REQUEST_COLUMNS = ("run_dt", "endpoint", "session_key", "driver_number")
RESPONSE_COLUMNS = ("status", "payload", "error")


class TimingService(Protocol):
    """Interface for timing service clients."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Map each row of `REQUEST_COLUMNS` and a `query` string to one of `REQUEST_COLUMNS` and `RESPONSE_COLUMNS`."""


@dataclass(frozen=True)
class HttpService:
    """Client that calls `<base_url>/<endpoint>?<query>` from the executors, at most `parallel_calls` at a time.

    Requests are not retried: HTTP errors and timeouts are recorded in the response instead of failing the task.
    Requests are read-only, so Spark can safely repeat them after losing an executor.
    """

    base_url: str
    timeout_seconds: float = 60
    parallel_calls: int = 8
    opener: Callable = urlopen

    def answer(self, requests: DataFrame) -> DataFrame:
        """Send one HTTP request per row and return the responses."""
        repartitioned = requests.select(*REQUEST_COLUMNS, "query").repartition(
            self.parallel_calls, *REQUEST_COLUMNS
        )
        fetch_partition = partial(
            _fetch_responses,
            self.base_url.rstrip("/"),
            self.opener,
            self.timeout_seconds,
        )
        columns = {
            name: INPUT_TABLES["api_responses"][name]
            for name in (*REQUEST_COLUMNS, *RESPONSE_COLUMNS)
        }
        return repartitioned.mapInArrow(fetch_partition, to_ddl(columns))


@dataclass(frozen=True)
class RecordedService:
    """Client that replays a table of recorded responses instead of calling the service."""

    responses: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the first recorded response for each request."""
        # A struct key is null-safe and lets the deduplication and the join share one shuffle.
        join_key = F.struct(
            *(
                F.col(name).cast(INPUT_TABLES["api_responses"][name]).alias(name)
                for name in REQUEST_COLUMNS
            )
        )
        first_responses = first_per_key(
            self.responses.withColumn("call", join_key).drop(*REQUEST_COLUMNS),
            ["call"],
            ["response_id"],
        )
        joined = requests.select(*REQUEST_COLUMNS, join_key.alias("call")).join(
            first_responses.hint("merge"), "call", "left"
        )
        error = F.expr("if(response_id IS NULL, 'no answer was recorded', error)")
        return joined.withColumn("error", error).select(
            *REQUEST_COLUMNS, *RESPONSE_COLUMNS
        )


def _fetch_responses(
    base_url: str,
    opener: Callable,
    timeout_seconds: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each response as a single-row batch, since one body can be many megabytes."""
    for batch in batches:
        for row_index, request in enumerate(batch.to_pylist()):
            url = f"{base_url}/{request['endpoint']}?{quote(request['query'], safe='=&:')}"
            status, payload, error = _http_get(url, opener, timeout_seconds)
            yield (
                batch.slice(row_index, 1)
                .drop_columns("query")
                .append_column("status", pa.array([status], pa.int32()))
                .append_column("payload", pa.array([payload], pa.string()))
                .append_column("error", pa.array([error], pa.string()))
            )


def _http_get(
    url: str, opener: Callable, timeout_seconds: float
) -> tuple[int | None, str | None, str | None]:
    try:
        with opener(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace"), None
    except HTTPError as http_error:
        return http_error.code, None, str(http_error)
    except (OSError, HTTPException) as error:
        return None, None, f"{type(error).__name__}: {error}"
