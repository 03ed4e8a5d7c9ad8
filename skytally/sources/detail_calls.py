"""Fetch flight details on the executors using a caller-supplied API client."""

import secrets
import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http import HTTPStatus
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.sources.schemas import DETAIL_RESPONSES

# Takes a flight ID and returns (HTTP status, body). Raises OSError (e.g. TimeoutError) if there is no response.
DetailCall = Callable[[str], tuple[int, str | None]]

_FLIGHTS_PER_BATCH = 100


def fetch_details(
    flights: DataFrame,
    client_factory: Callable[[], DetailCall],
    path: str,
    max_connections: int = 8,
    max_attempts: int = 3,
    pause_seconds: float = 1.0,
) -> None:
    """Fetch details for each distinct ``flight_id`` and append one row per request to the table at ``path``.

    ``client_factory`` authenticates and returns the request function. It runs once per task, with at most
    ``max_connections`` tasks to limit load on the source. Timeouts, throttling and server errors are retried with
    exponential backoff, and a flight's ``response_id`` increases with each attempt. Raw responses are persisted
    because re-evaluating a lazy DataFrame would repeat the requests and return different results.
    """
    schema = to_arrow_schema(DETAIL_RESPONSES)

    def fetch_with_retries(flight_id: str, client: DetailCall) -> Iterator[dict]:
        base_response_id = secrets.randbits(62)
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(pause_seconds * 2 ** (attempt - 1))
            try:
                status, body = client(flight_id)
            except OSError:
                status, body = None, None
            yield {
                "response_id": base_response_id + attempt,
                "flight_id": flight_id,
                "fetched_at": datetime.now(UTC).replace(microsecond=0, tzinfo=None),
                "http_status": status,
                "body": body,
            }
            if (
                status
                and status < HTTPStatus.INTERNAL_SERVER_ERROR
                and status != HTTPStatus.TOO_MANY_REQUESTS
            ):
                return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = None
        flight_ids = (
            flight_id
            for batch in batches
            for flight_id in batch["flight_id"].to_pylist()
        )
        for chunk in batched(flight_ids, _FLIGHTS_PER_BATCH):
            client = client or client_factory()
            responses = [
                response
                for flight_id in chunk
                for response in fetch_with_retries(flight_id, client)
            ]
            yield pa.RecordBatch.from_pylist(responses, schema)

    distinct_flights = (
        flights.select("flight_id").distinct().repartition(max_connections)
    )
    distinct_flights.mapInArrow(fetch_partition, DETAIL_RESPONSES).write.parquet(
        path, mode="append"
    )
