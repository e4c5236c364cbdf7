"""Client that fetches the current weather for a table of locations."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from time import sleep
from typing import Any
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, dense_rank, sort_array, struct

from stationlake.functions.geo import has_valid_coordinates
from stationlake.operators.live import REQUEST_ORDER

NO_ANSWER = "no answer"
BAD_COORDINATES = "bad coordinates"

# Takes a location row and a 1-based attempt number. Returns the response body or raises.
Transport = Callable[[Mapping[str, Any], int], str | None]


class ServiceError(Exception):
    """A request failure whose message is stored verbatim in the ``error`` column."""


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts per location and the delay between them."""

    tries: int = 4
    wait_seconds: float = 5.0


@dataclass(frozen=True)
class HttpTransport:
    """Requests the current weather at a location's coordinates from an HTTP endpoint."""

    endpoint: str
    timeout_seconds: float = 10.0

    def __call__(self, location: Mapping[str, Any], attempt: int) -> str:
        query = {
            "latitude": location["lat"],
            "longitude": location["lon"],
            "current_weather": "true",
        }
        url = f"{self.endpoint}{'&' if '?' in self.endpoint else '?'}{urlencode(query)}"
        with urlopen(url, timeout=self.timeout_seconds) as response:
            return response.read().decode()


def replay_transport(location: Mapping[str, Any], attempt: int) -> str | None:
    """Replay the responses attached by ``with_recordings``, without network access."""
    recordings = location["recordings"] or []
    if attempt > len(recordings):
        return None
    recording = recordings[attempt - 1]
    if recording["error"] is not None:
        raise ServiceError(recording["error"])
    return recording["body"]


def with_recordings(locations: DataFrame, payloads: DataFrame, tries: int) -> DataFrame:
    """Attach each location's earliest recorded responses, one per allowed attempt."""
    request_window = Window.partitionBy("station").orderBy(*REQUEST_ORDER)
    # Spark also applies the rank limit before the shuffle, so few response bodies are shuffled.
    recordings = (
        payloads.withColumn("attempt", dense_rank().over(request_window))
        .filter(col("attempt") <= tries)
        .select("station", "attempt", "body", "error")
        .distinct()
        .groupBy("station")
        .agg(
            sort_array(collect_list(struct("attempt", "body", "error"))).alias(
                "recordings"
            )
        )
    )
    return locations.join(recordings, "station", "left")


def fetch(
    locations: DataFrame,
    transport: Transport,
    policy: RetryPolicy,
    requests_per_task: int = 8,
) -> DataFrame:
    """Fetch each location's weather as a row of ``station``, ``tries``, ``body`` and ``error``.

    Failures are recorded in ``error`` instead of being raised. Every action on the result calls
    the service again, so write it out before using it.
    """
    response_schema = pa.schema(
        {
            "station": pa.string(),
            "tries": pa.int32(),
            "body": pa.string(),
            "error": pa.string(),
        }
    )
    fetch_location = partial(ask_with_retries, transport=transport, policy=policy)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(requests_per_task) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(fetch_location, batch.to_pylist())), response_schema
                )

    checked_locations = locations.withColumn(
        "placed", has_valid_coordinates(col("lat"), col("lon"))
    )
    return checked_locations.mapInArrow(
        fetch_batches, "station string, tries int, body string, error string"
    )


def ask_with_retries(
    location: Mapping[str, Any], transport: Transport, policy: RetryPolicy
) -> dict[str, Any]:
    """Request one location's weather, retrying until it succeeds or attempts are exhausted."""
    result = {
        "station": location["station"],
        "tries": 0,
        "body": None,
        "error": BAD_COORDINATES,
    }
    if not location["placed"]:
        return result
    for attempt in range(1, policy.tries + 1):
        if attempt > 1:
            sleep(policy.wait_seconds)
        try:
            body, error = transport(location, attempt), NO_ANSWER
        except ServiceError as exc:
            body, error = None, str(exc)
        except Exception as exc:
            body, error = None, f"{type(exc).__name__}: {exc}"
        if body is not None:
            return result | {"tries": attempt, "body": body, "error": None}
        result |= {"tries": attempt, "error": error}
    return result
