"""Polling tests. The endpoint and its responses are mocked, so no network requests are made."""

import io

from stationlake.operators.live import prepare_live
from stationlake.plans.polling import poll
from stationlake.sources import weather_service
from stationlake.sources.tables import read_with_schema
from stationlake.sources.weather_service import (
    HttpTransport,
    RetryPolicy,
    ask_with_retries,
)
from tests.builders import body, location, collect_sorted_tuples

PLACE = {"station": "a", "lat": 42.5, "lon": -71.0, "placed": True}


def test_http_transport_sends_coordinates_with_timeout(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        return io.BytesIO("°C".encode())

    monkeypatch.setattr(weather_service, "urlopen", fake_urlopen)
    assert HttpTransport("https://weather.example/now")(PLACE, 1) == "°C"
    query = "latitude=42.5&longitude=-71.0&current_weather=true"
    assert calls == [(f"https://weather.example/now?{query}", 10)]


def test_default_retry_policy_makes_four_attempts_five_seconds_apart(monkeypatch):
    def raise_timeout(loc, attempt):
        raise TimeoutError(f"try {attempt}")

    delays = []
    monkeypatch.setattr(weather_service, "sleep", delays.append)
    result = ask_with_retries(PLACE, raise_timeout, RetryPolicy())
    assert result == {
        "station": "a",
        "tries": 4,
        "body": None,
        "error": "TimeoutError: try 4",
    }
    assert delays == [5, 5, 5]


def test_poll_writes_payloads_and_continues_after_failures(spark, table, tmp_path):
    response_body = body("2024-05-02T13:15", 17.3)

    def flaky_transport(loc, attempt):
        if attempt < loc["lat"]:
            raise OSError("unreachable")
        return response_body

    locations = [
        location("a", 1, 0),
        location("b", 3, 0),
        location("c", 9, 0),
        location("d", 91, 0),
    ]
    for _ in range(2):
        poll(
            table("locations", locations),
            flaky_transport,
            str(tmp_path),
            RetryPolicy(wait_seconds=0),
            tasks=2,
        )
    assert set(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path)), "station", "tries", "error"
        )
    ) == {
        ("a", 1, None),
        ("b", 3, None),
        ("c", 4, "OSError: unreachable"),
        ("d", 0, "bad coordinates"),
    }
    readings_df = prepare_live(read_with_schema(spark, "live_payloads", str(tmp_path)))
    assert readings_df.select("request_id").distinct().count() == 4
