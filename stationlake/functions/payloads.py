"""Parsing of JSON responses from the current-weather service."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    isnull,
    lit,
    size,
    transform,
    when,
)

from stationlake.functions.dates import parse_iso_time
from stationlake.functions.numbers import finite_or_null, is_finite

_REQUIRED_FIELDS = "time: string, temperature: double"
_ALL_FIELDS = f"{_REQUIRED_FIELDS}, windspeed: double"
_SENTINEL = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def current_weather(body: Column) -> Column:
    """Extract the ``current_weather`` object from a response; null if the JSON is invalid.

    A quoted number is a parse error. An invalid wind speed should not discard the whole reading,
    so the rare response that fails is parsed again without that field.
    """
    null_windspeed = lit(None).cast("double")
    fallback = transform(
        _parse(body, _REQUIRED_FIELDS),
        lambda weather: weather.withField("windspeed", null_windspeed),
    )
    return coalesce(get(_parse(body, _ALL_FIELDS), 0), get(fallback, 0))


def reading_fields(weather: Column) -> dict[str, Column]:
    """Extract ``time_utc``, ``temperature`` and ``windspeed`` from a ``current_weather`` object.

    ``time_utc`` is null unless the reading has a valid timestamp and a finite temperature.
    """
    temperature = weather["temperature"]
    return {
        "time_utc": when(is_finite(temperature), parse_iso_time(weather["time"])),
        "temperature": temperature,
        "windspeed": finite_or_null(weather["windspeed"]),
    }


def _parse(body: Column, fields: str) -> Column:
    """Parse ``current_weather`` into a single-element array, empty if the body is malformed.

    Spark stops after the first JSON value and returns partial results for malformed input. To
    detect both cases, the body is wrapped between two random sentinels that it cannot spoof. It is
    one complete JSON value only if the parsed array is exactly ``[sentinel, body, sentinel]``.
    """
    sentinel_json = f'{{"seal":"{_SENTINEL}"}}'
    envelope = concat(
        lit(f'{{"parts":[{sentinel_json},'), body, lit(f",{sentinel_json}]}}")
    )
    parts_schema = (
        f"parts array<struct<seal: string, current_weather: struct<{fields}>>>"
    )
    parsed = from_json(
        envelope, f"{parts_schema}, corrupt string", _STRICT_JSON_OPTIONS
    )

    def is_well_formed(record: Column) -> Column:
        has_prefix, has_suffix = (
            get(record["parts"], i)["seal"] == _SENTINEL for i in (0, 2)
        )
        return (
            isnull(record["corrupt"])
            & (size(record["parts"]) == 3)
            & has_prefix
            & has_suffix
        )

    valid_parts = flatten(F.filter(array(parsed), is_well_formed)["parts"])
    return F.slice(valid_parts, 2, 1)["current_weather"]
