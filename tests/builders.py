"""Builders for small test input tables. All rows are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stationlake.sources.tables import SCHEMAS, table_path

HOME_STATION = "STN00000001"

at = datetime.fromisoformat


def observation(
    day: str, value_c, element="TMAX", station=HOME_STATION, loaded_at="2024-01-01"
) -> dict:
    """Build an ``observations`` row. ``day`` is a ``Y-M-D`` string and may be an invalid date."""
    year, month, day_of_month = map(int, day.split("-"))
    date_fields = {
        "year": year,
        "month": month,
        "day": day_of_month,
        "loaded_at": at(loaded_at),
    }
    return {"station": station, "element": element, "value_c": value_c, **date_fields}


def body(time: str, temperature, **extra) -> str:
    """Build a JSON response body for the weather API."""
    return json.dumps(
        {"current_weather": {"time": time, "temperature": temperature, **extra}}
    )


def payload(
    request_id: int,
    response_body,
    fetched_at="2024-01-01",
    station=HOME_STATION,
    error=None,
) -> dict:
    """Build a ``live_payloads`` row."""
    request = {
        "request_id": request_id,
        "station": station,
        "fetched_at": at(fetched_at),
    }
    return {**request, "body": response_body, "error": error}


def location(station: str, lat, lon, time_zone=None) -> dict:
    """Build a ``locations`` row for a station to poll."""
    return {"station": station, "lat": lat, "lon": lon, "time_zone": time_zone}


def archive_line(
    year_month: str, element: str, daily_values: Iterable, station=HOME_STATION
) -> str:
    """Build a fixed-width archive line with one field per daily value."""
    return f"{station}{year_month}{element}" + "".join(
        f"{value:>5}  X" for value in daily_values
    )


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the named standard table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def frame(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named standard table's schema."""
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def append_rows(data_dir: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Append rows to a standard table as a new Parquet file."""
    table_dir = Path(table_path(data_dir, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each standard table as two Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        append_rows(data_dir, name, rows[::2])
        append_rows(data_dir, name, rows[1::2])
    return str(data_dir)


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = rows.select(*columns or rows.columns).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )
