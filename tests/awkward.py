"""Generators for small edge-case tables. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from tests.builders import HOME_STATION, archive_line, at, body, location

STATIONS = [HOME_STATION, *(f"STN{index:08d}" for index in range(2, 11))]
NOT_FINITE = [None, math.nan, math.inf, -math.inf]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every standard table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "observations": observations(rng),
        "archive_lines": archive_lines(rng),
        "lake_rows": lake_rows(rng),
        "live_payloads": live_payloads(rng),
        "locations": locations(),
    }


def locations() -> list[dict]:
    """A shared site, the date line, both poles, bad coordinates and bad zones; one is unlisted."""
    sites = [
        (42.0, -71.0, "America/New_York"),
        (42.0, -71.0, "Europe/Berlin"),
        (42.3, -71.2, "america/chicago"),
        (-17.0, 179.9, "Pacific/Fiji"),
        (-17.0, -180.0, "+05:00"),
        (-999.9, 10.0, "Australia/Adelaide"),
        (90.0, 45.0, ""),
        (42.6, -71.0, None),
        (math.nan, 0.0, "Nowhere/Unset"),
    ]
    rows = [
        location(station, *site) for station, site in zip(STATIONS, sites, strict=False)
    ]
    return [
        *rows,
        location("STN00000098", -90.0, 0.0),
        location("STN00000099", None, None),
    ]


def observations(rng: random.Random) -> list[dict]:
    load_times = [
        at(day)
        for day in ("2023-03-12 02:30", "2024-06-30", "2024-07-01", "2024-11-03")
    ]
    start_dates = [date(year, 2, 5) for year in (2020, 2022, 2023, 2024)] + [
        date(2023, 12, 27)
    ]
    rows = []
    for station in [*STATIONS[:7], STATIONS[-1]]:
        for start in rng.sample(start_dates, 4):
            value = 0.0
            for offset in range(28):
                day = start + timedelta(offset)
                value = (
                    value
                    if rng.random() < 0.6
                    else rng.choice([-20.1, 0.0, 3.0, 6.0, 9.3])
                )
                values = {
                    "TMAX": value,
                    "TMIN": rng.randint(-9, 1),
                    "PRCP": rng.randint(-1, 12),
                }
                rows += [
                    {
                        "station": station,
                        "year": day.year,
                        "month": day.month,
                        "day": day.day,
                    }
                    | {
                        "element": element,
                        "value_c": amount,
                        "loaded_at": rng.choice(load_times),
                    }
                    for element, amount in values.items()
                    if rng.random() < 0.9
                ]
    edge_values = {
        "year": [None, 0, -4, 1, 1582, 9999, 10000],
        "month": [None, 0, 13],
        "day": [None, 0, -1, 29, 30, 32, 70],
        "element": [None, "tmax", "TMAX ", "", "TAVG", "SNOW"],
        "value_c": [*NOT_FINITE, 60.0, 60.1, -90.0, -999.0, 1.5],
        "station": ['a,"b" c ', "#1", ""],
    }
    rows += [row | {"year": 1905} for row in rows if row["year"] == 2022]
    duplicates = [
        row | {"loaded_at": rng.choice(load_times)} for row in rng.choices(rows, k=200)
    ]
    for column, values in edge_values.items():
        for value in values:
            originals = rng.choices(rows, k=1 if column in ("year", "month") else 8)
            rows += [
                row | {column: value, "loaded_at": rng.choice(load_times)}
                for row in originals
            ]
    rows += duplicates + rows[:1] * 50
    rng.shuffle(rows)
    return rows


def archive_lines(rng: random.Random) -> list[dict]:
    daily_values = [125, -33, 0, 30, -9999, "+12", "0125", "12 "]
    daily_values += ["abc", "12.5", "1 2", "", "\t7", "٣", "-"]
    lines = [
        archive_line(
            rng.choice(
                ["202302", "202402", "2024 2", "202413", "1990+1", "20XX02", "2024é2"]
            ),
            rng.choice(["TMAX", "TMIN", "PRCP", "TAVG", "tmax"]),
            rng.choices(daily_values, k=rng.choice([3, 31, 31, 40])),
            rng.choice([*STATIONS[:2], ' Zürich,"1 ']),
        )
        for _ in range(120)
    ]
    lines += [line.replace("  X", rng.choice(["T X", " IX"]), 5) for line in lines[:10]]
    lines += [line[: rng.randint(10, 40)] for line in lines[:25]] + [
        "",
        "   ",
        "\t",
        "# note",
    ]
    lines += rng.choices(lines, k=60)
    files = [("a.dly", "2025-02-02"), ("b.dly", "2025-02-01"), ("c.dly", "2025-02-02")]
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "landed_at": at(landed_at),
            "line": line,
        }
        for line_no, line in enumerate(lines, start=1)
        for path, landed_at in [rng.choice(files)]
    ]


def lake_rows(rng: random.Random) -> list[dict]:
    files = {
        "lake/year=2023/month=2/a.parquet": ([None], [None]),
        "lake/year=2024/month=02/b.parquet": ([None], ["2", None, "3.9"]),
        "lake/year=2023/month=2/c.parquet": (
            ["2024", None, "2.023e3", "x", "1e99"],
            [None],
        ),
        "year=1999/year=2022/load_year=7/month= +2 /d.parquet": ([None], [None]),
        "lake/year=2020/year=unknown/month=/e.parquet": ([None], [None]),
        "lake/year=2023/month=2/f.parquet": ([""], ["NaN"]),
        "lake/by hand/g.parquet": (["2023", " 2024 "], ["02"]),
        "lake/year=2023/month=2/h.parquet.tmp": ([None], [None]),
        "lake/i.PARQUET": (["2023"], ["2"]),
    }
    days = [
        "7",
        "07",
        "7.0",
        " 8 ",
        "8.5",
        ".9e1",
        "29",
        "30",
        "-0.5",
        "7d",
        "0x7",
        "",
        None,
    ]
    elements = [None, None, "TMAX", "TMIN", "PRCP", "TAVG", "tmax"]
    rows = []
    for path, (years, months) in files.items():
        for row_no in range(1, 61):
            row = {"file_path": path, "row_no": row_no, "day": rng.choice(days)}
            row |= {"year": rng.choice(years), "month": rng.choice(months)}
            row |= {"station": rng.choice([None, *STATIONS[:2]])}
            row |= {"element": rng.choice(elements), "datatype": rng.choice(elements)}
            for column in ("value_c", "value", "tmax", "tmin", "prcp", "windspeed"):
                row[column] = rng.choice([*NOT_FINITE, 0.0, 4.0, 12.5, 320.0])
            rows.append(row)
    return rows


def live_payloads(rng: random.Random) -> list[dict]:
    """Generate requests around New Year, leap day, both DST transitions and an ordinary day."""
    start_times = [
        "2023-12-31 20:00",
        "2024-02-29 19:00",
        "2024-03-10 01:00",
        "2024-11-02 21:00",
    ]
    start_times += ["2024-02-20 05:00"]
    rows = []
    for station in [*STATIONS[:2], *STATIONS[3:6], *STATIONS[7:]]:
        for start in start_times:
            poll_time = at(start)
            for _ in range(20):
                poll_time += timedelta(minutes=rng.choice([0, 10, 30, 30, 60, 90]))
                fetched_at = poll_time + timedelta(
                    microseconds=rng.choice([0, 0, 0, 1])
                )
                failed = rng.random() < 0.45
                rows.append(
                    {
                        "request_id": len(rows),
                        "station": station,
                        "fetched_at": fetched_at,
                    }
                    | {
                        "body": (
                            None
                            if failed and rng.random() < 0.8
                            else _random_response_body(rng, poll_time)
                        )
                    }
                    | {"error": rng.choice(["status 503", ""]) if failed else None}
                )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _random_response_body(rng: random.Random, fetched_at: datetime) -> str | None:
    age = timedelta(hours=rng.choice([0, 0, 0, 1, 5, -2, 24, 30]))
    time = (fetched_at.replace(minute=0) - age).isoformat(
        timespec=rng.choice(["minutes", "seconds"])
    )
    temperature = rng.choice([-15, -1.5, 0, 2.5, 14.0, 999.9])
    valid = body(
        time, temperature, windspeed=rng.choice([0, 8.6, None, "calm", "4", True, [1]])
    )
    malformed = [
        *(
            None,
            "",
            "{}",
            "null",
            "<html></html>",
            valid[:-1],
            f"{valid} and more",
            f"[{valid}]",
        ),
        *(
            valid.replace('"', "'"),
            valid.replace("time", "Time"),
            '{"current_weather": 3}',
        ),
        *(body(time, value) for value in (None, "17.3", "NaN", True, [1.0])),
        *(
            body(text, 1)
            for text in ("2024-02-30T10:00", "2024-01-01T24:00", f"{time}Z", None)
        ),
    ]
    return valid if rng.random() < 0.8 else rng.choice(malformed)
