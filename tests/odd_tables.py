"""Synthetic source tables for a small business, covering edge cases and data quality issues."""

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from staycast.sources.schemas import SCHEMAS

PARK_CODE = "FR-00000-01"
REGULAR_CODES = [
    f"{country}-{number:05d}-01"
    for country, count in (("DE", 16), ("FR", 12), ("AT", 5))
    for number in range(count)
]
EDGE_CASE_CODES = [
    "de-00001-01",
    "DE-00001-01 ",
    " DE-00002-01",
    "DEU-00001-01",
    "NODASH",
    "-00001-01",
    "",
    "A/B=%-1",
    "007-1",
]

_EPOCH = datetime(2019, 1, 1, tzinfo=timezone.utc)
_EDGE_CASE_TEXTS = [
    'a, "quoted" text',
    "two\nlines",
    "windows\r\nline",
    "lone\rreturn",
    "ends with a backslash\\",
    '\\"',
    '"',
    "  padded  ",
    "#not a comment",
    "NaN",
    "null",
    "",
    "süß 海 🏖",
    "long " * 5000,
]


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table in ``SCHEMAS`` to Parquet. Omitted tables are empty and omitted values are null."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    calendar = _make_calendar()
    properties = _make_accommodations(rng)
    return {
        "week_calendar": calendar,
        "accommodations": properties,
        "bookings": _make_bookings(rng),
        "weekly_availability": _make_availability(rng, calendar),
        "blockings": _make_blockings(rng),
        "coastline_shapes": _make_coastline(),
        "elevation_responses": _make_elevation_responses(rng),
        "elevation_grid": _make_grid(rng, properties),
        "house_months": _make_house_months(rng),
        "listings": _make_listings(rng),
        "training_runs": _make_runs(rng),
        "training_logs": _make_training_logs(rng),
    }


def _make_calendar() -> list[dict]:
    """Return calendar weeks that overlap around New Year and have gaps between seasons."""
    week_starts = {
        (2018, 32): date(2018, 8, 4),
        (2019, 32): date(2019, 8, 3),
        (2019, 53): date(2019, 12, 28),
    }
    week_starts |= {
        (2018, 50 + offset): date(2018, 12, 8) + timedelta(weeks=offset)
        for offset in range(4)
    }
    for year, saturday in ((2019, 5), (2020, 4)):
        week_starts[year, 1] = date(year, 1, 1)
        week_starts |= {
            (year, 2 + offset): date(year, 1, saturday) + timedelta(weeks=offset)
            for offset in range(3)
        }
    return [
        {"year": year, "week": week, "week_start": start}
        for (year, week), start in week_starts.items()
    ]


def _make_accommodations(rng: random.Random) -> list[dict]:
    edge_coords = [
        (None, 10.0),
        (54.0, nan),
        (0.0, 0.0),
        (-0.0, 0.0),
        (89.5, 10.0),
        (89.0, 10.0),
        (540.0, 10.0),
    ]
    edge_coords += [
        (10.0, 179.95),
        (10.0, -179.95),
        (10.0, 200.0),
        (-33.9, -18.4),
        (54.0, 10.0),
        (54.0, 10.0),
    ]
    rows = []
    for i, code in enumerate(REGULAR_CODES[:-1] + EDGE_CASE_CODES[4:]):
        coords = (
            edge_coords.pop()
            if i % 2 and edge_coords
            else (rng.uniform(53, 54.4), rng.uniform(9.5, 11))
        )
        flags = {
            name: rng.choice([0, 1])
            for name in SCHEMAS["accommodations"].names
            if name.startswith(("has", "is"))
        }
        totals = {
            name: _maybe_corrupt(rng, rng.uniform(500, 9000))
            for name in ("total2017", "total2018", "max_total")
        }
        rows.append(
            {
                **flags,
                **totals,
                "accommodation_code": code,
                "row_no": i // 2,
                "country": {3: None, 4: "FR"}.get(i, code.split("-")[0]),
                "accommodation_type": (
                    None if code == PARK_CODE else rng.choice([1, 2, 3, 3, 9])
                ),
                "number_of_persons": rng.choice([2, 3, 4, 5, 6, 8, 10, None]),
                "bedroom_count": rng.randint(1, 4),
                "bathroom_count": 1,
                "latitude": coords[0],
                "longitude": coords[1],
                "price": _maybe_corrupt(rng, rng.uniform(40, 200)),
                "total2019": {0: 9e6, 1: 0.0, 2: -8e5}.get(
                    i, _maybe_corrupt(rng, rng.uniform(500, 9000))
                ),
                "weeks_in_2019": _maybe_corrupt(rng, float(rng.randint(1, 52))),
                "acco_description": rng.choice([None, *_EDGE_CASE_TEXTS]),
            }
        )
    return rows


def _make_bookings(rng: random.Random) -> list[dict]:
    edge_dates = [
        None,
        "",
        "n/a",
        "2019-02-30",
        "2019-1-5",
        "17/08/2019",
        "0000-00-00",
        " 2019-01-05",
        "2019-01-0",
    ]
    edge_dates += ["2019-01-05T16:00", "2019-01-051", "２０１９-01-05"]
    rows = []
    for i in range(600):
        season_start = rng.choice(
            [
                date(2018, 7, 30),
                date(2018, 12, 5),
                date(2018, 12, 28),
                date(2019, 7, 30),
                date(2019, 12, 25),
            ]
        )
        arrival = season_start + timedelta(rng.randint(0, 20))
        departure = arrival + timedelta(
            rng.choice([-2, 0, 1, 2, 3, 7, 7, 7, 14, 400 if i % 20 == 0 else 5])
        )
        rows.append(
            {
                "accommodation_code": (
                    PARK_CODE
                    if i % 3 == 0
                    else rng.choice([*REGULAR_CODES, *EDGE_CASE_CODES, None])
                ),
                "booking_id": 2**53 + i // 2 if i % 5 else -i,
                "recorded_at": _EPOCH + timedelta(days=i * 7 % 430, microseconds=i),
                "remarks": _EDGE_CASE_TEXTS[i] if i < len(_EDGE_CASE_TEXTS) else None,
                "arrival_date": (
                    edge_dates[i // 25 % 12] if i % 25 == 0 else f"{arrival}"
                ),
                "departure_date": (
                    rng.choice(edge_dates) if i % 31 == 0 else f"{departure} 10:00:00"
                ),
                "booking_date": rng.choice([*edge_dates, "2018-06-01"]),
                "gbv": _maybe_corrupt(
                    rng, rng.uniform(-50, 1500) * (1000 if i % 97 == 0 else 1)
                ),
                "booking_status": rng.choice(
                    ["BOOKING"] * 12 + ["CANCELLED", "booking", "BOOKING ", None]
                ),
            }
        )
    return rows + rng.choices(rows, k=40)


def _make_availability(rng: random.Random, calendar: list[dict]) -> list[dict]:
    weeks = [(week["year"], week["week"]) for week in calendar] + [
        (2019, 0),
        (2019, 65),
        (2019, -63),
        (2021, 1),
    ]
    rows = [
        {
            "accommodation_code": code,
            "year": year,
            "week": week,
            "availability": rng.choice([1.0] * 9 + [0.5, -0.1, 1.2]),
        }
        for code in REGULAR_CODES + EDGE_CASE_CODES[3:]
        for year, week in weeks
        for _ in range(15 if code == PARK_CODE else rng.choice([0, 1, 1, 1, 1, 1, 2]))
    ]
    rng.shuffle(rows)
    return [
        {
            **row,
            "line_id": line_id,
            "availability": _maybe_corrupt(rng, row["availability"]),
        }
        for line_id, row in enumerate(rows)
    ]


def _make_blockings(rng: random.Random) -> list[dict]:
    periods = [
        ("1-2-2019", "3-2-2019"),
        ("15-02-2021", "31-12-9999"),
        ("01-03-2021", "05-03-2021"),
        (None, "1-1-2019"),
    ]
    periods += [
        ("28-02-2021", "01-03-2021"),
        ("30-02-2019", "05-03-2019"),
        ("05-01-2019", "04-01-2019"),
        ("", ""),
    ]
    periods += [
        ("2019-01-01", "2019-01-05"),
        ("01-01-2019\n", "05-01-2019"),
        ("01-01-19", "05-01-19"),
        ("1-1-2019", None),
    ]
    periods += [("20-12-1969", "02-01-1970"), ("29-02-2020", "29-02-2020")]
    for _ in range(80):
        start = date(2018, 12, 1) + timedelta(rng.randint(0, 60))
        periods.append(
            (
                f"{start:%d-%m-%Y}",
                f"{start + timedelta(rng.choice([0, 3, 9, 130])):%d-%m-%Y}",
            )
        )
    rows = [
        {
            "accommodation_code": rng.choice(
                [PARK_CODE] * 8 + REGULAR_CODES + EDGE_CASE_CODES
            ),
            "origin": rng.choice(["owner", "migrated"]),
            "start_date": start,
            "end_date": end,
        }
        for start, end in periods
    ]
    return [*rows, *rows[::9], {"accommodation_code": "XX-ONLY-BAD", "origin": "owner"}]


def _make_coastline() -> list[dict]:
    vertices = ",".join(f"{9 + i / 40:.4f} {54.1 + i % 7 / 50:.4f}" for i in range(100))
    wkt_strings = [f"MULTILINESTRING (({vertices}))"] * 2 + [
        "'MULTILINESTRING ((0.1 0, -0.1 0, 0 0.1),(0.1 0,2.6e-1 +.26))'",
        '"MULTILINESTRING ((-179.99 10,179.7 10.1,200.1 10,12 89.1,10 95))"',
        "MULTILINESTRING ((-18.5 -34,1 2 3,x 4,\t-18.3\n-33.8 ,-18.",
        "multilinestring ((5 5,-10.584508 36.080757,31.264336 50))",
        "MULTILINESTRING EMPTY",
        "",
        None,
    ]
    return [
        {"shape_id": shape_id, "wkt": wkt} for shape_id, wkt in enumerate(wkt_strings)
    ]


def _make_elevation_responses(rng: random.Random) -> list[dict]:
    invalid_bodies = [
        None,
        "",
        '{"srtm3":12',
        '{"srtm3":null,"srtm3":5,}',
        '{"SRTM3":4,}',
        '{"srtm3":1e3,}',
        '{"status":"no"}',
    ]
    rows = []
    for i in range(120):
        elevation = rng.choice([rng.randint(-5, 900), " +12.5 ", -32768])
        body = (
            rng.choice(
                ['{"srtm3":%s,"lat":1}', '<p>{"lng":2,"srtm3":%s,\n"lat":1}</p>']
            )
            % elevation
        )
        rows.append(
            {
                "request_id": i * 37 % 127,
                "accommodation_code": rng.choice(REGULAR_CODES + EDGE_CASE_CODES),
                "requested_at": _EPOCH + timedelta(hours=i),
                "body": rng.choice(invalid_bodies) if i % 4 == 0 else body,
            }
        )
    return rows


def _make_grid(rng: random.Random, properties: list[dict]) -> list[dict]:
    points = [(row["latitude"], row["longitude"]) for row in properties[:20:2]] + [
        (0, 0),
        (-33.9, -18.4),
        (540, 10),
    ]
    cells = [
        {
            "lat_idx": round(lat * 1200),
            "lon_idx": round(lon * 1200),
            "elevation": rng.choice([3.0, 250.5, None, nan]),
        }
        for lat, lon in points
    ]
    return cells + cells[::2]


def _make_house_months(rng: random.Random) -> list[dict]:
    rows = [
        {
            "id": i,
            "house_pk": i % 7,
            "agency_house_id": rng.choice(["H1", "h1", "H1 ", "H2", "", None]),
            "month_start": rng.choice(
                [date(2018, 5, 1), date(2019, 5, 1), date(2019, 12, 1), None]
            ),
            "max_persons": rng.choice([2, 4, 40, None]),
            "gps_latitude": _maybe_corrupt(rng, 47.0),
            "gbv": _maybe_corrupt(rng, rng.uniform(0, 3000)),
        }
        for i in range(60)
    ]
    return [*rows, {"id": 60, "house_pk": 9, "agency_house_id": "H3", "gbv": nan}]


def _make_listings(rng: random.Random) -> list[dict]:
    numeric_cols = SCHEMAS["listings"].names[1:]
    return [
        {
            "listing_id": i // 2,
            **{name: _maybe_corrupt(rng, rng.uniform(1, 9)) for name in numeric_cols},
        }
        for i in range(60)
    ]


def _make_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "country": rng.choice(["DE", "DE", "de"]),
            "target": rng.choice(["revenue", "occupancy"]),
            "learning_rate": rng.choice([0.1, None, nan]),
            "iterations": 40,
            "started_at": _EPOCH + timedelta(days=360 + run_id),
        }
        for run_id in range(1, 14)
    ]


def _make_training_logs(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": run_id,
            "fold": fold,
            "log_name": log_name,
            "iter": step * stride,
            "rmse": _maybe_corrupt(rng, rng.randint(1, 9) / 10),
        }
        for run_id, stride in enumerate([1] * 9 + [300] * 3)
        for fold in ([0] if run_id % 2 else [1, 2, 3])
        for log_name in ("learn", "test", "TEST")
        for step in range(rng.choice([0, 5, 40, 40, 40]))
    ]
    return rows + rows[::11]


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return rng.choice([value] * 17 + [None, nan, 0.0])
