"""Synthetic input tables covering edge cases such as malformed text and missing values."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from epipanel.sources.feeds import FEEDS, MEASURE_NAMES, Feed
from epipanel.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

AREAS = {
    "Alder": "ALD",
    "ALDER": "ald",
    " Birch ": "BIR",
    'Cedar, "Old"\nSide': "CED",
    "Évreux \\ Øst 🌲": "ÉVR",
    "NA": "NA",
    "#Fir\r\nHill": "FIR",
    "Gorse": "GOR",
    "Far Isle": "FAR",
}

ARRIVAL_DELAYS = [-1, 0, 0, 2, 2, 400, 900]
EDGE_CASE_DATES = [
    None,
    "",
    "unknown",
    "2021-02-30T00:00",
    "2021-3-4",
    "03/04/2021",
    " 2021-03-04",
    "2021",
    "0000-01-01",
]
EDGE_CASE_DATES += [
    "1970-01-01T00:00:00.000",
    "2021-03-04",
    "2021-03-04junk",
    "2022-01-01T23:59:59-11:00",
    "2026-01-01",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "1,204",
    "NaN",
    "Infinity",
    "1e999",
    "<5",
    "12d",
    "１２",
    "0x1p3",
    "7\n",
    "\t7",
    ".",
    "e3",
]
EDGE_CASE_NUMBERS += [
    " 12 ",
    "120e-1",
    "+.5",
    "5.",
    "-3",
    "-0",
    "54",
    "2.5",
    "1_0",
    "0" * 400 + "7",
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables not given in ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, schema.split(","))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _generate_feed_records(feed: Feed, rng: random.Random) -> list[dict]:
    known_areas = list(
        AREAS if feed.area_key == "state_full" else [*AREAS.values(), "NEW"]
    )
    areas = [
        *known_areas,
        *known_areas,
        "Heath",
        "All Areas",
        "ALL",
        None,
        "",
        "  ",
        " ald",
        "birch",
        "gorse ",
        "évr",
    ]
    boundary_dates = [
        date(*year_month, 1)
        for year_month in (
            (2020, 2),
            (2020, 3),
            (2021, 1),
            (2022, 1),
            (2023, 7),
            (2024, 1),
        )
    ]

    def maybe_inject_edge_case(text: str, edge_cases: list) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.12 else text

    records = []
    for _ in range(2500):
        day = rng.choice(boundary_dates) + timedelta(rng.randint(-20, 20))
        wednesday = day + timedelta(3 - day.isoweekday() % 7)
        record = {
            feed.area_field: rng.choice(areas),
            feed.date_field: maybe_inject_edge_case(
                f"{day}T00:00:00.000", EDGE_CASE_DATES
            ),
            "mmwr_week": maybe_inject_edge_case(
                str((wednesday.timetuple().tm_yday + 6) // 7), EDGE_CASE_NUMBERS
            ),
            "site_id": rng.choice([1, 2, 2**40, None]),
            "date_type": rng.choice(
                ["Admin", "Admin", "Admin", "Report", "admin", None]
            ),
            "footnote": rng.choice([None, None, "", 'said "so"\\\n\u2028é😀\x01' * 40]),
            "received_at": datetime(day.year, day.month, day.day)
            + timedelta(rng.choice(ARRIVAL_DELAYS)),
            **{
                measure.field: maybe_inject_edge_case(
                    str(rng.randint(0, 9)), EDGE_CASE_NUMBERS
                )
                for measure in feed.measures
            },
        }
        records.append(record)
    duplicate_record = records[0] | {
        feed.area_field: known_areas[0],
        feed.date_field: "2021-01-07",
        "mmwr_week": "1",
    }
    return [
        *records,
        *records[:200],
        *[duplicate_record] * 1300,
        {"received_at": datetime(2022, 5, 5)},
    ]


def _generate_area_weeks(rng: random.Random) -> list[dict]:
    rows = []
    for area_idx, (name, code) in enumerate(
        [*AREAS.items(), ("", ""), ("Nameless", None)]
    ):
        population = 50_000.0 * (area_idx + 1)
        for week in range(12 if name == "Gorse" else 0, 206):
            wave = (1.1 + math.sin(week / 6 + area_idx)) * (area_idx + 1)
            row = {
                measure: float(round(wave * rng.uniform(5, 15)))
                for measure in MEASURE_NAMES
            } | {
                "week_end": date(2020, 1, 25) + timedelta(weeks=week),
                "state_full": name,
                "state": code,
                "population": 0.0 if week % 61 == area_idx else population,
                "region": str(area_idx % 3),
                "region_name": (
                    ['North, "upper"', " South ", None][area_idx % 3]
                    if week != 7
                    else "One week only"
                ),
                "cases": float(round(wave * rng.uniform(-10, 150))),
                "covid_deaths": float(round(wave * rng.uniform(0.5, 1.5))),
                "series_complete_pct": (
                    None if week < 48 else min(80.0, week / 2 - area_idx)
                ),
                "bivalent_booster_pct": 0.0 if week < 136 else (week - 136) / 5,
            }
            if name in ("Alder", "ALDER") and 60 < week < 140:
                row |= dict.fromkeys(MEASURE_NAMES, 0.0) | {
                    "covid_deaths": float(week % 3)
                }
            if rng.random() < 0.2:
                row[rng.choice(["population", *MEASURE_NAMES])] = rng.choice(
                    [None, math.nan]
                )
            rows += rng.choices(
                [[], [row], [row, row], [row, row | {"total_deaths": 7.0}]],
                [1, 20, 1, 1],
            )[0]
    out_of_range_row = rows[0] | {"week_end": date(1970, 1, 3)}
    return [*rows, out_of_range_row, *[rows[70]] * 1000]


def write_edge_case_tables(folder: Path) -> str:
    """Write a full set of small edge-case tables, skewed so that one duplicated row is about a third of each fact table."""
    rng = random.Random(7)

    def make_estimate(name: str, *populations: float | None) -> dict:
        return {
            "name": name,
            "sumlev": "area",
            **{f"popestimate{2020 + i}": count for i, count in enumerate(populations)},
        }

    return write_tables(
        folder,
        population_estimates=[
            *(
                make_estimate(name, *(1000.0 * (i + 1) + year for year in range(5)))
                for i, name in enumerate(AREAS)
            ),
            make_estimate("Alder", 5000.0, None, math.nan, 0.0, 1.5),
            make_estimate("Ivy", None, 0.0, math.nan, 10.0, 10.0),
            make_estimate("Juniper", 1.0, 2.0, 3.0, 4.0, 5.0),
            make_estimate("Twin", 1e5, 1e5, 1e5, 1e5, 1e5),
            make_estimate("All Areas", 1e9),
            make_estimate("", 3.0),
        ],
        area_codes=[
            {"name": n, "code": c}
            for n, c in [*AREAS.items(), ("Ivy", "IVY"), ("Juniper", "JUN"), ("", "E")]
        ],
        code_overrides=[
            {"name": "Gorse", "code": "NEW"},
            {"name": "Twin", "code": "BIR"},
        ],
        region_docs=[
            {
                "region": "2",
                "region_name": "A long label",
                "states": [*list(AREAS)[:5], None, "Alder"],
            },
            {
                "region": "10",
                "region_name": None,
                "states": [*list(AREAS)[4:], "Ivy", "Heath", "Twin"],
            },
            {"region": "10", "region_name": "a long label", "states": ["Gorse", ""]},
            {"region": "3", "region_name": "", "states": []},
            {"region": "4", "region_name": "Nobody", "states": None},
        ],
        region_labels=[{"region_name": "A long label", "short_name": "A,L"}],
        excluded_areas=[{"name": "Far Isle"}, {"name": "Nowhere"}],
        area_weeks=_generate_area_weeks(rng),
        **{feed.name: _generate_feed_records(feed, rng) for feed in FEEDS},
    )
