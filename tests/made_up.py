"""Synthetic test data. All places, admission numbers and file numbers are fictional; many values are deliberately invalid."""

import csv
import json
import math
import random
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.sources.parquet_tables import NEXT_SNAPSHOT_TABLES, TABLE_SCHEMAS
from landfall.sources.schemas import (
    DEMOGRAPHICS_HEADERS,
    MONTHLY_FILE_SCHEMA,
    RAW_AIRPORTS_SCHEMA,
)

STATES = {
    "Alder": "AA",
    "Birch (State)": "BB",
    "Cedar": "CC",
    "Dogwood ": "DD",
    "Élm, Upper": "EE",
    "Fir": "FF",
}
PORTS = {
    "P01": "ASHFORD   ",
    "P02": " ASHFORD",
    "P03": "PEÑÓN",
    "P04": "BROOK",
    "P05": "Ｚ",
    "P06": "😀",
    "P07": "IDLE",
}
COUNTRIES = {
    "101": "NORLAND",
    "102": "SOUTHIA ",
    "103": "INVALID: WESTMARK",
    "104": "NORLAND",
    "105": "EASTERN ISLES, THE",
    "106": "ÖSTRAND",
    "107": "MIDMARK",
    "108": "FARLAND",
    "0": "ZERO",
    "007": "PADDED",
    "x": "LETTER",
}
RACES = (
    "White",
    "Asian",
    "Hispanic or Latino",
    "Black or African-American",
    "American Indian and Alaska Native",
)

_id_counter = count(1)


def day(iso_date: str) -> float:
    """Convert an ISO date to the source's numeric format: days since 1960-01-01."""
    return float((date.fromisoformat(iso_date) - date(1960, 1, 1)).days)


def make_arrival(**overrides) -> dict:
    """Build a valid arrival record with a unique ID and admission number, then apply any overrides."""
    record_id = next(_id_counter)
    return {
        "cicid": float(record_id),
        "i94yr": 2016.0,
        "i94mon": 1.0,
        "i94cit": 101.0,
        "i94res": 101.0,
        "i94port": "P01",
        "arrdate": day("2016-01-10"),
        "i94mode": 1.0,
        "i94addr": "AA",
        "depdate": day("2016-01-20"),
        "i94bir": 30.0,
        "i94visa": 2.0,
        "rec_count": 1.0,
        "dtadfile": "20160110",
        "matflag": "M",
        "biryear": 1986.0,
        "dtaddto": "04092016",
        "gender": "F",
        "airline": "ZZ",
        "admnum": 1_000_000 + record_id,
        "fltno": "0012",
        "visatype": "TR",
        "file_month": 1,
    } | overrides


def city(**overrides) -> dict:
    return {
        "city": "Ashford",
        "state": "Alder",
        "state_code": "AA",
        "median_age": 40.0,
        "male_population": 400,
        "female_population": 600,
        "total_population": 1000,
        "number_of_veterans": 50,
        "foreign_born": 100,
        "race": "White",
        "race_count": 700,
    } | overrides


def make_airport(**overrides) -> dict:
    return {
        "ident": f"Z{next(_id_counter):06d}",
        "type": "large_airport",
        "name": "Ashford Field",
        "elevation_ft": "100",
        "iso_country": "US",
        "iso_region": "US-AA",
        "municipality": "Ashford",
        "local_code": "P01",
        "coordinates": "-101.47, 38.70",
    } | overrides


def write_tables(
    data_dir: Path,
    arrivals: Sequence[dict] = (),
    cities: Sequence[dict] = (),
    airports: Sequence[dict] = (),
    states: dict[str, str] = STATES,
) -> str:
    """Write the rows and code lookups to a directory as Parquet tables."""
    rows_by_table = {
        "i94_arrivals": arrivals,
        "city_demographics": cities,
        "airport_codes": airports,
    }
    for table, lookup in {
        "state_codes": states,
        "port_codes": PORTS,
        "country_codes": COUNTRIES,
    }.items():
        rows_by_table[table] = [
            dict(zip(TABLE_SCHEMAS[table].names, entry)) for entry in lookup.items()
        ]
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows_by_table[table]), to_arrow_schema(schema)),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def write_next_snapshots(
    data_dir: str, cities: Sequence[dict] = (), airports: Sequence[dict] = ()
) -> str:
    for (table, name), rows in zip(NEXT_SNAPSHOT_TABLES.items(), (cities, airports)):
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])),
            f"{data_dir}/{name}.parquet",
        )
    return data_dir


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_monthly_files(arrivals_dir: Path, arrivals: Sequence[dict]) -> list[int]:
    """Append the rows as one Parquet file per ``file_month`` partition and return the months written."""
    months = sorted({row["file_month"] for row in arrivals})
    for month in months:
        rows = [row for row in arrivals if row["file_month"] == month]
        path = (
            arrivals_dir / f"file_month={month}" / f"part-{next(_id_counter)}.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(MONTHLY_FILE_SCHEMA)), path
        )
    return months


def write_csv(
    path: Path, rows: Sequence[dict], headers: dict[str, str], separator: str = ","
) -> None:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, delimiter=separator, lineterminator="\n")
        writer.writerow(headers.values())
        writer.writerows(
            [_csv_value(row.get(column)) for column in headers] for row in rows
        )


def _csv_value(value):
    return json.dumps(value) if isinstance(value, float) else value


def write_delivery(
    raw_dir: Path,
    arrivals: Sequence[dict] = (),
    cities: Sequence[dict] = (),
    airports: Sequence[dict] = (),
) -> tuple[str, list[int]]:
    """Write the rows as raw source files and return the directory and its months. The CSV files have extra columns."""
    raw_dir.mkdir(parents=True, exist_ok=True)
    lookups = {
        "us_state_code": STATES,
        "city_codes": PORTS,
        "immigration_codes": COUNTRIES,
    }
    (raw_dir / "code_lookups.json").write_text(
        json.dumps(lookups, indent=2, ensure_ascii=False), encoding="utf-8"
    )
    headers = dict(reversed(DEMOGRAPHICS_HEADERS.items())) | {
        "household": "Average Household Size"
    }
    write_csv(raw_dir / "city_demographics.csv", cities, headers, separator=";")
    write_csv(
        raw_dir / "airport_codes.csv",
        airports,
        {name: name for name in ("continent", *RAW_AIRPORTS_SCHEMA.names)},
    )
    return str(raw_dir), write_monthly_files(raw_dir / "arrivals", arrivals)


def make_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with nulls, boundary values, ties and duplicates.

    Arrivals are skewed: about a third of the rows share one admission number.
    """
    rng = random.Random(seed)
    duplicate_airports = [make_airport(ident="TWIN 1"), make_airport(ident="TWIN 2")]
    return {
        "arrivals": _with_duplicates(
            rng, [_make_edge_case_arrival(rng, i) for i in range(1500)]
        ),
        "cities": _with_duplicates(
            rng, [_make_edge_case_city(rng) for _ in range(150)]
        ),
        "airports": [_make_edge_case_airport(rng, i) for i in range(200)]
        + duplicate_airports,
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _inject_edge_values(
    rng: random.Random, row: dict, edge_values: dict[str, Sequence], rate: float
) -> dict:
    return row | {
        column: rng.choice([None, *values])
        for column, values in edge_values.items()
        if rng.random() < rate
    }


def _make_edge_case_arrival(rng: random.Random, record_id: int) -> dict:
    arrival_date = date(2015, 12, 10) + timedelta(
        rng.choice([rng.randrange(400)] * 9 + [200])
    )
    filing_date = arrival_date + timedelta(rng.choice([0, 0, 0, 1, 30, 31, 90, -1]))
    age = rng.randrange(100)
    row = make_arrival(
        cicid=float(record_id),
        file_month=(
            12
            if filing_date.year > 2016
            else (
                1
                if filing_date.year < 2016
                else filing_date.month + (filing_date.month == 8)
            )
        ),
        i94yr=float(arrival_date.year),
        i94mon=float(arrival_date.month),
        i94res=float(rng.choice([101, 101, *range(101, 111)])),
        i94cit=float(rng.randrange(101, 111)),
        i94port=rng.choice(["P01", "P01", "P01", "P02", "P03", "P04", "P05", "P06"]),
        i94addr=rng.choice(["AA", "AA", "BB", "CC", "DD", "EE"]),
        arrdate=day(arrival_date.isoformat()),
        depdate=day(arrival_date.isoformat())
        + rng.choice([0, 0, 0, 1, 1, 2, 7, 8, -3] + [120, 600] * (record_id % 3 > 0)),
        i94mode=float(rng.choice([1, 1, 1, 2, 3, 9])),
        i94visa=float(rng.randrange(1, 4)),
        i94bir=float(age),
        biryear=float(arrival_date.year - age - rng.randrange(3)),
        dtadfile=f"{filing_date:%Y%m%d}",
        dtaddto=f"{arrival_date + timedelta(rng.choice([1, 7, 90, 180])):%m%d%Y}",
        gender=rng.choice("MF"),
        insnum=rng.choice([None, None, str(rng.randrange(900))]),
        airline=rng.choice(["ZZ", "ZY"]),
        fltno=rng.choice(["12", "0012", "120", "9"]),
        admnum=rng.randrange(1, 400) if record_id % 3 else 77,
        visatype=rng.choice(["TR", "TW", "BZ"]),
    )
    edge_numbers = [
        math.nan,
        math.inf,
        -math.inf,
        2.0**31,
        -(2.0**31),
        2.0**31 - 1,
        1 - 2.0**31,
        -0.0,
        -0.5,
        1.9,
        13.0,
    ]
    edge_dates = [
        math.nan,
        math.inf,
        -1.0,
        -0.5,
        50000.9,
        50001.0,
        1e12,
        day("2017-03-31"),
        day("2017-04-01") + 0.5,
    ]
    edge_values = {
        **dict.fromkeys(
            ("i94yr", "i94mon", "i94mode", "i94visa", "biryear", "rec_count"),
            edge_numbers,
        ),
        **dict.fromkeys(("i94res", "i94cit"), [*edge_numbers, 7.0, 101.7]),
        **dict.fromkeys(("arrdate", "depdate"), edge_dates),
        "i94bir": [*edge_numbers, -1.0, 120.0, 120.9, 121.0],
        "i94port": ["", "p01", "P01 ", "XXX"],
        "i94addr": ["", "  ", "aa", " BB", "AA\t", "99", "1 Long Street, Ashford"],
        "dtadfile": [
            "",
            "20160230",
            "2016117",
            "20160110\n",
            " 20160110",
            "18991231",
            "20991231",
            "２０１６０１１０",
        ]
        + ["20161229", "20161230", "19000101"],
        "dtaddto": [
            "",
            "D/S",
            "02292015",
            "02292016",
            "03312017",
            "03302017",
            "01012100",
            "13012016",
            "+1012016",
        ],
        "matflag": [""],
        "gender": ["", " ", "m", "X"],
        "insnum": ["", "UNKNOWN", "012", "12\n", " 12", "１２"],
        "airline": ["", " ", " zz", "é"],
        "fltno": ["", "000", " 012 ", "land", "0 7"],
        "admnum": [0, -5, 2**63 - 1, 2**63 - 2, -(2**63)],
        "visatype": ["", "tr"],
    }
    return _inject_edge_values(rng, row, edge_values, rate=0.08)


def _make_edge_case_city(rng: random.Random) -> dict:
    state, state_code = rng.choice(
        [
            ("Alder", "AA"),
            ("ALDER", "AA"),
            ("Birch", "BB"),
            ("Cedar", "CC"),
            ("Gum", "GG"),
        ]
    )
    population = rng.choice([1000, 1000, 2500, 40_000, 3_000_000])
    row = city(
        city=rng.choice(
            [
                "Ashford",
                " ashford",
                "Peñón",
                "Penon",
                "Brook",
                "Dell",
                "Eyot",
                "Fen",
                "Glen",
                "Holt",
            ]
        ),
        state=state,
        state_code=state_code,
        median_age=rng.randrange(250, 500) / 10,
        male_population=population // 2 - 100,
        female_population=population // 2 + 100,
        total_population=population,
        number_of_veterans=rng.randrange(population // 10),
        foreign_born=rng.randrange(population // 3),
        race=rng.choice(RACES),
        race_count=rng.randrange(population),
    )
    count_columns = (
        "male_population",
        "female_population",
        "total_population",
        "number_of_veterans",
        "foreign_born",
    )
    edge_values = {
        **dict.fromkeys(("city", "state", "state_code"), [""]),
        **dict.fromkeys((*count_columns, "race_count"), [0, -10, 10**12]),
        "median_age": [math.nan, math.inf, -1.0],
        "race": ["", "Other", "Native", "white"],
    }
    return _inject_edge_values(rng, row, edge_values, rate=0.06)


def _make_edge_case_airport(rng: random.Random, record_id: int) -> dict:
    row = make_airport(
        ident=f"{'AéＺ😀'[record_id % 4]}{record_id}",
        type=rng.choice(
            ["small_airport"] * 5
            + ["medium_airport", "medium_airport", "large_airport", "heliport"]
        ),
        name=f"Field {rng.randrange(20)}",
        elevation_ft=str(rng.randrange(-50, 9000)),
        iso_region="US-" + rng.choice(["AA", "BB", "DD", "GG"]),
        local_code=rng.choice([f"P0{rng.randrange(5)}", f"L{rng.randrange(300)}"]),
        coordinates=f"{rng.randrange(-12000, -11980) / 200}, {rng.randrange(8000, 8020) / 200}",
    )
    edge_values = {
        "type": ["", "Small_Airport"],
        "name": [
            "",
            " padded ",
            'say "hi", twice',
            "back\\slash\\",
            "two\nlines",
            "#1; Peñón",
            "x" * 2000,
        ],
        "elevation_ft": [
            "",
            " ",
            "NaN",
            "Infinity",
            "12f",
            "1,250",
            "1e999",
            "0x1p3",
            "7\n",
        ]
        + [" 88 ", "+.5", "5.", "1E-2"],
        "iso_country": ["", "us", "CA"],
        "iso_region": ["", "US-", "AA", "US-U-A"],
        "local_code": ["", "p01"],
        "municipality": [""],
        "coordinates": [
            "",
            ",",
            "0, 0",
            "-0.0,0",
            "0, 5",
            "43.4",
            "1, 2, 3",
            "99W, 40",
            "181, 5",
            "5, -91",
            "n/a",
        ]
        + ["180, 10", "-180, 10", "-179.999, 10", "10, 90", "-170, 89.999"],
    }
    return _inject_edge_values(rng, row, edge_values, rate=0.2)
