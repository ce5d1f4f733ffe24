"""A small edge-case dataset for tests. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from curbside.fleets import FLEETS, GREEN, YELLOW
from tests.builders import (
    ZONES,
    Trip,
    file_columns,
    make_reissue,
    make_trip,
    write_dataset,
)

_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 1e12, -1.0, 0.0, -0.0]
_AMOUNTS = [
    *_EDGE_CASE_NUMBERS,
    0.004,
    0.005,
    1.005,
    -1.005,
    2.675,
    0.1 + 0.2,
    1e-7,
    299.995,
    99_999_999.995,
]

# Boundary values at, just inside and just outside the limits of the quality rules and data types.
_EDGE_CASE_VALUES = {
    "vendorid": [None, -1, 2**40],
    "passenger_count": [*_EDGE_CASE_NUMBERS, 0.5, 0.6, 6.0, 6.5, 6.6, 7.0],
    "trip_distance": [
        *_EDGE_CASE_NUMBERS,
        0.004,
        0.01,
        0.49,
        0.495,
        0.5,
        99.99,
        99.996,
        100.0,
    ],
    "ratecodeid": [*_EDGE_CASE_NUMBERS, 2.5, 99.0],
    "store_and_fwd_flag": [
        None,
        "",
        " ",
        "y",
        "N ",
        "\N{GREEK CAPITAL LETTER NU}",
        "x" * 500,
    ],
    "pulocationid": [None, 0, -7, 264, 265, 999, 2**35],
    "dolocationid": [None, 0, 264, 265, 998],
    "payment_type": [None, 0, 5, 6, -(2**31), 2**31],
    "fare_amount": _AMOUNTS,
    "tip_amount": _AMOUNTS,
    "total_amount": _AMOUNTS,
    "extra": _AMOUNTS,
    "tolls_amount": _AMOUNTS,
    "airport_fee": _AMOUNTS,
    "trip_type": _AMOUNTS,
    "cbd_congestion_fee": _AMOUNTS,
    "dropoff": [None],
    "source_file": [
        "",
        "2025-03",
        "relevé_2025-03.parquet",
        "a/b=%41_2025-06.parquet",
        "X_2025-03.PARQUET",
    ],
}

_EDGE_CASE_PICKUPS = [
    None,
    "2008-12-31 23:00",
    "2024-01-01 00:00",
    "2024-12-31 23:59:59.999999",
    "2025-03-09 01:50",
    "2025-03-09 02:30:00.25",
    "2027-01-01 00:00",
]

_EDGE_CASE_ZONES = [
    *ZONES,
    (5, "northbank", ' "Quoted", \\ and\r\nbroken ', "airport"),
    (6, "", None, "Outer"),
    (7, "Île Verte", "Côte", "Airport"),
]

# Months with no green fleet data, which blocks processing of the matching yellow files.
_MONTHS_WITHOUT_GREEN = (5, 6, 10)


def write_edge_case_dataset(output_dir: Path, seed: int = 7, size: int = 1_500) -> str:
    rng = random.Random(seed)
    trips = generate_edge_case_trips(rng, size)
    return write_dataset(
        output_dir,
        trips + _reissued_trips(rng, trips),
        _EDGE_CASE_ZONES,
        _REISSUES,
        _listing(),
    )


def generate_edge_case_trips(rng: random.Random, size: int) -> list[Trip]:
    """Generate `size` trips plus duplicates, one heavily duplicated trip and two time edge cases, in random order."""
    trips = [_generate_edge_case_trip(rng) for _ in range(size)]
    trips += [
        duplicate
        for row in rng.sample(trips, size // 4)
        for duplicate in _generate_duplicates(rng, row)
    ]
    trips += [
        make_trip("2025-07-04 12:00", tip_amount=float(i % 3)) for i in range(size // 3)
    ]
    trips += [
        make_trip("2025-11-02 01:30", minutes=45),
        make_trip("2026-12-31 23:59", file_month="2025-12"),
    ]
    rng.shuffle(trips)
    return trips


def _generate_edge_case_trip(rng: random.Random) -> Trip:
    """Generate a trip, drawing typical values from small sets so that ties and rounding midpoints are common."""
    start = datetime(2025, 1, 1) + timedelta(
        days=rng.randrange(365), hours=rng.choice([0, 2, 8, 9, 18, 23])
    )
    is_green = rng.random() < 0.3 and start.month not in _MONTHS_WITHOUT_GREEN
    pickup = rng.choices(
        [start, start - timedelta(days=40), rng.choice(_EDGE_CASE_PICKUPS)], [90, 5, 5]
    )[0]
    row = make_trip(
        pickup,
        minutes=rng.choices(
            [12, 30.5, 80, rng.choice([-1, 0, 1 / 60, 479.99, 480])], [5, 3, 1, 1]
        )[0],
        fleet="green" if is_green else "yellow",
        file_month=f"{start:%Y-%m}",
        pulocationid=rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7]),
        dolocationid=rng.randint(1, 7),
        passenger_count=float(rng.randint(1, 3)),
        trip_distance=rng.choice([0.8, 1.1, 2.0, 3.0]),
        fare_amount=rng.choices(
            [3.3, 8.0, 9.0, 10.1, 40.0, 250.0], [30, 30, 30, 30, 2, 1]
        )[0],
        tip_amount=rng.choice([0.0, 0.0, 1.0, 2.01, None]),
        total_amount=rng.choice([10.0, 12.5, 16.0]),
        payment_type=rng.choice([1, 1, 1, 2, 4]),
        cbd_congestion_fee=rng.choice([0.0, 0.75, None]),
    )
    return row | {
        column: rng.choice(values)
        for column, values in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.04
    }


def _generate_duplicates(rng: random.Random, row: Trip) -> list[Trip]:
    """Return three variants of a row, each an exact duplicate, correction, refund or copy in the December file."""
    non_key_columns = [
        "tip_amount",
        "total_amount",
        "passenger_count",
        "payment_type",
        "extra",
        "cbd_congestion_fee",
    ]
    overrides = [
        {},
        {"fare_amount": -(row["fare_amount"] or 0)},
        {"source_file": f"{row['fleet']}_tripdata_2025-12.parquet"},
        *(
            {column: rng.choice([*_EDGE_CASE_VALUES[column], 2, 3])}
            for column in non_key_columns
        ),
    ]
    return [row | override for override in rng.choices(overrides, k=3)]


_REISSUES = [
    make_reissue(1, YELLOW, "2025-03", "2026-02-02"),
    make_reissue(2, YELLOW, "2025-03", "2026-02-01"),
    make_reissue(3, GREEN, "2025-02"),
    make_reissue(4, GREEN, "2025-02"),
    make_reissue(
        5,
        GREEN,
        "2025-02",
        "2026-03-01",
        file_columns=file_columns(GREEN, without=["VendorID"]),
    ),
    make_reissue(6, YELLOW, "2025-12"),
    make_reissue(7, YELLOW, "2025-04", file_columns=None),
    make_reissue(8, YELLOW, "2026-01"),
    make_reissue(9, YELLOW, "2025-01", taxi_type="Yellow"),
]
_EMPTY_REISSUE = 6


def _reissued_trips(rng: random.Random, trips: list[Trip]) -> list[Trip]:
    """Generate each non-empty reissue from its source file's rows, with random updates, deletes and inserts."""
    rows = []
    for reissue in _REISSUES:
        if reissue["reissue_id"] != _EMPTY_REISSUE:
            retained = [
                row
                for row in trips
                if row["source_file"] == reissue["source_file"] and rng.random() < 0.8
            ]
            overrides = [
                {},
                {},
                {"tip_amount": 0.5},
                {"fare_amount": 11.0},
                {"extra": 1.0},
            ]
            inserted = [_generate_edge_case_trip(rng) for _ in range(10)]
            rows += [
                row | rng.choice(overrides) | {"reissue_id": reissue["reissue_id"]}
                for row in retained + inserted
            ]
    return rows


def _listing() -> list[dict]:
    columns_by_path = {
        f"{fleet.name}/{fleet.name}_tripdata_2025-{month:02d}.parquet": file_columns(
            fleet
        )
        for fleet in FLEETS
        for month in range(2, 13)
    }
    columns_by_path |= {
        "yellow/yellow_tripdata_2025-02.parquet": file_columns(
            YELLOW, ["Airport_fee"], ["airport_fee"]
        ),
        "green/green_tripdata_2025-03.parquet": [
            *file_columns(GREEN, extra=["é", "Z", "Z", None]),
            None,
        ],
        "green/green_tripdata_2025-04.parquet": None,
        "green/.parquet": [],
        "yellow/relevé_2025-03.parquet": file_columns(YELLOW),
        "yellow/2025-07.parquet": file_columns(GREEN),
        "yellow/a_2025-07.parquet.parquet": file_columns(YELLOW),
        **dict.fromkeys(
            [
                "yellow/old/a.parquet",
                "Yellow/a.parquet",
                "yellow/a.parquet\n",
                "a.parquet",
                "yellow",
            ]
        ),
    }
    return [
        {"file_path": path, "file_columns": columns}
        for path, columns in columns_by_path.items()
    ]
