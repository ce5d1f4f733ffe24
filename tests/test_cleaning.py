"""Tests for the cleaning rules, using hand-written trips and explicit expected values."""

import hashlib
import math
from decimal import Decimal

import pytest

from curbside.operators.quality import QualityRules
from curbside.plans.views import TripViews
from tests.builders import make_trip, write_dataset
from tests.compare import assert_same_rows

# Each case pairs overrides for a valid trip with the expected rejection reasons.
QUALITY_GATE_CASES = [
    *(
        ({"fare_amount": fare}, ["invalid_fare"])
        for fare in (-1.0, 0.0, 0.004, None, math.nan, math.inf, 1e8)
    ),
    *(({"total_amount": total}, ["invalid_fare"]) for total in (0.0, None)),
    *(({"fare_amount": fare}, []) for fare in (0.005, 99_999_999.99)),
    *(
        ({"trip_distance": miles}, ["invalid_distance"])
        for miles in (0.0, 99.995, 100.0, None)
    ),
    *(({"trip_distance": miles}, []) for miles in (0.01, 99.994)),
    *(
        ({"passenger_count": count}, ["invalid_passenger_count"])
        for count in (None, 0.5, 6.6, 7.0, 1e10)
    ),
    *(({"passenger_count": count}, []) for count in (0.6, 6.0, 6.5)),
    *(({"minutes": minutes}, ["invalid_duration"]) for minutes in (-1, 0, 480)),
    *(({"minutes": minutes}, []) for minutes in (1e-6 / 60, 479.999)),
    *(({"pulocationid": zone}, ["unknown_zone"]) for zone in (264, 265, None)),
    *(({"dolocationid": zone}, ["unknown_zone"]) for zone in (264, 265, None)),
    ({"pulocationid": 999}, []),
    *(
        ({"pickup": time}, ["invalid_pickup_year"])
        for time in ("2023-12-31 23:59:59", "2027-01-01 00:00")
    ),
    *(({"pickup": time}, []) for time in ("2024-01-01 00:00", "2026-12-31 23:59:59")),
    ({"pickup": None}, ["invalid_duration", "invalid_pickup_year"]),
    (
        {"passenger_count": None, "fare_amount": 0.0},
        ["invalid_fare", "invalid_passenger_count"],
    ),
]


@pytest.fixture
def views_of(spark, tmp_path):
    return lambda trips, **options: TripViews(
        spark, write_dataset(tmp_path, trips), **options
    )


def test_quality_gate_validates_boundary_values(views_of):
    views = views_of(
        [
            make_trip(source_file=str(overrides), **overrides)
            for overrides, _ in QUALITY_GATE_CASES
        ]
    )
    actual = {
        row.source_file: row.rejection_reasons for row in views.rejected.collect()
    }
    assert actual == {
        str(overrides): reasons for overrides, reasons in QUALITY_GATE_CASES if reasons
    }
    assert_same_rows(
        views.valid.select("source_file"),
        [(str(overrides),) for overrides, reasons in QUALITY_GATE_CASES if not reasons],
    )


def test_flags_match_staged_values_at_floating_point_boundaries(views_of):
    limits = (0.005, 99.995, 99_999_999.995)
    amounts = [
        math.nextafter(limit, toward)
        for limit in limits
        for toward in (0, limit, math.inf)
    ]
    for row in views_of(
        [make_trip(fare_amount=amount, trip_distance=amount) for amount in amounts]
    ).flagged.collect():
        assert row.is_valid_fare == (
            row.fare_amount is not None and row.fare_amount > 0
        )
        assert row.is_valid_distance == (
            row.trip_distance is not None and 0 < row.trip_distance < 100
        )


def test_quality_rules_are_configurable(views_of):
    rules = QualityRules(
        passenger_range=(0, 9), pickup_year_range=(2019, 2019), placeholder_zones=()
    )
    views = views_of(
        [
            make_trip("2019-05-05 05:05", passenger_count=8.0, pulocationid=264),
            make_trip(),
        ],
        rules=rules,
    )
    assert [row.passenger_count for row in views.fact.collect()] == [8]


def test_amounts_round_from_shortest_decimal_representation(views_of):
    tips = {
        1.005: "1.01",
        -1.005: "-1.01",
        1.0049999999999997: "1.00",
        2.675: "2.68",
        0.1 + 0.2: "0.30",
    }
    staged = views_of([make_trip(tip_amount=tip) for tip in tips]).staged
    assert_same_rows(
        staged.select("tip_amount"), [(Decimal(text),) for text in tips.values()]
    )


def test_tip_percentage_rounds_half_away_from_zero(views_of):
    flagged = views_of(
        [make_trip(tip_amount=tip, fare_amount=8.0) for tip in (2.01, -2.01, None)]
    ).flagged
    assert_same_rows(
        flagged.select("tip_pct"), [(Decimal("25.13"),), (Decimal("-25.13"),), (None,)]
    )


def test_id_hour_and_duration_use_wall_clock_time_across_dst_transition(views_of):
    row = views_of(
        [
            make_trip(
                "2025-03-09 02:30:00.25", minutes=80, vendorid=None, trip_distance=0.5
            )
        ]
    ).fact.first()
    natural_key = "yellow-yellow_tripdata_2025-03.parquet-2025-03-09 02:30:00.25-2025-03-09 03:50:00.25-1-3-null-10.00-0.50"
    assert row.trip_id == hashlib.md5(natural_key.encode()).hexdigest()
    assert (row.pickup_hour, row.trip_duration_minutes) == (2, 80.0)


def test_deduplication_keeps_highest_tip_with_nulls_first(views_of):
    duplicates = [
        *(make_trip(vendorid=1, tip_amount=tip) for tip in (1.0, 3.0, -5.0)),
        *(make_trip(vendorid=2, tip_amount=tip) for tip in (3.0, None)),
        make_trip(vendorid=3, tip_amount=1.0),
        make_trip(vendorid=3, tip_amount=9.0, passenger_count=0.0),
    ]
    assert_same_rows(
        views_of(duplicates).fact.select("vendor_id", "tip_amount"),
        [(1, 3), (2, None), (3, 1)],
    )


def test_deduplication_takes_all_columns_from_same_row(views_of):
    duplicates = [
        make_trip(total_amount=20.0, payment_type=1, extra=1.0, tolls_amount=0.0),
        make_trip(total_amount=20.0, payment_type=1, extra=0.0, tolls_amount=9.0),
        make_trip(total_amount=19.0, payment_type=4, extra=5.0, tolls_amount=5.0),
    ]
    deduplicated_df = views_of(duplicates).fact.select(
        "total_amount", "payment_type", "extra", "tolls_amount"
    )
    assert_same_rows(deduplicated_df, [(20, 1, 1, 0)])


def test_does_not_deduplicate_across_source_files(views_of):
    fact = views_of([make_trip(), make_trip(), make_trip(file_month="2025-04")]).fact
    assert fact.select("trip_id").distinct().count() == fact.count() == 2
