"""Tests comparing reports with hand-calculated results for ties, null means, half-way rounding and gaps."""

from datetime import date
from decimal import Decimal

import pytest

from curbside.queries import audits, fares, market, tipping
from tests.builders import make_trip, write_dataset
from tests.compare import assert_same_rows


def make_distinct_trips(count, *args, **overrides):
    """Build trips that differ only by vendor ID."""
    return [
        make_trip(*args, vendorid=vendor_id, **overrides) for vendor_id in range(count)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, trips: query(spark, write_dataset(tmp_path, trips))


def test_revenue_growth_skips_empty_months_and_ranks_rounded_values(run):
    revenue_by_month = {
        1: {1: 200.0, 2: 100.0, 3: 200.0},
        3: {1: 200.01, 2: 100.01, 3: 199.99, 4: 5.0, 77: 6.0},
    }
    trips = [
        make_trip(f"2025-0{month}-04 10:00", pulocationid=zone, total_amount=amount)
        for month, revenue_by_zone in revenue_by_month.items()
        for zone, amount in revenue_by_zone.items()
    ]
    result_df = run(market.zone_revenue_mom_growth, trips)
    assert_same_rows(
        result_df.selectExpr(
            "month(month)",
            "location_id",
            "borough",
            "revenue_growth_pct",
            "growth_rank_in_month",
        ),
        [
            (1, 1, "Northbank", None, 1),
            (1, 2, "Northbank", None, 1),
            (1, 3, "Southmere", None, 1),
            (3, 1, "Northbank", Decimal("0.01"), 1),
            (3, 2, "Northbank", Decimal("0.01"), 1),
            (3, 3, "Southmere", Decimal("-0.01"), 3),
            (3, 4, None, None, 4),
            (3, 77, None, None, 4),
        ],
    )


def test_tipping_patterns_rank_null_means_first_and_weight_groups_equally(run):
    tips_by_hour = {
        7: [None],
        8: [20.0, 20.01],
        9: [10.0, 30.01, None],
        10: [5.0],
        11: [14.99],
    }
    trips = [
        make_trip(
            f"2025-03-02 {hour:02d}:00",
            vendorid=vendor_id,
            fare_amount=100.0,
            tip_amount=tip,
        )
        for hour, amounts in tips_by_hour.items()
        for vendor_id, tip in enumerate(amounts)
    ]
    assert_same_rows(
        run(
            tipping.tipping_patterns_by_hour_dow,
            [*trips, make_trip(payment_type=2), make_trip("2024-12-31 10:00")],
        ),
        [
            ("yellow", 0, 7, 1, None, 15.0, None, 1),
            ("yellow", 0, 8, 2, 20.01, 15.0, 5.01, 2),
            ("yellow", 0, 9, 3, 20.01, 15.0, 5.01, 2),
            ("yellow", 0, 11, 1, 14.99, 15.0, -0.01, 4),
            ("yellow", 0, 10, 1, 5.0, 15.0, -10.0, 5),
        ],
    )


def test_single_fare_outlier_has_expected_zscore(run):
    short_trip = make_trip(trip_distance=0.49, fare_amount=99.0)
    only_green_trip = make_trip(fleet="green", fare_amount=250.0)
    result_df = run(
        fares.fare_anomaly_zscore,
        [
            *make_distinct_trips(15),
            make_trip(fare_amount=40.01),
            short_trip,
            only_green_trip,
        ],
    )
    assert_same_rows(
        result_df.select("fare_per_mile", "fare_per_mile_zscore"), [(20.01, 3.75)]
    )


def test_payment_shares_round_half_to_even_and_include_unlabelled_types(run):
    counts = {1: 9, 2: 1, 6: 3, None: 3}
    trips = [
        row
        for minute, (payment_type, count) in enumerate(counts.items())
        for row in make_distinct_trips(
            count, f"2025-03-04 10:0{minute}", payment_type=payment_type
        )
    ]
    assert_same_rows(
        run(market.payment_mix, [*trips, make_trip(fleet="green", payment_type=2)]),
        [
            (1, "Credit card", 56.2, None),
            (2, "Cash", 6.2, 100.0),
            (6, None, 18.8, None),
            (None, None, 18.8, None),
        ],
    )


def test_rejection_rates_use_period_totals_and_round_half_to_even(run):
    yellow_trips = [
        *[make_trip()] * 15,
        make_trip("2025-04-04 10:00", fare_amount=0.0),
        make_trip("2024-12-31 10:00"),
        make_trip(None),
    ]
    green_trips = [
        *[make_trip(fleet="green")] * 13,
        *[make_trip(fleet="green", passenger_count=None)] * 3,
    ]
    expected = [("yellow", 16, 15, 1, 6.2), ("green", 16, 13, 3, 18.8)]
    assert_same_rows(run(audits.dq_period_totals, yellow_trips + green_trips), expected)


TIPPED_TRIPS = [
    *make_distinct_trips(3, "2025-01-06 08:00", tip_amount=2.0),
    make_trip("2025-01-06 09:00", tip_amount=None),
    make_trip("2025-03-02 10:00", tip_amount=0.0, pulocationid=3),
    make_trip("2025-03-02 11:00", tip_amount=2.0, pulocationid=4),
    make_trip("2025-03-02 11:00", tip_amount=None, pulocationid=4, vendorid=2),
    make_trip("2025-02-03 08:00", tip_amount=1.0, fleet="green"),
    make_trip("2025-02-03 08:00", tip_amount=9.0, payment_type=2),
]

TIP_BREAKDOWNS = {
    tipping.tip_by_fleet: [("yellow", 7, 100 / 7), ("green", 1, 10.0)],
    tipping.tip_by_time: [
        ("hour", 8, 20.0, 10.0),
        ("hour", 9, 0.0, None),
        ("hour", 10, 0.0, None),
        ("hour", 11, 20.0, None),
        ("weekday", 0, 40 / 3, None),
        ("weekday", 1, 15.0, 10.0),
        ("month", 1, 15.0, None),
        ("month", 2, None, 10.0),
        ("month", 3, 40 / 3, None),
    ],
    tipping.tip_extremes: [
        ("yellow", 9, 0.0, 8, 20.0, 15.0, 40 / 3),
        ("green", 8, 10.0, 8, 10.0, 10.0, 10.0),
    ],
    tipping.tip_by_borough: [
        ("Northbank", 4, 0, 0.0, 15.0),
        ("Southmere", 1, 1, 100.0, 0.0),
    ],
}


@pytest.mark.parametrize("query", TIP_BREAKDOWNS)
def test_tip_breakdowns_weight_by_trip_count_and_treat_null_means_as_zero(run, query):
    assert_same_rows(run(query, TIPPED_TRIPS), TIP_BREAKDOWNS[query])


def test_fare_index_separates_price_changes_from_route_mix(run):
    def make_route_trip(month, dropoff_zone, total, fee=None, **overrides):
        return make_trip(
            f"2025-0{month}-04 10:00",
            dolocationid=dropoff_zone,
            total_amount=total,
            cbd_congestion_fee=fee,
            **overrides,
        )

    yellow_trips = [
        make_route_trip(2, 2, 10.0),
        make_route_trip(2, 3, 30.0),
        make_route_trip(3, 3, 33.0, 3.0),
        make_route_trip(3, 77, 47.0),
        make_route_trip(5, 77, 10.0),
    ]
    green_trips = [
        make_route_trip(1, 2, 2.0, 2.0, fleet="green"),
        make_route_trip(2, 2, 3.0, fleet="green"),
    ]
    result_df = run(fares.like_for_like_fare_index, yellow_trips + green_trips)
    assert_same_rows(
        result_df,
        [
            ("yellow", date(2025, 2, 1), 2, 2, 100.0, 100.0, 100.0, 100.0),
            ("yellow", date(2025, 3, 1), 2, 1, 200.0, 110.0, 200 / 1.1, 100.0),
            ("yellow", date(2025, 5, 1), 1, 0, 50.0, None, None, None),
            ("green", date(2025, 1, 1), 1, 1, 100.0, 100.0, 100.0, None),
            ("green", date(2025, 2, 1), 1, 1, 150.0, 150.0, 100.0, None),
        ],
    )


def test_waiving_rule_includes_rejected_trips_and_can_change_deduplication(run):
    over_capacity_duplicate = make_trip(
        passenger_count=9.0, tip_amount=5.0, total_amount=15.75
    )
    refund = make_trip(
        vendorid=2,
        fare_amount=-10.0,
        total_amount=-10.0,
        payment_type=4,
        cbd_congestion_fee=None,
    )
    multi_violation_trip = make_trip(
        vendorid=3, trip_distance=0.0, pulocationid=None, total_amount=None
    )
    result_df = run(
        audits.cleaning_bias_report,
        [
            make_trip(),
            over_capacity_duplicate,
            refund,
            multi_violation_trip,
            multi_violation_trip,
        ],
    )
    no_effect_waivers = ("none", "invalid_distance", "invalid_duration", "unknown_zone")
    assert_same_rows(
        result_df.drop("taxi_type"),
        [
            *(
                (waived_rule, 1, Decimal("12.75"), 12.75, 2.0, 100.0, 100.0, 20.0)
                for waived_rule in no_effect_waivers
            ),
            (
                "invalid_passenger_count",
                1,
                Decimal("15.75"),
                15.75,
                2.0,
                100.0,
                100.0,
                50.0,
            ),
            ("invalid_fare", 2, Decimal("2.75"), 1.375, 2.0, 50.0, 50.0, 20.0),
            ("all", 3, Decimal("5.75"), 2.875, 4 / 3, 200 / 3, 200 / 3, 35.0),
        ],
    )
