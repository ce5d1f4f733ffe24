"""Tests that samples and sketches stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from curbside.analytics.fares import QUANTILE_MEASURES, QUANTILES
from curbside.operators.scopes import sample_trips
from curbside.plans.views import TripViews
from curbside.queries import cleaning, demand, fares
from tests.brute_force import group_by
from tests.builders import make_trip, write_dataset
from tests.compare import assert_same_rows, sql_records


def test_sample_contains_about_three_percent_of_each_group(spark, data_dir):
    trips_by_id = {row["trip_id"]: row for row in sql_records(data_dir, "clean_trips")}
    sampled_rows = cleaning.sample_trips(spark, data_dir).collect()
    assert 0 < len(sampled_rows) == len({row.trip_id for row in sampled_rows})
    assert all(
        row.asDict().items() <= trips_by_id[row.trip_id].items() for row in sampled_rows
    )
    for key in ("is_valid_trip", "taxi_type", "month", "pu_location_id"):
        sample_counts = Counter(trips_by_id[row.trip_id][key] for row in sampled_rows)
        for group, size in Counter(row[key] for row in trips_by_id.values()).items():
            assert (
                abs(sample_counts[group] - 0.03 * size)
                <= 5 * math.sqrt(0.03 * size) + 3
            )


def test_sampling_ignores_row_order_and_is_independent_across_source_files(
    spark, tmp_path
):
    trips = [make_trip(source_file=f"copy_{i}.parquet") for i in range(2_000)]
    sampled_rows = cleaning.sample_trips(
        spark, write_dataset(tmp_path / "forward", trips)
    ).collect()
    reversed_sample_df = cleaning.sample_trips(
        spark, write_dataset(tmp_path / "backward", trips[::-1] * 2)
    )
    assert 30 < len(sampled_rows) < 90
    assert_same_rows(reversed_sample_df, sampled_rows)


def test_sample_fraction_bounds(spark, odd_dir):
    fact_df = TripViews(spark, odd_dir).fact
    assert sample_trips(fact_df, 0).count() == 0
    assert sample_trips(fact_df, 1).count() == fact_df.count()
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_trips(fact_df, 3)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    trips = [
        row
        for row in sql_records(data_dir, "trip_features")
        if row["pickup_date"].year == 2025
    ]
    groups = group_by(trips, lambda row: (row["taxi_type"], row["pu_borough"]))
    rows = fares.approx_trip_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, name) for key in groups for name in QUANTILE_MEASURES],
    )
    for row in rows:
        values = sorted(
            float(record[row.measure]) for record in groups[row.taxi_type, row.borough]
        )
        assert row.trips == len(values)
        for name, probability in QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + 0.001) * row.trips + 1
            assert upper_rank >= (probability - 0.001) * row.trips - 1


def test_approx_distinct_routes_are_close_to_exact_counts(spark, data_dir):
    trips_by_fleet_month = group_by(
        sql_records(data_dir, "year_trips"),
        lambda row: (row["taxi_type"], row["month"]),
    )
    rows = sorted(demand.approx_distinct_routes(spark, data_dir).collect())
    assert [row[:2] for row in rows] == sorted(trips_by_fleet_month)
    cumulative_routes = {"yellow": set(), "green": set()}
    for row in rows:
        trips = trips_by_fleet_month[row.taxi_type, row.month]
        routes = {
            (record["pu_location_id"], record["do_location_id"]) for record in trips
        }
        cumulative_routes[row.taxi_type] |= routes
        assert row.trips == len(trips)
        assert row.routes == pytest.approx(len(routes), rel=0.02, abs=2)
        assert row.routes_year_to_date == pytest.approx(
            len(cumulative_routes[row.taxi_type]), rel=0.02, abs=2
        )
