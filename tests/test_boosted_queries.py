"""Tests for the gradient-boosted tree queries on a synthetic year with a known fare formula and edge-case rows.

Most tests use few trees and a high learning rate. Others check the parameters passed to MLlib and train one full model.
"""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from curbside.errors import SizeLimitError
from curbside.models.encoding import MAX_FEATURES, Encoding
from tests.brute_force import column, split
from tests.builders import make_trip, write_dataset
from tests.odd_rows import generate_edge_case_trips


@pytest.fixture(scope="module")
def year_dir(tmp_path_factory):
    """Write a year of trips with fares linear in distance, tips in only one borough and peak demand on weekends."""
    rng = random.Random(5)
    trips = generate_edge_case_trips(rng, 40)
    for day in (datetime(2025, 1, 1) + timedelta(days=offset) for offset in range(365)):
        for hour in rng.sample(range(24), 3 + day.weekday() + rng.randrange(3)):
            miles = rng.uniform(0.5, 12)
            zone = rng.choice([1, 3])
            fare = 3 + 2.5 * miles
            tip = fare * rng.uniform(0.15, 0.25) if zone == 1 else 0.0
            values = {
                "trip_distance": miles,
                "pulocationid": zone,
                "fare_amount": fare,
                "tip_amount": tip,
            }
            trips.append(make_trip(day + timedelta(hours=hour), **values))
    trips.append(make_trip("2025-12-24 12:34", trip_distance=1.0, fare_amount=199.0))
    return write_dataset(tmp_path_factory.mktemp("year"), trips)


# Tree count, max depth, step size, and row and feature subsampling rates. MLlib's step size is half the learning rate.
FARE_SETTINGS = (400, 7, 0.04, 0.8, "0.8")
TIP_SETTINGS = (300, 6, 0.04, 0.8, "0.8")
DEMAND_SETTINGS = (300, 4, 0.025, 0.9, "1.0")


def test_rejects_vocabulary_exceeding_dense_feature_limit():
    with pytest.raises(SizeLimitError, match="encoded features"):
        Encoding(
            ["trip_distance"], {"pu_borough": [str(i) for i in range(MAX_FEATURES)]}
        )
