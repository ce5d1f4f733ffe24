"""Tests comparing the least-squares models with NumPy's solver on the full design matrix."""

from datetime import date

import numpy as np
import pytest
from curbside.models.tasks import FARE_TASK
from curbside.queries import modelling, streams
from tests import brute_force
from tests.brute_force import column, group_by, split
from tests.builders import make_trip, write_dataset
from tests.compare import assert_same_rows, sql_records

TOLERANCE = 1e-7


def expected_predictions(data_dir, task):
    train, test = split(sql_records(data_dir, f"{task.name}_training_set"))
    predictions = brute_force.predict_least_squares(train, test, task).tolist()
    baseline = float(column(train, task.target).mean())
    return [
        (row["trip_id"], row[task.target], prediction, baseline)
        for row, prediction in zip(test, predictions, strict=True)
    ]


def test_streaming_scores_match_batch_model(spark, data_dir):
    train, test = split(sql_records(data_dir, "fare_training_set"))
    predictions = brute_force.predict_least_squares(train, test, FARE_TASK)
    scored_rows = [
        row | {"predicted": prediction}
        for row, prediction in zip(test, predictions, strict=True)
    ]
    expected = []
    for key, daily_rows in group_by(
        scored_rows, lambda row: (row["pickup_date"], row["taxi_type"])
    ).items():
        fares = column(daily_rows, "fare_amount")
        predicted = column(daily_rows, "predicted")
        expected.append(
            (
                *key,
                len(daily_rows),
                fares.mean(),
                predicted.mean(),
                np.abs(fares - predicted).mean(),
            )
        )
    assert_same_rows(streams.stream_fare_scoring(spark, data_dir), expected, TOLERANCE)


def test_vector_metadata_lists_feature_names(spark, tmp_path):
    trips = [
        make_trip(),
        make_trip(fleet="green", pulocationid=3, cbd_congestion_fee=None),
    ]
    encoded_df = modelling.encode_features(spark, write_dataset(tmp_path, trips))
    assert encoded_df.schema["features"].metadata["names"] == [
        *FARE_TASK.numeric,
        "taxi_type=green",
        "taxi_type=yellow",
        "pu_borough=Northbank",
        "pu_borough=Southmere",
        "do_borough=Southmere",
        "is_cbd_trip=true",
        "is_cbd_trip=null",
    ]
