"""The trip feature table and the training sets derived from it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, weekday

from curbside.fleets import CARD_PAYMENT
from curbside.models.tasks import (
    FARE_TASK,
    SPLIT_DATE,
    TIP_TASK,
    PredictionTask,
    time_split,
)
from curbside.operators.dimensions import join_zones

# Fares and tips outside these limits are likely data entry errors, so they are excluded from training.
FARE_LIMIT = 300
TIP_PCT_RANGE = (0, 100)


def trip_features(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each clean trip with its pickup and dropoff boroughs, day of week (Monday = 0) and month."""
    return with_features(fact, zones).select(
        "trip_id",
        "taxi_type",
        "pickup_date",
        "pickup_hour",
        "pu_borough",
        "do_borough",
        "passenger_count",
        "trip_distance",
        "trip_duration_minutes",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "tip_pct",
        "is_cbd_trip",
        "total_amount",
        "day_of_week",
        "month",
    )


def with_features(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Add borough and calendar features to the fact table, preserving all rows and columns."""
    enriched_df = join_zones(fact, zones, "pu_location_id", pu_borough="borough")
    enriched_df = join_zones(enriched_df, zones, "do_location_id", do_borough="borough")
    return enriched_df.withColumns(
        {"day_of_week": weekday("pickup_date"), "month": month("pickup_date")}
    )


def filter_fare_model_trips(features: DataFrame) -> DataFrame:
    """Return the trips eligible for the fare models: both boroughs are known and the fare is in range."""
    return _filter_known_boroughs(features).filter(
        (col("fare_amount") > 0) & (col("fare_amount") < FARE_LIMIT)
    )


def fare_training_set(features: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Build the fare training set, with key, split, feature and target columns."""
    return _training_set(filter_fare_model_trips(features), FARE_TASK, split_date)


def tip_training_set(features: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Build the tip training set from card trips, excluding tip and total amounts to prevent target leakage."""
    is_eligible = (col("payment_type") == CARD_PAYMENT) & col("tip_pct").between(
        *TIP_PCT_RANGE
    )
    return _training_set(
        _filter_known_boroughs(features).filter(is_eligible), TIP_TASK, split_date
    )


def _filter_known_boroughs(features: DataFrame) -> DataFrame:
    return features.filter("pu_borough IS NOT NULL AND do_borough IS NOT NULL")


def _training_set(df: DataFrame, task: PredictionTask, split_date: date) -> DataFrame:
    feature_cols = dict.fromkeys([*FARE_TASK.numeric, *task.categorical, *task.numeric])
    return df.select(
        task.key, time_split(split_date), "pickup_date", *feature_cols, task.target
    )
