"""Training sets, fare and tip models, and demand forecasts, with November and December as the holdout period."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.execution import run_concurrently, union_all
from curbside.fleets import YELLOW
from curbside.models import features, hourly_forecast, zone_forecast
from curbside.models.encoding import Encoding
from curbside.models.tasks import (
    DEMAND_TASK,
    FARE_TASK,
    SPLIT_DATE,
    TIP_TASK,
    PredictionTask,
    train_rows,
)
from curbside.models.tips import zero_tip_probabilities
from curbside.operators.scopes import REPORTING_YEAR
from curbside.plans.views import TripViews
from curbside.sources.scratch import COMPRESSION, materialize, new_scratch_path

log = logging.getLogger(__name__)


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table: clean trips with their pickup and dropoff boroughs and calendar features."""
    return TripViews(spark, data_dir).features


def fare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare models' features and target per trip, with a time-based train/test split."""
    return features.fare_training_set(trip_features(spark, data_dir))


def tip_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip models' features and target per card trip, with a time-based train/test split."""
    return features.tip_training_set(trip_features(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize fare features with an encoding fit on the training split. Feature names go in column metadata."""
    fare_df = materialize(fare_training_set(spark, data_dir), "fare-training-set")
    encoding = Encoding.learn(train_rows(fare_df), FARE_TASK)
    log.info("Feature positions: %s", encoding.names)
    return fare_df.select(
        "trip_id",
        "split",
        encoding.values().alias("features", metadata={"names": encoding.names}),
    )


def zero_tip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a zero tip for each held-out card trip."""
    return zero_tip_probabilities(
        materialize(tip_training_set(spark, data_dir), "tip-training-set")
    )


def hourly_borough_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly yellow taxi demand per borough one day ahead."""
    views = TripViews(spark, data_dir, [YELLOW])
    return hourly_forecast.hourly_borough_forecast(views.mart_rows, views.zones)


def zone_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two months of daily yellow taxi demand per pickup zone, using each prediction as input to the next."""
    return zone_forecast.zone_recursive_forecast(
        TripViews(spark, data_dir, [YELLOW]).mart_rows
    )
