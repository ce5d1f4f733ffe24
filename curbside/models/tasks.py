"""Prediction task definitions: targets, features and hyperparameters."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

# Hold out the last two months of the year for evaluation, since production models only see past data.
SPLIT_DATE = date(2025, 11, 1)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted regression trees with squared error loss."""

    trees: int = 100
    depth: int = 5
    learning_rate: float = 0.1
    row_sample: float = 1.0
    feature_sample: float = 1.0
    min_leaf_rows: int = 1
    max_bins: int = 256
    seed: int = 42


@dataclass(frozen=True)
class PredictionTask:
    """A target column and the feature columns a model is allowed to use to predict it."""

    name: str
    key: str
    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    boosting: BoostingConfig = BoostingConfig()


FARE_TASK = PredictionTask(
    name="fare",
    key="trip_id",
    target="fare_amount",
    numeric=(
        "pickup_hour",
        "day_of_week",
        "month",
        "trip_distance",
        "trip_duration_minutes",
        "passenger_count",
    ),
    categorical=("taxi_type", "pu_borough", "do_borough", "is_cbd_trip"),
    # MLlib does not regularise leaf values, so a minimum leaf size prevents overfitting to individual trips.
    boosting=BoostingConfig(
        trees=400,
        depth=7,
        learning_rate=0.08,
        row_sample=0.8,
        feature_sample=0.8,
        min_leaf_rows=20,
    ),
)

TIP_TASK = PredictionTask(
    name="tip",
    key="trip_id",
    target="tip_pct",
    numeric=(*FARE_TASK.numeric, "fare_amount"),
    categorical=FARE_TASK.categorical,
    boosting=BoostingConfig(
        trees=300,
        depth=6,
        learning_rate=0.08,
        row_sample=0.8,
        feature_sample=0.8,
        min_leaf_rows=20,
    ),
)

DEMAND_TASK = PredictionTask(
    name="demand",
    key="pickup_date",
    target="trips",
    numeric=("day_of_week", "month", "lag_1", "lag_7", "roll_mean_7", "roll_mean_28"),
    boosting=BoostingConfig(trees=300, depth=4, learning_rate=0.05, row_sample=0.9),
)


def time_split(split_date: date = SPLIT_DATE) -> Column:
    """Return the `split` column: 'train' for pickups before `split_date`, otherwise 'test'."""
    return (
        when(col("pickup_date") < split_date, "train").otherwise("test").alias("split")
    )


def train_rows(df: DataFrame) -> DataFrame:
    """Return the training split. Encodings and models must be fitted on these rows only."""
    return df.filter("split = 'train'")


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the test split: the later rows held out for model evaluation."""
    return df.filter("split = 'test'")
