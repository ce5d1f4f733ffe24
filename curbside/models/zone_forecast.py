"""Recursive multi-step forecasts of daily demand per pickup zone, over a horizon of months.

A separate ridge regression is fitted for each zone. Fitting and forecasting are column expressions over one
aggregated row per zone, so all zones are processed in a single job.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    element_at,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from curbside.fleets import YELLOW
from curbside.functions.linalg import dot, solve_positive_definite
from curbside.models.series import (
    HISTORY_DAYS,
    LAG_DAYS,
    MEAN_DAYS,
    dense_series,
    history_features,
)
from curbside.models.tasks import SPLIT_DATE
from curbside.operators.scopes import REPORTING_YEAR, Period, filter_trips


def zone_recursive_forecast(
    daily: DataFrame,
    fleet: str = YELLOW.name,
    period: Period = REPORTING_YEAR,
    split_date: date = SPLIT_DATE,
    penalty: float = 1.0,
) -> DataFrame:
    """Return predicted and actual trips from `split_date` to the period's end, for zones with a pre-split trip."""
    train_days = (split_date - period.first).days
    horizon = period.days - train_days
    if train_days <= HISTORY_DAYS or horizon < 1:
        raise ValueError(
            f"split_date must lie in the period, over {HISTORY_DAYS} days after its start"
        )

    day_index = datediff("pickup_date", lit(period.first))
    series = dense_series(
        filter_trips(daily, period, fleet), "location_id", day_index, period.days
    )
    history = F.slice("counts", train_days - HISTORY_DAYS + 1, HISTORY_DAYS).cast(
        "array<double>"
    )
    extended_series = aggregate(
        sequence(lit(1), lit(horizon)),
        history,
        lambda acc, _: _append_next_day_forecast(acc),
    )
    forecasts = posexplode(F.slice(extended_series, -horizon, horizon)).alias(
        "ahead", "predicted_trips"
    )
    return (
        _fit_zone_models(series, train_days, penalty)
        .filter(array_max(F.slice("counts", 1, train_days)) > 0)
        .select("location_id", "counts", forecasts)
        .select(
            "location_id",
            date_add(lit(split_date), "ahead").alias("forecast_date"),
            col("counts")[col("ahead") + train_days].alias("trips"),
            "predicted_trips",
        )
    )


def _fit_zone_models(series: DataFrame, train_days: int, penalty: float) -> DataFrame:
    """Return one row per zone with its daily `counts` and the `intercept` and `slopes` fitted on the training days.

    Features and target are centred on the zone's mean `level` to avoid precision loss with large counts.
    """
    zone_window = Window.partitionBy("location_id")
    features = history_features(zone_window.orderBy("step"))
    is_train = col("step").between(HISTORY_DAYS, train_days - 1)
    columns = features | {"target": col("trips")}
    return (
        series.withColumn("level", avg(when(is_train, col("trips"))).over(zone_window))
        .withColumns(
            {
                name: when(is_train, column - col("level"))
                for name, column in columns.items()
            }
        )
        .groupBy("location_id", "level")
        .agg(
            sort_array(collect_list(struct("step", "trips")))["trips"].alias("counts"),
            array(*(avg(name) + col("level") for name in features)).alias(
                "input_means"
            ),
            _normal_equations(list(features), "target", penalty).alias("equations"),
        )
        .withColumn("slopes", solve_positive_definite(col("equations")))
        .withColumn("intercept", col("level") - dot(col("slopes"), col("input_means")))
    )


def _normal_equations(features: Sequence[str], target: str, penalty: float) -> Column:
    """Return an aggregate for the augmented matrix of the ridge normal equations, with an unpenalised intercept."""

    def centred_product(left: str, right: str) -> Column:
        return expr(f"sum({left} * {right}) - sum({left}) * avg({right})") + (
            penalty if left == right else 0.0
        )

    return array(
        *(
            array(*(centred_product(left, right) for right in [*features, target]))
            for left in features
        )
    )


def _append_next_day_forecast(history: Column) -> Column:
    """Append a one-step forecast to an array of daily counts, using the same features as `history_features`."""
    lags = [element_at(history, -lag) for lag in LAG_DAYS]
    rolling_means = [
        dot(F.slice(history, -span, span), array_repeat(lit(1 / span), span))
        for span in MEAN_DAYS
    ]
    forecast = col("intercept") + dot(col("slopes"), array(*lags, *rolling_means))
    return array_append(history, greatest(forecast, lit(0.0)))
