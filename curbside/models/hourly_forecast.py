"""Day-ahead forecasts of hourly demand per borough."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    make_dt_interval,
    when,
)

from curbside.fleets import YELLOW
from curbside.functions.calendar import HOURS_PER_DAY, HOURS_PER_WEEK
from curbside.models.linear import fit_linear
from curbside.models.series import HISTORY_DAYS, dense_series
from curbside.models.tasks import SPLIT_DATE, PredictionTask
from curbside.operators.dimensions import join_zones
from curbside.operators.scopes import REPORTING_YEAR, Period, filter_trips
from curbside.sources.scratch import materialize

_HOURLY_DEMAND_TASK = PredictionTask(
    name="hourly_demand",
    key="step",
    target="trips",
    numeric=(
        "weekly_profile",
        "daily_profile",
        "at_last_weeks_level",
        "at_last_days_level",
    ),
)

# Pseudocount added to the numerator and denominator of a level ratio to keep it near 1 for low-volume boroughs.
_LEVEL_PRIOR_TRIPS = 20


def hourly_borough_forecast(
    hourly: DataFrame,
    zones: DataFrame,
    fleet: str = YELLOW.name,
    period: Period = REPORTING_YEAR,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Forecast hourly trips for each borough from `split_date` onwards.

    The features are the borough's expanding means by hour of week and hour of day, plus the hour-of-week mean
    scaled by the demand level of the latest observed week and day. A single linear model is fitted on the
    pre-split hours of all boroughs. `naive_trips` is a seasonal naive baseline: the count one week earlier.
    """
    hour_index = datediff("pickup_date", lit(period.first)) * HOURS_PER_DAY + col(
        "pickup_hour"
    )
    enriched_df = join_zones(
        filter_trips(hourly, period, fleet), zones, "location_id", borough="borough"
    )
    series = dense_series(
        enriched_df.filter("borough IS NOT NULL"),
        "borough",
        hour_index,
        period.days * HOURS_PER_DAY,
    )
    features = materialize(_with_lag_features(series), "hourly-features")

    is_train = col("step") < (split_date - period.first).days * HOURS_PER_DAY
    has_history = col("step") >= HISTORY_DAYS * HOURS_PER_DAY
    has_prior_trips = col("daily_profile") > 0
    model = fit_linear(
        features.filter(is_train & has_history & has_prior_trips), _HOURLY_DEMAND_TASK
    )
    prediction = greatest(
        model.prediction() if model else col("weekly_profile"), lit(0.0)
    )
    return features.filter(~is_train).select(
        "borough",
        (
            lit(period.first).cast("timestamp_ntz") + make_dt_interval(hours="step")
        ).alias("hour_start"),
        "trips",
        "naive_trips",
        when(has_prior_trips, prediction).otherwise(0.0).alias("predicted_trips"),
    )


def _with_lag_features(series: DataFrame) -> DataFrame:
    """Add lag features for each hour, using only counts from at least one day earlier."""
    borough_window = Window.partitionBy("borough").orderBy("step")

    def smoothed_lagged_sum(cumsum_col: str, hours: int) -> Column:
        end_total, start_total = (
            F.lag(cumsum_col, HOURS_PER_DAY + lag, 0).over(borough_window)
            for lag in (0, hours)
        )
        return end_total - start_total + _LEVEL_PRIOR_TRIPS

    def scale_weekly_profile(hours: int) -> Column:
        return (
            col("weekly_profile")
            * smoothed_lagged_sum("trips_so_far", hours)
            / smoothed_lagged_sum("expected_so_far", hours)
        )

    return (
        series.withColumn("weekly_profile", _expanding_seasonal_mean(HOURS_PER_WEEK))
        .withColumn("daily_profile", _expanding_seasonal_mean(HOURS_PER_DAY))
        .withColumn("trips_so_far", F.sum("trips").over(borough_window))
        .withColumn("expected_so_far", F.sum("weekly_profile").over(borough_window))
        .withColumn("at_last_weeks_level", scale_weekly_profile(HOURS_PER_WEEK))
        .withColumn("at_last_days_level", scale_weekly_profile(HOURS_PER_DAY))
        .withColumn("naive_trips", F.lag("trips", HOURS_PER_WEEK).over(borough_window))
        .drop("trips_so_far", "expected_so_far")
    )


def _expanding_seasonal_mean(season_length: int) -> Column:
    """Return the borough's mean trips over earlier hours at the same phase of a `season_length`-hour cycle."""
    seasonal_window = Window.partitionBy(
        "borough", col("step") % season_length
    ).orderBy("step")
    return coalesce(
        avg("trips").over(seasonal_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
