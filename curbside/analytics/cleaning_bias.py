"""Measure how data quality rules bias key metrics by recomputing them with rules waived."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from curbside.fleets import CARD_PAYMENT
from curbside.functions.numeric import exact_mean, money_total, percentage
from curbside.operators.fact import (
    RIDE_KEY_COLUMNS,
    unpack_dedup_sort_key,
    dedup_sort_key,
)
from curbside.operators.quality import REJECTION_REASONS, with_trip_metrics
from curbside.operators.scopes import REPORTING_YEAR, Period, filter_trips

_VALIDATION_FLAGS = frozenset(REJECTION_REASONS)

# Flags that can differ between duplicates of a trip. The others depend only on the trip's key columns.
_DUPLICATE_VARYING_FLAGS = frozenset({"is_valid_fare", "is_valid_passenger_count"})

# Maps each scenario's waived rule to the flags still required. The period filter makes the pickup year rule moot.
SCENARIOS = {
    "none": _VALIDATION_FLAGS,
    **{
        reason: _VALIDATION_FLAGS - {flag}
        for flag, reason in REJECTION_REASONS.items()
        if flag != "is_valid_pickup_year"
    },
    "all": frozenset(),
}


def cleaning_bias(
    flagged_trips: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute volume, revenue, fare, distance, congestion-fee, card and tip metrics per scenario and fleet."""
    period_trips = filter_trips(
        flagged_trips.withColumn("pickup_date", col("pickup_datetime").cast("date")),
        period,
    )
    is_card = col("payment_type") == CARD_PAYMENT
    return (
        _deduplicate_by_scenario(period_trips)
        .groupBy("waived", "taxi_type")
        .agg(
            count("*").alias("trips"),
            money_total("total_amount").alias("revenue"),
            exact_mean("total_amount").alias("avg_fare"),
            exact_mean("trip_distance").alias("avg_distance"),
            percentage(count_if("is_cbd_trip"), count("*")).alias("cbd_share_pct"),
            percentage(count_if(is_card), count("*")).alias("card_share_pct"),
            exact_mean(when(is_card, col("tip_pct"))).alias("card_tip_pct"),
        )
    )


def _deduplicate_by_scenario(flagged_trips: DataFrame) -> DataFrame:
    """Return the record that survives deduplication for each trip and scenario.

    A single shuffle selects the top-ranked record for every combination of flags that vary between duplicates.
    Rows are exploded by scenario only afterwards, just before the final aggregation.
    """
    winner_columns = {
        required & _DUPLICATE_VARYING_FLAGS: f"winner_{waived}"
        for waived, required in SCENARIOS.items()
    }
    trips = flagged_trips.groupBy(
        *RIDE_KEY_COLUMNS,
        "source_file",
        *sorted(_VALIDATION_FLAGS - _DUPLICATE_VARYING_FLAGS),
    ).agg(
        *(
            F.min(when(_all_flags_true(flags), dedup_sort_key())).alias(name)
            for flags, name in winner_columns.items()
        )
    )
    scenario_structs = [
        struct(
            lit(waived).alias("waived"),
            when(
                _all_flags_true(required - _DUPLICATE_VARYING_FLAGS),
                col(winner_columns[required & _DUPLICATE_VARYING_FLAGS]),
            ).alias("winner"),
        )
        for waived, required in SCENARIOS.items()
    ]
    deduplicated = trips.select(
        *RIDE_KEY_COLUMNS, inline(array(*scenario_structs))
    ).filter("winner IS NOT NULL")
    return with_trip_metrics(
        deduplicated.select(
            "waived", *RIDE_KEY_COLUMNS, *unpack_dedup_sort_key("winner")
        )
    )


def _all_flags_true(flags: Iterable[str]) -> Column:
    return expr(" AND ".join(["true", *sorted(flags)]))
