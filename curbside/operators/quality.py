"""The quality gate: the single source of trip validation rules, and the audit trail for rejected rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from curbside.fleets import FLEET_NAMES
from curbside.functions.calendar import minutes_between, month_start
from curbside.functions.numeric import decimal_ratio
from curbside.operators.staging import staged_trips, staged_between_sql

# Maps each quality flag to the rejection reason recorded when it is false, in reporting order.
REJECTION_REASONS = {
    "is_valid_fare": "invalid_fare",
    "is_valid_distance": "invalid_distance",
    "is_valid_passenger_count": "invalid_passenger_count",
    "is_valid_duration": "invalid_duration",
    "is_known_zone": "unknown_zone",
    "is_valid_pickup_year": "invalid_pickup_year",
}


@dataclass(frozen=True)
class QualityRules:
    """Trip validation thresholds. Distance and duration limits are exclusive; ranges are inclusive."""

    distance_limit_miles: int = 100
    duration_limit_minutes: int = 480
    passenger_range: tuple[int, int] = (1, 6)
    pickup_year_range: tuple[int, int] = (2024, 2026)
    placeholder_zones: tuple[int, ...] = (264, 265)

    def conditions(self) -> dict[str, str]:
        """Return each flag's SQL predicate. These read raw columns but are equivalent to testing staged values."""
        min_passengers, max_passengers = self.passenger_range
        first_year, last_year = self.pickup_year_range
        zone_predicates = [
            f"pu_location_id <> {zone} AND do_location_id <> {zone}"
            for zone in self.placeholder_zones
        ]
        return {
            "is_valid_fare": f"{staged_between_sql('fare_amount', 0)} AND {staged_between_sql('total_amount', 0)}",
            "is_valid_distance": staged_between_sql(
                "trip_distance", 0, self.distance_limit_miles
            ),
            "is_valid_passenger_count": f"rint(passenger_count) >= {min_passengers} AND rint(passenger_count) <= {max_passengers}",
            "is_valid_duration": (
                "dropoff_datetime > pickup_datetime AND "
                f"dropoff_datetime < pickup_datetime + INTERVAL {self.duration_limit_minutes} MINUTES"
            ),
            "is_known_zone": " AND ".join(
                [
                    "pu_location_id IS NOT NULL AND do_location_id IS NOT NULL",
                    *zone_predicates,
                ]
            ),
            "is_valid_pickup_year": (
                f"pickup_datetime >= TIMESTAMP_NTZ '{first_year}-01-01' AND "
                f"pickup_datetime < TIMESTAMP_NTZ '{last_year + 1}-01-01'"
            ),
        }


DEFAULT_RULES = QualityRules()


def with_trip_metrics(trips_df: DataFrame) -> DataFrame:
    """Add the trip duration, the tip as a percentage of the fare, and a flag for the CBD congestion fee."""
    return trips_df.withColumns(
        {
            "trip_duration_minutes": minutes_between(
                "pickup_datetime", "dropoff_datetime"
            ),
            "tip_pct": expr(
                "CASE WHEN fare_amount > 0 THEN cast(tip_amount * 100 / fare_amount AS decimal(17,2)) END"
            ),
            "is_cbd_trip": expr("cbd_congestion_fee > 0"),
        }
    )


def flagged_trips(raw_df: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Stage all raw rows and add the metrics, one flag per rule and `is_valid_trip`. A rule with a null input fails."""
    flag_exprs = [
        f"coalesce({condition}, false) AS {flag}"
        for flag, condition in rules.conditions().items()
    ]
    staged_df = staged_trips(
        raw_df.selectExpr("*", *flag_exprs), keep=list(REJECTION_REASONS)
    )
    return with_trip_metrics(staged_df).withColumn(
        "is_valid_trip", expr(" AND ".join(REJECTION_REASONS))
    )


def filter_valid_trips(
    raw_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Stage the raw rows that pass every rule.

    Filtering directly on the conditions rather than on `is_valid_trip` enables predicate pushdown.
    """
    return staged_trips(raw_df.filter(" AND ".join(rules.conditions().values())))


def build_staging_views(
    raw_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return the views upstream of the quality gate, keyed by the relation names used in checks and SQL."""
    staged_df = staged_trips(raw_df)
    fleet_views = {
        f"stg_{name}_trips": staged_df.filter(col("taxi_type") == name)
        for name in FLEET_NAMES
    }
    return fleet_views | {"flagged_trips": flagged_trips(raw_df, rules)}


def filter_rejected_trips(flagged_df: DataFrame) -> DataFrame:
    """Return every invalid row for quarantine, including duplicates, with all of its rejection reasons."""
    reasons_sql = ", ".join(
        f"if({flag}, NULL, '{reason}')" for flag, reason in REJECTION_REASONS.items()
    )
    return flagged_df.filter("NOT is_valid_trip").select(
        "taxi_type",
        "source_file",
        "pickup_datetime",
        "pu_location_id",
        "do_location_id",
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
        "passenger_count",
        expr(f"array_compact(array({reasons_sql}))").alias("rejection_reasons"),
    )


def quality_counts(flagged_df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count total rows, valid rows and rejections for each reason, per fleet and pickup month.

    Both data quality marts roll up these counts, so they need only one pass over the trips.
    """
    return flagged_df.groupBy(
        *by, "taxi_type", month_start("pickup_datetime").alias("month")
    ).agg(
        count("*").alias("total_trips"),
        count_if("is_valid_trip").alias("clean_trips"),
        *(
            expr(f"count_if(NOT {flag}) AS {reason}")
            for flag, reason in REJECTION_REASONS.items()
        ),
    )


def dq_summary(counts_df: DataFrame) -> DataFrame:
    """Roll up `quality_counts` to clean and rejected counts and the rejection rate per fleet and pickup month."""
    total = F.sum("total_trips")
    clean = F.sum("clean_trips")
    return counts_df.groupBy("taxi_type", "month").agg(
        total.alias("total_trips"),
        clean.alias("clean_trips"),
        (total - clean).alias("rejected_trips"),
        F.round(decimal_ratio((total - clean) * 100, total), 2)
        .cast("double")
        .alias("rejection_rate_pct"),
    )


def dq_rejection_reasons(counts_df: DataFrame) -> DataFrame:
    """Roll up `quality_counts` to rejected rows per fleet and reason. A row counts once for each of its reasons."""
    return (
        counts_df.groupBy("taxi_type")
        .agg(*(F.sum(reason).alias(reason) for reason in REJECTION_REASONS.values()))
        .unpivot("taxi_type", None, "rejection_reason", "trip_count")
        .filter("trip_count > 0")
    )
