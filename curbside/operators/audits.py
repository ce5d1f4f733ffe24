"""Audits that reconcile source rows against the results of loading and cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    bround,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from curbside.execution import collect_bounded
from curbside.functions.calendar import (
    minutes_between,
    month_start,
    timestamp_ntz_literal,
)
from curbside.functions.files import file_month
from curbside.functions.numeric import (
    MONEY_TOTAL,
    decimal_ratio,
    money_total,
    percentage,
)
from curbside.operators.catalog import FILE_KEY_COLUMNS
from curbside.operators.checks import find_duplicate_values
from curbside.operators.fact import RIDE_KEY_COLUMNS, fact_trips
from curbside.operators.scopes import REPORTING_YEAR, Period


def raw_file_summary(raw_df: DataFrame) -> DataFrame:
    """Return each file's row count, null counts for fare and passenger count, and pickup time range."""
    return raw_df.groupBy(*FILE_KEY_COLUMNS).agg(
        count("*").alias("stored_rows"),
        count_if(isnull("fare_amount")).alias("null_fare_rows"),
        count_if(isnull("passenger_count")).alias("null_passenger_rows"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def quality_gate_outcomes(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count rows per file and outcome: 'accepted', 'rejected', and each rejection reason."""
    passed_df = accepted_df.select(*FILE_KEY_COLUMNS, lit("accepted").alias("outcome"))
    labels = array_prepend("rejection_reasons", "rejected")
    failed_df = rejected_df.select(*FILE_KEY_COLUMNS, explode(labels).alias("outcome"))
    return (
        passed_df.union(failed_df)
        .groupBy(*FILE_KEY_COLUMNS, "outcome")
        .agg(count("*").alias("row_count"))
    )


def dq_period_totals(
    summary_df: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return row counts and rejection rate per fleet for the `dq_summary` months that start within `period`."""
    rejection_rate = decimal_ratio(F.sum("rejected_trips") * 100, F.sum("total_trips"))
    return (
        summary_df.filter(col("month").between(period.first, period.last))
        .groupBy("taxi_type")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_trips", "clean_trips", "rejected_trips")
            ),
            bround(rejection_rate, 1).cast("double").alias("rejection_rate_pct"),
        )
    )


def rejection_overlap(rejected_df: DataFrame) -> DataFrame:
    """Count rejected rows per fleet and set of failed rules. Single-reason rows isolate one rule's impact."""
    combinations_df = rejected_df.groupBy("taxi_type", "rejection_reasons").agg(
        count("*").alias("row_count"), money_total("fare_amount").alias("fare_total")
    )
    fleet_row_count = F.sum("row_count").over(Window.partitionBy("taxi_type"))
    return combinations_df.select(
        "taxi_type",
        array_join("rejection_reasons", "+").alias("reasons"),
        size("rejection_reasons").alias("reason_count"),
        "row_count",
        percentage(col("row_count"), fleet_row_count).alias("share_pct"),
        "fare_total",
    )


def reconcile_trips(flagged_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Reconcile each file's raw row count and amount into rejected, duplicate and fact table totals."""
    is_invalid = ~col("is_valid_trip")
    raw_totals_df = flagged_df.groupBy(*FILE_KEY_COLUMNS).agg(
        count("*").alias("raw_rows"),
        count_if(is_invalid).alias("rejected_rows"),
        money_total("total_amount").alias("raw_amount"),
        money_total(when(is_invalid, col("total_amount"))).alias("rejected_amount"),
    )
    fact_totals_df = fact_df.groupBy(*FILE_KEY_COLUMNS).agg(
        count("*").alias("fact_rows"), money_total("total_amount").alias("fact_amount")
    )
    return (
        raw_totals_df.join(fact_totals_df, FILE_KEY_COLUMNS, "left")
        .fillna(0, ["fact_rows", "fact_amount"])
        .selectExpr(
            *FILE_KEY_COLUMNS,
            "raw_rows",
            "rejected_rows",
            "raw_rows - rejected_rows - fact_rows AS duplicate_rows",
            "fact_rows",
            "raw_amount",
            "rejected_amount",
            f"cast(raw_amount - rejected_amount - fact_amount AS {MONEY_TOTAL}) AS duplicate_amount",
            "fact_amount",
        )
    )


def mart_coverage(
    fact_df: DataFrame, daily_df: DataFrame, hourly_df: DataFrame
) -> DataFrame:
    """Return fact, distinct id and mart trip counts per fleet and pickup month. All four should match."""
    group_keys = ["taxi_type", month_start("pickup_date").alias("month")]
    # Subtract duplicates from the id count to get a distinct count without shuffling every id.
    duplicates_df = find_duplicate_values(
        fact_df.select(*group_keys, "trip_id"), "trip_id", by=["taxi_type", "month"]
    )
    adjustments_df = duplicates_df.selectExpr(
        "taxi_type",
        "month",
        "0L AS rows",
        "1 - row_count AS ids",
        "NULL AS total_amount",
    )
    trips_df = fact_df.select(
        *group_keys,
        lit(1).alias("rows"),
        isnotnull("trip_id").cast("int").alias("ids"),
        "total_amount",
    )
    coverage_df = (
        trips_df.unionByName(adjustments_df)
        .groupBy("taxi_type", "month")
        .agg(
            F.sum("rows").alias("fact_rows"),
            F.sum("ids").alias("distinct_trips"),
            money_total("total_amount").alias("revenue"),
        )
    )
    for name, mart_df in (
        ("daily_mart_trips", daily_df),
        ("hourly_mart_trips", hourly_df),
    ):
        trips_df = mart_df.groupBy(*group_keys).agg(F.sum("trip_count").alias(name))
        coverage_df = coverage_df.join(trips_df, ["taxi_type", "month"], "left").fillna(
            0, [name]
        )
    return coverage_df


def find_duplicate_rides(valid_df: DataFrame) -> DataFrame:
    """Return duplicate rides, including cross-file duplicates that `trip_id` cannot deduplicate.

    The aggregation state per ride is a count and a set of file names, so it does not grow with the duplicate count.
    """
    rides_df = valid_df.groupBy(*RIDE_KEY_COLUMNS).agg(
        count("*").alias("source_rows"), collect_set("source_file").alias("files")
    )
    return rides_df.filter("source_rows > 1").selectExpr(
        "taxi_type",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pu_location_id",
        "do_location_id",
        "fare_amount",
        "trip_distance",
        "source_rows",
        "cast(size(files) AS bigint) AS file_count",
        "array_min(files) AS first_file",
        "array_max(files) AS last_file",
    )


def find_reversed_fares(staged_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return valid trips reversed by a negative-fare row. The quality gate keeps the charge but rejects the refund."""
    refunds_df = (
        staged_df.filter("fare_amount < 0")
        .withColumn("fare_amount", -col("fare_amount"))
        .groupBy(*(col(name).alias(f"refund_{name}") for name in RIDE_KEY_COLUMNS))
        .agg(count("*").alias("reversal_rows"))
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"refund_{name}")) for name in RIDE_KEY_COLUMNS
    ]
    return fact_df.join(refunds_df, join_conditions).select(
        "trip_id",
        "taxi_type",
        "pickup_date",
        "fare_amount",
        "total_amount",
        "reversal_rows",
    )


def find_late_trips(valid_df: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return late-arriving trips that one incremental run per file month would skip, with their lag behind the cutoff.

    The cutoffs are applied as a filter at the scan, so only late rows are staged and shuffled.
    """
    cutoff = _monthly_cutoff(valid_df, months)
    return (
        fact_trips(valid_df.filter(col("pickup_datetime") <= cutoff))
        .withColumn("cutoff", cutoff)
        .select(
            "trip_id",
            *FILE_KEY_COLUMNS,
            "pickup_datetime",
            "cutoff",
            minutes_between("pickup_datetime", "cutoff").alias("minutes_behind"),
            "total_amount",
        )
    )


def _monthly_cutoff(valid_df: DataFrame, months: Sequence[str]) -> Column:
    """Return each row's high-water mark: the latest pickup in files from earlier `months`. Null outside `months`."""
    latest_pickups_df = (
        valid_df.groupBy("source_file")
        .agg(F.max("pickup_datetime").alias("latest"))
        .groupBy(when(file_month().isin(*months), file_month()))
        .agg(F.max("latest"))
    )
    latest_by_month = dict(
        collect_bounded(latest_pickups_df, "file months", len(months) + 1)
    )
    map_entries, prior_pickups = [], []
    for month in sorted(months):
        if prior_pickups:
            map_entries += [lit(month), timestamp_ntz_literal(max(prior_pickups))]
        if month in latest_by_month:
            prior_pickups.append(latest_by_month[month])
    return create_map(map_entries).cast("map<string, timestamp_ntz>")[file_month()]
