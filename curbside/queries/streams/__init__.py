"""Queries that run each streaming job over all available trip data and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.audits import quality_gate_outcomes, raw_file_summary
from curbside.sources.dataset import Dataset
from curbside.sources.scratch import new_scratch_path
from curbside.streaming.demand import HourlyDemand, WeeklyBoroughDemand
from curbside.streaming.fact import FactUpsert
from curbside.streaming.fares import FareAlerts, FareScoring
from curbside.streaming.ingest import QualityGate, RawIngest


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all rows into the raw tables, restart on the same input, and summarize the stored rows per file."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "raw-ingest")
    RawIngest(dataset, output_dir).run()
    restarted_job = RawIngest(dataset, output_dir).run()
    return raw_file_summary(restarted_job.raw_rows())


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rows through the quality gate, and count each file's accepted and quarantined rows."""
    job = QualityGate(
        Dataset(spark, data_dir), new_scratch_path(spark, "quality-gate")
    ).run()
    return quality_gate_outcomes(job.accepted.read(), job.rejected.read())


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming rows into the trip fact table and return its final contents."""
    job = FactUpsert(
        Dataset(spark, data_dir), new_scratch_path(spark, "fact-upsert")
    ).run()
    return job.fact.read().select(
        "trip_id",
        "taxi_type",
        "pickup_datetime",
        "pu_location_id",
        "do_location_id",
        "passenger_count",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "tip_pct",
        "total_amount",
    )


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into hourly trip counts and mean fares per fleet and pickup zone."""
    job = HourlyDemand(
        Dataset(spark, data_dir), new_scratch_path(spark, "hourly-demand")
    ).run()
    return job.totals.content()


def stream_weekly_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into trip counts per pickup borough over a sliding seven-day window."""
    job = WeeklyBoroughDemand(
        Dataset(spark, data_dir), new_scratch_path(spark, "weekly-demand")
    ).run()
    return job.totals.content()


def stream_fare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per trip from November onward whose fare per mile is an outlier against its fleet's history."""
    job = FareAlerts(
        Dataset(spark, data_dir), new_scratch_path(spark, "fare-alerts")
    ).run()
    return job.alerts()


def stream_fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trips from November onward with a saved fare model, and return its daily error."""
    return (
        FareScoring(Dataset(spark, data_dir), new_scratch_path(spark, "fare-scoring"))
        .run()
        .daily_error()
    )
