"""Streaming demand aggregates that count each trip exactly once, even with late or duplicate records."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from curbside.analytics.demand import weekly_totals
from curbside.execution import run_concurrently
from curbside.functions.calendar import DAYS_PER_WEEK, hour_start
from curbside.functions.files import file_key
from curbside.functions.numeric import amount_per
from curbside.operators.dimensions import build_dim_zone, join_zones
from curbside.operators.fact import RIDE_KEY_COLUMNS
from curbside.sources.table import Table, get_partitions
from curbside.streaming.base import TripStream
from curbside.streaming.merging import (
    DAY_PARTITION_COLUMNS,
    DAY_PARTITION_SCHEMA,
    unseen_trips,
)

_LEDGER_SCHEMA = f"""
    pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pu_location_id bigint,
    do_location_id bigint, vendor_id bigint, fare_amount decimal(10,2), trip_distance decimal(10,2),
    taxi_type string, file_key bigint, {DAY_PARTITION_SCHEMA}"""


class RunningTotals(TripStream):
    """Base class for incremental aggregates over pickup-time windows, partitioned by `window_day`.

    Each micro-batch stores partial aggregates (increments) for its new trips. Totals for the affected
    days are then recomputed from their increments, without reading or rewriting other days.
    """

    @property
    @abstractmethod
    def totals(self) -> Table:
        """The output table for downstream consumers."""

    @abstractmethod
    def _increments(self, trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
        """Compute partial aggregates per window for the given trips, including the `window_day` column."""

    @abstractmethod
    def _add_up(self, increments_df: DataFrame, zones_df: DataFrame) -> DataFrame:
        """Merge all partial aggregates for the affected days into rows of `totals`."""

    def _writers(self) -> dict[str, DataStreamWriter]:
        trips_df = self._valid().select(*RIDE_KEY_COLUMNS, file_key().alias("file_key"))
        return {self.totals.name: trips_df.writeStream.foreachBatch(self._update)}

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        name = self.totals.name
        zones_df = build_dim_zone(self.dataset.zone_lookup())
        dedup_table = Table(
            self.folder,
            f"{name}_trips",
            _LEDGER_SCHEMA,
            DAY_PARTITION_COLUMNS,
            rebalance=True,
        )
        with unseen_trips(dedup_table, batch_df, batch_id) as new_trips_df:
            delta_df = self._increments(
                new_trips_df.withColumnRenamed("pu_location_id", "location_id"),
                zones_df,
            )
            schema = f"{delta_df.schema.toNullable().toDDL()}, batch_id bigint"
            increments = Table(
                self.folder,
                f"{name}_increments",
                schema,
                ["window_day", "batch_id"],
                rebalance=True,
            )
            prior_df = increments.read_existing(
                get_partitions(delta_df, ["window_day"])
            ).filter(col("batch_id") < batch_id)
            totals_df = self._add_up(
                delta_df.unionByName(prior_df.drop("batch_id")), zones_df
            )
            run_concurrently(
                self.dataset.spark,
                lambda: dedup_table.overwrite_partitions(new_trips_df),
                lambda: increments.overwrite_partitions(
                    delta_df.withColumn("batch_id", lit(batch_id))
                ),
                lambda: self.totals.overwrite_partitions(totals_df),
            )


class HourlyDemand(RunningTotals):
    """Trip count and mean fare per wall-clock hour, fleet and pickup zone."""

    @property
    def totals(self) -> Table:
        schema = """window_start timestamp_ntz, taxi_type string, location_id bigint, borough string,
            trip_count bigint, avg_fare double, window_day date"""
        return Table(
            self.folder, "hourly_demand", schema, ["window_day"], rebalance=True
        )

    def _increments(self, trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
        return (
            trips_df.groupBy(
                hour_start("pickup_datetime").alias("window_start"),
                "taxi_type",
                "location_id",
            )
            .agg(
                count("*").alias("trip_count"), F.sum("fare_amount").alias("fare_total")
            )
            .withColumn("window_day", col("window_start").cast("date"))
        )

    def _add_up(self, increments_df: DataFrame, zones_df: DataFrame) -> DataFrame:
        totals_df = increments_df.groupBy(
            "window_day", "window_start", "taxi_type", "location_id"
        ).agg(
            F.sum("trip_count").alias("trip_count"),
            amount_per(F.sum("fare_total"), F.sum("trip_count")).alias("avg_fare"),
        )
        return join_zones(totals_df, zones_df, "location_id", borough="borough")


class WeeklyBoroughDemand(RunningTotals):
    """Trip count per pickup borough over seven-day sliding windows, each ending on its `last_date`."""

    @property
    def totals(self) -> Table:
        schema = "borough string, last_date date, trip_count bigint, avg_daily_trips double, window_day date"
        return Table(
            self.folder, "weekly_borough_demand", schema, ["window_day"], rebalance=True
        )

    def _increments(self, trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
        grouped = trips_df.groupBy(
            col("pickup_datetime").cast("date").alias("pickup_date"), "location_id"
        )
        daily_counts_df = grouped.agg(count("*").alias("trip_count"))
        weekly_df = weekly_totals(
            join_zones(
                daily_counts_df, zones_df, "location_id", "inner", borough="borough"
            )
        )
        return weekly_df.withColumn("window_day", col("last_date"))

    def _add_up(self, increments_df: DataFrame, zones_df: DataFrame) -> DataFrame:
        return increments_df.groupBy("window_day", "borough", "last_date").agg(
            F.sum("trip_count").alias("trip_count"),
            (F.sum("trip_count") / DAYS_PER_WEEK).alias("avg_daily_trips"),
        )
