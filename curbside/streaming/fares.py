"""Streaming fare monitoring: outlier alerts, and drift tracking based on a saved model's prediction error."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import DataStreamWriter

from curbside.analytics.outliers import (
    FareStats,
    compute_fleet_stats,
    find_outliers,
    with_fare_per_mile,
)
from curbside.execution import union_all
from curbside.fleets import FLEETS, Fleet
from curbside.functions.files import file_key
from curbside.functions.numeric import exact_mean
from curbside.models.evaluation import mean_absolute_error
from curbside.models.features import filter_fare_model_trips, with_features
from curbside.models.linear import LinearModel, fit_linear
from curbside.models.tasks import FARE_TASK, SPLIT_DATE
from curbside.operators.dimensions import build_dim_zone
from curbside.operators.fact import (
    FACT_SCHEMA,
    repartition_by_pickup_time,
    fact_trips,
    trip_id,
)
from curbside.operators.quality import filter_valid_trips
from curbside.sources.dataset import Dataset
from curbside.sources.table import Table
from curbside.streaming.base import StreamSettings, TripStream
from curbside.streaming.merging import (
    DAY_PARTITION_COLUMNS,
    DAY_PARTITION_SCHEMA,
    unseen_trips,
    upsert_trips,
)


class FareMonitor(TripStream):
    """Base class for jobs that compare trips picked up on or after `since` with a baseline fit on earlier trips.

    The baseline is persisted on the first run, so restarts reuse it without retraining.
    """

    def __init__(
        self,
        dataset: Dataset,
        folder: str,
        settings: StreamSettings | None = None,
        since: date = SPLIT_DATE,
    ) -> None:
        super().__init__(dataset, folder, settings)
        self.since = since

    def _history(self, fleets: Sequence[Fleet] = FLEETS) -> DataFrame:
        valid_df = filter_valid_trips(self.dataset.raw(fleets), self.settings.rules)
        return fact_trips(valid_df).filter(col("pickup_date") < self.since)

    def _arrivals(self, fleets: Sequence[Fleet] = FLEETS) -> DataFrame:
        return self._valid(fleets).filter(
            col("pickup_datetime").cast("date") >= self.since
        )

    def _learn_once(
        self, file_name: str, fit_baseline: Callable[[], str | None]
    ) -> str | None:
        """Load the serialized baseline, fitting and saving it if missing. Return None if it cannot be fit."""
        file = self.folder / file_name
        if not file.exists():
            if (serialized := fit_baseline()) is None:
                return None
            with self.folder.draft() as temp_path:
                temp_path.write_text(serialized)
                temp_path.rename(file)
        return file.read_text()


class FareAlerts(FareMonitor):
    """Append one alert for each trip whose fare per mile is an outlier relative to its fleet's history.

    A fleet's trips are not consumed until the job starts with history that has nonzero variance for that fleet.
    """

    def alerts(self) -> DataFrame:
        """Return all alerts written so far for both fleets."""
        return union_all(self._table(fleet).content() for fleet in FLEETS)

    def _table(self, fleet: Fleet) -> Table:
        schema = f"""trip_id string, taxi_type string, pickup_datetime timestamp_ntz, pu_location_id bigint,
            fare_amount decimal(10,2), trip_distance decimal(10,2), fare_per_mile double, zscore double,
            {DAY_PARTITION_SCHEMA}"""
        return Table(
            self.folder,
            f"{fleet.name}_fare_alerts",
            schema,
            DAY_PARTITION_COLUMNS,
            rebalance=True,
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        stats_by_fleet = {fleet: self._spread(fleet) for fleet in FLEETS}
        return {
            f"{fleet.name}_alerts": self._writer(fleet, stats)
            for fleet, stats in stats_by_fleet.items()
            if stats
        }

    def _writer(self, fleet: Fleet, stats: FareStats) -> DataStreamWriter:
        table = self._table(fleet)
        outliers_df = find_outliers(
            with_fare_per_mile(self._arrivals([fleet])), {fleet.name: stats}
        )
        alerts_df = outliers_df.withColumn("trip_id", trip_id()).select(
            *table.data_columns
        )

        def write_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
            with unseen_trips(table, batch_df, batch_id) as new_alerts_df:
                table.overwrite_partitions(new_alerts_df)

        return alerts_df.writeStream.foreachBatch(write_new_alerts)

    def _spread(self, fleet: Fleet) -> FareStats | None:
        def compute_stats_json() -> str | None:
            stats = compute_fleet_stats(with_fare_per_mile(self._history([fleet]))).get(
                fleet.name
            )
            return stats and json.dumps(asdict(stats))

        stats_json = self._learn_once(
            f"{fleet.name}_fare_spread.json", compute_stats_json
        )
        return stats_json and FareStats(**json.loads(stats_json))


class FareScoring(FareMonitor):
    """Score each trip with a linear fare model. No input is consumed until there is history to train it on."""

    @property
    def scored(self) -> Table:
        schema = f"{FACT_SCHEMA}, predicted_fare double, {DAY_PARTITION_SCHEMA}"
        return Table(
            self.folder, "scored_trips", schema, DAY_PARTITION_COLUMNS, rebalance=True
        )

    def daily_error(self) -> DataFrame:
        """Return mean actual fare, mean predicted fare and mean absolute error per pickup date and fleet."""
        grouped = self.scored.read().groupBy("pickup_date", "taxi_type")
        return grouped.agg(
            count("*").alias("trips"),
            exact_mean("fare_amount").alias("avg_fare"),
            avg("predicted_fare").alias("avg_predicted_fare"),
            mean_absolute_error("fare_amount", "predicted_fare").alias("mae"),
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        model_json = self._learn_once("fare_model.json", self._fit)
        if model_json is None:
            return {}
        prediction = LinearModel.from_json(model_json).prediction()

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            scored_df = self._modelled(
                fact_trips(repartition_by_pickup_time(batch_df))
            ).withColumn("predicted_fare", prediction)
            upsert_trips(
                self.scored, scored_df.select(*self.scored.data_columns), batch_id
            )

        return {"scores": self._arrivals().writeStream.foreachBatch(score_batch)}

    def _fit(self) -> str | None:
        model = fit_linear(self._modelled(self._history()), FARE_TASK)
        return model.to_json() if model else None

    def _modelled(self, trips_df: DataFrame) -> DataFrame:
        return filter_fare_model_trips(
            with_features(trips_df, build_dim_zone(self.dataset.zone_lookup()))
        )
