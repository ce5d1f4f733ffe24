"""Streaming upserts into the trip fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbside.operators.fact import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    repartition_by_pickup_time,
    fact_trips,
)
from curbside.sources.table import Table
from curbside.streaming.base import TripStream
from curbside.streaming.merging import (
    DAY_PARTITION_COLUMNS,
    DAY_PARTITION_SCHEMA,
    upsert_trips,
)


class FactUpsert(TripStream):
    """Upsert one row per valid trip into `fact`. Late data is never dropped, and corrections replace earlier rows."""

    @property
    def fact(self) -> Table:
        return Table(
            self.folder,
            "fact_trips",
            f"{FACT_SCHEMA}, {DAY_PARTITION_SCHEMA}",
            DAY_PARTITION_COLUMNS,
            rebalance=True,
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        return {"fact": self._valid().writeStream.foreachBatch(self._merge)}

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_trips(
            self.fact,
            fact_trips(repartition_by_pickup_time(batch_df)).select(*FACT_COLUMNS),
            batch_id,
        )
