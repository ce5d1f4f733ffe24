"""Stateless streaming ingestion into Spark's file sink, whose commit log guarantees exactly-once output."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbside.execution import union_all
from curbside.fleets import FLEETS, Fleet
from curbside.functions.files import file_key
from curbside.operators.quality import flagged_trips, filter_rejected_trips
from curbside.operators.staging import STAGED_SCHEMA
from curbside.plans.loading import with_lineage
from curbside.plans.warehouse import RAW_TABLE_SCHEMA, REJECTED_SCHEMA
from curbside.sources.table import Table
from curbside.streaming.base import TripStream


class RawIngest(TripStream):
    """Append every incoming row to its fleet's raw table.

    Readers rely on the sink's commit log, so batch loads must not write to the same tables.
    """

    def table(self, fleet: Fleet) -> Table:
        return Table(
            self.folder / "raw", f"{fleet.name}_trips", RAW_TABLE_SCHEMA, ["file_key"]
        )

    def raw_rows(self) -> DataFrame:
        return union_all(self.table(fleet).read() for fleet in FLEETS)

    def _writers(self) -> dict[str, DataStreamWriter]:
        return {
            fleet.name: _build_append_writer(
                self.table(fleet), with_lineage(self._raw([fleet]))
            )
            for fleet in FLEETS
        }


class QualityGate(TripStream):
    """Route valid rows to `accepted`, and invalid rows with their rejection reasons to `rejected`."""

    @property
    def accepted(self) -> Table:
        return Table(
            self.folder,
            "accepted_trips",
            f"{STAGED_SCHEMA}, file_key bigint",
            ["file_key"],
        )

    @property
    def rejected(self) -> Table:
        return Table(self.folder, "rejected_trips", REJECTED_SCHEMA, ["file_key"])

    def _writers(self) -> dict[str, DataStreamWriter]:
        rejected_df = filter_rejected_trips(
            flagged_trips(self._raw(), self.settings.rules)
        )
        return {
            "accepted": _build_append_writer(
                self.accepted, self._valid().withColumn("file_key", file_key())
            ),
            "rejected": _build_append_writer(
                self.rejected, rejected_df.withColumn("file_key", file_key())
            ),
        }


def _build_append_writer(table: Table, df: DataFrame) -> DataStreamWriter:
    writer = df.select(*table.data_columns, *table.partition_by).writeStream.format(
        "parquet"
    )
    return writer.partitionBy(*table.partition_by).option("path", table.location.uri)
