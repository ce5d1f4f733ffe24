"""Readers for a directory of input tables consolidated from the published trip files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbside.execution import union_all
from curbside.fleets import FLEETS, Fleet
from curbside.operators.staging import normalize_raw_trips
from curbside.session import configure_task_sizes
from curbside.sources.filesystem import Location

FILE_COLUMNS_TYPE = "array<struct<col_name: string, col_type: string>>"
ZONE_LOOKUP_SCHEMA = (
    "locationid bigint, borough string, zone string, service_zone string"
)

# By default a file stream skips files over a week older than its newest, but copied files may keep an old mtime.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Dataset:
    """Input tables read with explicit schemas, each a Parquet file or directory named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure_task_sizes(self.spark)

    def location(self, table_name: str) -> Location:
        return Location(self.spark, self.folder) / f"{table_name}.parquet"

    def trips(self, fleet: Fleet) -> DataFrame:
        """Read a fleet's trips as originally published, including the `source_file` column."""
        return self._read(f"{fleet.name}_trips", _trips_schema(fleet))

    def trip_stream(self, fleet: Fleet, max_files_per_batch: int) -> DataFrame:
        """Read a fleet's trips as a stream, including files added to the table later."""
        # The streaming file source rejects a single-file path but accepts a glob that matches one file.
        pattern = f"{Location(self.spark, self.folder).pattern}/{{{fleet.name}_trips.parquet}}"
        reader = self.spark.readStream.schema(_trips_schema(fleet))
        return reader.options(
            maxFilesPerTrigger=max_files_per_batch, maxFileAge=_MAX_FILE_AGE
        ).parquet(pattern)

    def raw(self, fleets: Sequence[Fleet] = FLEETS) -> DataFrame:
        """Return the union of the fleets' trips, normalized to the raw schema."""
        return union_all(
            normalize_raw_trips(self.trips(fleet), fleet) for fleet in fleets
        )

    def zone_lookup(self) -> DataFrame:
        return self._read("zone_lookup", ZONE_LOOKUP_SCHEMA)

    def source_files(self) -> DataFrame:
        """Read the landing area's file manifest, including each file's schema."""
        return self._read(
            "source_files", f"file_path string, file_columns {FILE_COLUMNS_TYPE}"
        )

    def file_reissues(self) -> DataFrame:
        """Read reissue metadata, with one row for each time a file was republished."""
        return self._read(
            "file_reissues",
            "reissue_id bigint, taxi_type string, source_file string, arrived_at timestamp_ntz, "
            f"file_columns {FILE_COLUMNS_TYPE}",
        )

    def reissued_trips(self, fleet: Fleet) -> DataFrame:
        """Read the trips from a fleet's reissued files, including the `reissue_id` column."""
        return self._read(
            f"{fleet.name}_reissues", f"{fleet.table_schema}, reissue_id bigint"
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table_name).pattern)


def _trips_schema(fleet: Fleet) -> str:
    return f"{fleet.table_schema}, source_file string"
