"""Landing areas from which monthly trip files are loaded."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from curbside.execution import collect_bounded, create_local_dataframe, union_all
from curbside.fleets import FLEET_NAMES, FLEETS, Fleet
from curbside.functions.files import FILE_SUFFIX
from curbside.functions.lookup import lookup
from curbside.operators.catalog import FILE_KEY_COLUMNS, trip_files
from curbside.operators.staging import normalize_raw_trips
from curbside.sources.dataset import FILE_COLUMNS_TYPE, Dataset
from curbside.sources.filesystem import Location

log = logging.getLogger(__name__)

_FOOTER_READERS = 16


class Landing(ABC):
    """Interface the loader uses to list and read the files in a landing area."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row per trip file: `taxi_type`, `source_file` and `file_columns` (null if unreadable)."""

    @abstractmethod
    def read_published(self, fleet: Fleet, names: Sequence[str]) -> DataFrame:
        """Read the named files in the fleet's source schema, including the `source_file` column."""

    def read(self, fleet: Fleet, names: Sequence[str]) -> DataFrame:
        """Read the named files and normalize them to the raw schema."""
        return normalize_raw_trips(self.read_published(fleet, names), fleet)


@dataclass(frozen=True)
class FolderLanding(Landing):
    """Landing area of Parquet files as published, in the `yellow` and `green` directories under `root`.

    To use other directory names, end `root` with a template such as `{fleet}_trips`.
    The file listing is cached, so each instance sees a single snapshot of the landing area.
    """

    spark: SparkSession
    root: str

    def files(self) -> DataFrame:
        rows = [
            (fleet.name, name, None if schema is None else _describe_columns(schema))
            for (fleet, name), schema in self._schemas.items()
        ]
        schema = (
            f"taxi_type string, source_file string, file_columns {FILE_COLUMNS_TYPE}"
        )
        return create_local_dataframe(self.spark, rows, schema)

    def read_published(self, fleet: Fleet, names: Sequence[str]) -> DataFrame:
        """Read files grouped by schema and cast each group, since column order and numeric types vary."""
        paths_by_schema: dict[StructType, list[str]] = {}
        for name in names:
            if (schema := self._schemas[fleet, name]) is not None:
                paths_by_schema.setdefault(schema, []).append(
                    self._location(fleet, name).pattern
                )
        scans = paths_by_schema or {StructType.fromDDL(fleet.table_schema): []}
        return union_all(self._scan(fleet, *scan) for scan in scans.items())

    def _scan(
        self, fleet: Fleet, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        read_schema = StructType(
            [field for field in schema if field.name in fleet.file_columns]
        )
        columns = [
            (col(name) if name in read_schema.names else lit(None))
            .cast(dtype)
            .alias(name.lower())
            for name, dtype in fleet.file_columns.items()
        ]
        # Spark reports a URI-encoded file name. Escape literal '+' so url_decode does not turn it into a space.
        source_file = expr(
            "url_decode(replace(_metadata.file_name, '+', '%2B'))"
        ).alias("source_file")
        return (
            self.spark.read.schema(read_schema)
            .parquet(*paths)
            .select(*columns, source_file)
        )

    def _location(self, fleet: Fleet, name: str = "") -> Location:
        path_template = (
            self.root if "{fleet}" in self.root else f"{self.root}/{{fleet}}"
        )
        return Location(self.spark, path_template.replace("{fleet}", fleet.name)) / name

    @cached_property
    def _schemas(self) -> dict[tuple[Fleet, str], StructType | None]:
        trip_files = [
            (fleet, name)
            for fleet in FLEETS
            for name in self._location(fleet).list_names()
            if name.endswith(FILE_SUFFIX)
        ]
        with ThreadPoolExecutor(_FOOTER_READERS) as pool:
            schemas = pool.map(
                lambda file: _try_read_schema(self._location(*file)), trip_files
            )
            return dict(zip(trip_files, schemas, strict=True))


@dataclass(frozen=True)
class TableLanding(Landing):
    """Landing area backed by one consolidated table per fleet, with files identified by `source_file`."""

    dataset: Dataset

    def files(self) -> DataFrame:
        return union_all(self._files_of(fleet) for fleet in FLEETS)

    def read_published(self, fleet: Fleet, names: Sequence[str]) -> DataFrame:
        return self.dataset.trips(fleet).filter(col("source_file").isin(list(names)))

    def _files_of(self, fleet: Fleet) -> DataFrame:
        """List a fleet's files with the table's schema, restoring the source casing of its lowercase columns."""
        trips_df = self.dataset.spark.read.parquet(
            self.dataset.location(f"{fleet.name}_trips").pattern
        )
        original_names = {name.lower(): name for name in fleet.file_columns}
        names, dtypes = zip(*trips_df.drop("source_file").dtypes, strict=True)
        columns = arrays_zip(
            lit([original_names.get(name, name) for name in names]), lit(list(dtypes))
        )
        return (
            trips_df.select(lit(fleet.name).alias("taxi_type"), "source_file")
            .distinct()
            .withColumn("file_columns", columns.cast(FILE_COLUMNS_TYPE))
        )


class ListedLanding(TableLanding):
    """Table-backed landing area with a file manifest, which also lists empty and invalid files."""

    def files(self) -> DataFrame:
        return trip_files(self.dataset.source_files())


class ReissuedLanding(ListedLanding):
    """Manifest-backed landing area with each file's latest reissue upserted, whether or not it is valid."""

    def files(self) -> DataFrame:
        reissued_df = self._last_reissues.drop("reissue_id")
        return (
            super()
            .files()
            .join(reissued_df, FILE_KEY_COLUMNS, "left_anti")
            .unionByName(reissued_df)
        )

    def read_published(self, fleet: Fleet, names: Sequence[str]) -> DataFrame:
        names_by_id = {
            self._reissue_ids[key]: name
            for name in names
            if (key := (fleet.name, name)) in self._reissue_ids
        }
        original_df = super().read_published(
            fleet, [name for name in names if name not in names_by_id.values()]
        )
        reissued_df = self.dataset.reissued_trips(fleet).filter(
            col("reissue_id").isin(list(names_by_id))
        )
        with_source_df = reissued_df.withColumn(
            "source_file", lookup(col("reissue_id"), names_by_id).cast("string")
        )
        return original_df.unionByName(with_source_df.drop("reissue_id"))

    @cached_property
    def _last_reissues(self) -> DataFrame:
        reissues_df = self.dataset.file_reissues().filter(
            col("taxi_type").isin(*FLEET_NAMES)
        )
        latest = max_by(
            struct("reissue_id", "file_columns"), struct("arrived_at", "reissue_id")
        )
        return (
            reissues_df.groupBy(*FILE_KEY_COLUMNS)
            .agg(latest.alias("last"))
            .select(*FILE_KEY_COLUMNS, "last.*")
        )

    @cached_property
    def _reissue_ids(self) -> dict[tuple[str, str], int]:
        reissue_rows = collect_bounded(
            self._last_reissues.drop("file_columns"), "reissued files"
        )
        return {(fleet, name): reissue_id for fleet, name, reissue_id in reissue_rows}


def _describe_columns(schema: StructType) -> list[dict[str, str]]:
    return [
        {"col_name": field.name, "col_type": field.dataType.simpleString()}
        for field in schema
    ]


def _try_read_schema(file: Location) -> StructType | None:
    try:
        return file.spark.read.parquet(file.pattern).schema
    except (Py4JJavaError, PySparkException):
        log.warning("Cannot read the columns of %s", file.uri)
        log.debug("Reading %s failed", file.uri, exc_info=True)
        return None
