"""Load source files into the raw tables. Reloading a file overwrites its rows instead of duplicating them."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from curbside.errors import MissingMonthError, SourceSchemaError
from curbside.execution import (
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
    union_all,
)
from curbside.fleets import FLEETS, Fleet
from curbside.functions.files import file_key, file_month
from curbside.operators.audits import raw_file_summary
from curbside.operators.catalog import (
    FILE_KEY_COLUMNS,
    preview_files,
    profile_files,
    with_schema_check,
)
from curbside.operators.staging import standardize_columns
from curbside.plans.warehouse import Warehouse, replace_files
from curbside.sources.landing import Landing

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TripFile:
    """A file in a landing area. It can be loaded if no required column is missing."""

    taxi_type: str
    source_file: str
    file_key: int
    file_month: str
    missing_columns: Sequence[str]


@dataclass(frozen=True)
class FileSelection:
    """The files selected for a load, and the fleets with no file for the requested month."""

    files: Sequence[TripFile]
    month: str | None = None
    absent_fleets: Sequence[str] = ()

    @property
    def accepted(self) -> list[TripFile]:
        return [file for file in self.files if not file.missing_columns]

    @property
    def refused(self) -> list[TripFile]:
        return [file for file in self.files if file.missing_columns]

    @property
    def problems(self) -> list[str]:
        """An error message for each rejected file and each missing fleet."""
        return [
            *map(_format_missing_columns, self.refused),
            *(f"No {name} file for {self.month}" for name in self.absent_fleets),
        ]

    def log_problems(self) -> None:
        for name in self.absent_fleets:
            log.error("No %s file for %s", name, self.month)
        for file in self.refused:
            log.warning("Refused: %s", _format_missing_columns(file))

    def raise_for_refusals(self) -> None:
        if self.refused:
            raise SourceSchemaError(
                "; ".join(map(_format_missing_columns, self.refused))
            )

    def raise_for_absence(self) -> None:
        if self.absent_fleets:
            raise MissingMonthError(
                f"No {' or '.join(self.absent_fleets)} file for {self.month}"
            )


def list_files(landing: Landing) -> list[TripFile]:
    """List the landing area's trip files in load order, validating each against its fleet's schema."""
    checked = with_schema_check(landing.files()).select(
        *FILE_KEY_COLUMNS, file_key(), file_month(), "missing_columns"
    )
    return [TripFile(*row) for row in sorted(collect_bounded(checked, "trip files"))]


def select_files(
    files: Sequence[TripFile],
    fleets: Sequence[Fleet] = FLEETS,
    month: str | None = None,
) -> FileSelection:
    """Filter files by fleet and, optionally, by month."""
    fleet_names = [fleet.name for fleet in fleets]
    selected_files = [
        file
        for file in files
        if file.taxi_type in fleet_names and month in (None, file.file_month)
    ]
    present_fleets = {file.taxi_type for file in selected_files}
    absent_fleets = (
        []
        if month is None
        else [name for name in fleet_names if name not in present_fleets]
    )
    return FileSelection(selected_files, month, absent_fleets)


def load_raw(
    warehouse: Warehouse,
    landing: Landing,
    fleets: Sequence[Fleet] = FLEETS,
    month: str | None = None,
    strict: bool = False,
) -> FileSelection:
    """Load the given fleets' files for `month` (all months by default) and return the file selection.

    All schemas are validated before any write. A file with missing columns is skipped,
    or fails the entire load if `strict` is set.
    """
    selection = select_files(list_files(landing), fleets, month)
    selection.log_problems()
    if strict:
        selection.raise_for_refusals()
    load_files(warehouse, landing, selection.accepted)
    return selection


def load_files(
    warehouse: Warehouse, landing: Landing, files: Sequence[TripFile]
) -> None:
    """Load files that have already passed schema validation into the raw tables."""
    rows_by_fleet = {
        fleet: landing.read(fleet, get_file_names(files, fleet)) for fleet in FLEETS
    }
    overwrite_raw(warehouse, rows_by_fleet, {file.file_key for file in files})


def overwrite_raw(
    warehouse: Warehouse,
    rows_by_fleet: Mapping[Fleet, DataFrame],
    file_keys: Collection[int],
) -> None:
    """Overwrite the given files' raw rows, even with empty input. Uses one scan and write per fleet, and no shuffle."""
    tables = (*warehouse.raw.values(), warehouse.fact)
    existing_keys = {
        int(partition["file_key"])
        for table in tables
        for partition in table.partitions()
    }
    with warehouse.progress.update() as progress:
        progress.files_awaiting_fact.update(file_keys)
        progress.files_awaiting_merge.update(existing_keys.intersection(file_keys))
    writes = [
        partial(replace_files, warehouse.raw[fleet], with_lineage(df), file_keys)
        for fleet, df in rows_by_fleet.items()
    ]
    run_concurrently(warehouse.spark, *writes)


def with_lineage(raw: DataFrame) -> DataFrame:
    """Add the load timestamp and source file key to each row."""
    return raw.withColumns({"loaded_at": current_timestamp(), "file_key": file_key()})


def build_load_report(warehouse: Warehouse, selection: FileSelection) -> DataFrame:
    """Return one row per selected file with its load status and raw table statistics."""
    statuses = create_local_dataframe(
        warehouse.spark,
        [(file.taxi_type, file.source_file, "loaded") for file in selection.accepted]
        + [(file.taxi_type, file.source_file, "refused") for file in selection.refused],
        "taxi_type string, source_file string, status string",
    )
    file_stats = raw_file_summary(
        warehouse.raw_rows({file.file_key for file in selection.files})
    )
    return statuses.join(
        file_stats.drop("null_passenger_rows"), FILE_KEY_COLUMNS, "left"
    ).fillna(0)


@dataclass(frozen=True)
class LandingProfile:
    """Profile of a landing area: one row per file with its size and columns, plus preview rows from each file."""

    files: DataFrame
    previews: DataFrame


def profile_landing(landing: Landing, preview_rows: int = 5) -> LandingProfile:
    """Profile every trip file before loading, including those that fail schema validation. Values are not cleaned.

    Row counts read only the file names. Each preview is a separate scan limited to `preview_rows` rows.
    """
    files = list_files(landing)

    def read_rows(fleet: Fleet, file_names: Sequence[str]) -> DataFrame:
        return standardize_columns(landing.read_published(fleet, file_names), fleet)

    profiles = profile_files(
        landing.files(),
        union_all(read_rows(fleet, get_file_names(files, fleet)) for fleet in FLEETS),
    )
    previews = [
        read_rows(fleet, [name]).limit(preview_rows)
        for fleet in FLEETS
        for name in get_file_names(files, fleet)
    ]
    return LandingProfile(
        profiles,
        preview_files(union_all(previews or [read_rows(FLEETS[0], [])]), profiles),
    )


def get_file_names(files: Sequence[TripFile], fleet: Fleet) -> list[str]:
    """Return the file names for the given fleet."""
    return [file.source_file for file in files if file.taxi_type == fleet.name]


def _format_missing_columns(file: TripFile) -> str:
    return f"{file.taxi_type} file {file.source_file} lacks {', '.join(file.missing_columns)}"
