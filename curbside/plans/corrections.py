"""Apply reissued files to insert late trips, update corrected ones and delete withdrawn ones without a rebuild."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, count, first, isnotnull, struct

from curbside.execution import collect_bounded, create_local_dataframe
from curbside.fleets import FLEET_NAMES, FLEETS, Fleet
from curbside.functions.files import file_key
from curbside.operators.catalog import get_latest_versions, with_schema_check
from curbside.operators.fact import FACT_COLUMNS, fact_trips
from curbside.operators.quality import filter_valid_trips
from curbside.operators.staging import normalize_raw_trips
from curbside.plans.fact_table import get_last_load_run, sync_schema
from curbside.plans.loading import overwrite_raw
from curbside.plans.publishing import refresh_downstream_tables
from curbside.plans.warehouse import Warehouse, read_files
from curbside.sources.dataset import Dataset
from curbside.sources.scratch import COMPRESSION, materialize
from curbside.sources.table import get_partitions

log = logging.getLogger(__name__)

# Keys that match a stored trip to its current version. The fact table's partition columns come first
# so that range partitioning aligns with them.
_MERGE_KEYS = ("pickup_month", "file_key", "pickup_date", "trip_id")


@dataclass(frozen=True)
class FileVersion:
    """A file's latest accepted reissue, if any, and its number of rejected reissues."""

    taxi_type: str
    source_file: str
    reissue_id: int | None
    refused_reissues: int
    file_key: int


def get_replaced_file_keys(versions: Sequence[FileVersion]) -> set[int]:
    """Return the keys of files with an accepted reissue."""
    return {version.file_key for version in versions if version.reissue_id is not None}


def apply_corrections(warehouse: Warehouse) -> DataFrame:
    """Merge all reloaded, reissued and pending files, refresh downstream tables and return the fact table changes."""
    progress = warehouse.progress.read()
    changes = merge_files(
        warehouse, progress.files_awaiting_fact | progress.files_awaiting_merge
    )
    refresh_downstream_tables(warehouse)
    return changes


def apply_reissues(warehouse: Warehouse, dataset: Dataset) -> list[FileVersion]:
    """Overwrite each reissued file's raw rows with its latest valid version, even if that version is empty.

    Reissues with missing columns are logged and skipped.
    """
    reissues = with_schema_check(
        dataset.file_reissues().filter(col("taxi_type").isin(*FLEET_NAMES))
    )
    rejected = reissues.filter("NOT passed").select(
        "reissue_id", "source_file", "missing_columns"
    )
    for reissue_id, source_file, missing_columns in collect_bounded(
        rejected, "refused reissues"
    ):
        log.warning(
            "Refused: reissue %d of %s lacks %s",
            reissue_id,
            source_file,
            ", ".join(missing_columns),
        )

    latest = get_latest_versions(reissues).withColumn("file_key", file_key())
    versions = [
        FileVersion(**row.asDict()) for row in collect_bounded(latest, "reissued files")
    ]
    rows_by_fleet = {
        fleet: _read_reissued_rows(dataset, fleet, versions) for fleet in FLEETS
    }
    overwrite_raw(warehouse, rows_by_fleet, get_replaced_file_keys(versions))
    return versions


def merge_files(warehouse: Warehouse, file_keys: Collection[int]) -> DataFrame:
    """Merge the given files' stored raw rows into the fact table and return one row per changed trip.

    Trip IDs include the source file, so trips from other files are not read. Only changed partitions are
    rewritten. The diff is recomputed on each call, so an interrupted merge is safe to retry.
    """
    fact = warehouse.fact
    sync_schema(warehouse)
    current = fact_trips(
        filter_valid_trips(warehouse.raw_rows(file_keys), warehouse.rules)
    )
    diff = _diff_trips(
        read_files(fact, file_keys), current, get_last_load_run(fact) + 1
    )
    trips = materialize(diff, "fact-changes", COMPRESSION)
    changes = trips.filter("action IS NOT NULL")

    changed_days = get_partitions(changes, [*fact.partition_by, "pickup_date"])
    with warehouse.progress.update() as progress:
        progress.stale_dates.update(day["pickup_date"] for day in changed_days)

    affected_partitions = {
        tuple(day[column] for column in fact.partition_by) for day in changed_days
    }
    is_affected = concat_ws("/", *fact.partition_by).isin(
        ["/".join(partition) for partition in affected_partitions]
    )
    rows_to_write = trips.filter(is_affected & isnotnull("new")).select(
        *_MERGE_KEYS, "load_run", "new.*"
    )
    fact.replace_where(
        rows_to_write,
        lambda partition: tuple(partition.values()) in affected_partitions,
    )

    with warehouse.progress.update() as progress:
        progress.mark_in_fact(set(file_keys), skipped_trips={})
        progress.files_awaiting_merge.difference_update(file_keys)
    return changes.selectExpr(
        "trip_id",
        "action",
        "taxi_type",
        "pickup_date",
        "old_tip_amount",
        "new.tip_amount AS new_tip_amount",
        "old_total_amount",
        "new.total_amount AS new_total_amount",
    )


def _read_reissued_rows(
    dataset: Dataset, fleet: Fleet, versions: Sequence[FileVersion]
) -> DataFrame:
    names_by_reissue = {
        version.reissue_id: version.source_file
        for version in versions
        if version.taxi_type == fleet.name and version.reissue_id is not None
    }
    files = create_local_dataframe(
        dataset.spark, names_by_reissue.items(), "reissue_id bigint, source_file string"
    )
    rows = dataset.reissued_trips(fleet).filter(
        col("reissue_id").isin(list(names_by_reissue))
    )
    return normalize_raw_trips(rows.join(files, "reissue_id"), fleet)


def _diff_trips(stored: DataFrame, current: DataFrame, load_run: int) -> DataFrame:
    """Return each trip's partition, `new` values and merge `action` (null if unchanged). Inserts use `load_run`.

    Versions are paired by range partitioning on the merge keys. Unlike a join, this keeps each table
    partition's trips colocated, so they can be written back without another shuffle.
    """
    values = struct(*(name for name in FACT_COLUMNS if name not in _MERGE_KEYS))
    versions = stored.select(*_MERGE_KEYS, "load_run", values.alias("old")).unionByName(
        current.select(*_MERGE_KEYS, values.alias("new")), allowMissingColumns=True
    )
    trip_window = Window.partitionBy(*_MERGE_KEYS)
    paired = versions.repartitionByRange(*_MERGE_KEYS).withColumns(
        {
            "new": first("new", ignorenulls=True).over(trip_window),
            "stored_rows": count("old").over(trip_window),
        }
    )
    return paired.filter("old IS NOT NULL OR stored_rows = 0").selectExpr(
        *_MERGE_KEYS,
        f"coalesce(load_run, {load_run}) AS load_run",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' "
        "WHEN NOT old <=> new THEN 'update' END AS action",
        "coalesce(new.taxi_type, old.taxi_type) AS taxi_type",
        "old.tip_amount AS old_tip_amount",
        "old.total_amount AS old_total_amount",
        "new",
    )
