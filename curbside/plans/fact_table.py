"""Maintain the trip fact table: full refreshes, incremental loads and schema migrations."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from curbside.execution import collect_bounded, run_concurrently
from curbside.functions.calendar import timestamp_ntz_literal
from curbside.functions.files import file_key
from curbside.operators.fact import (
    FACT_TYPES,
    RIDE_KEY_COLUMNS,
    repartition_by_pickup_time,
    fact_trips,
)
from curbside.operators.quality import filter_valid_trips
from curbside.plans.warehouse import Warehouse, read_files
from curbside.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between the current and stored fact table schemas."""

    added: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()
    retyped: tuple[str, ...] = ()

    @classmethod
    def between(
        cls, stored: Mapping[str, str], current: Mapping[str, str]
    ) -> "SchemaDrift":
        return cls(
            added=tuple(name for name in current if name not in stored),
            removed=tuple(name for name in stored if name not in current),
            retyped=tuple(
                name
                for name, dtype in current.items()
                if stored.get(name, dtype) != dtype
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


@dataclass(frozen=True)
class FactRun:
    """Result of a fact load: its run number, watermark (`cutoff`) and per-file counts of skipped late trips."""

    load_run: int
    cutoff: datetime | None = None
    skipped_by_file: dict[int, int] = field(default_factory=dict)
    drift: SchemaDrift = SchemaDrift()

    @property
    def skipped_trips(self) -> int:
        return sum(self.skipped_by_file.values())


def prepare_fact_rows(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Build fact rows from the valid trips in `raw`, partitioned to write few files without another shuffle."""
    return fact_trips(
        filter_valid_trips(repartition_by_pickup_time(raw), warehouse.rules)
    )


def rebuild_fact(warehouse: Warehouse, raw: DataFrame) -> FactRun:
    """Run a full refresh: overwrite the fact table with all valid trips in `raw`, with no watermark."""
    with warehouse.progress.update() as progress:
        progress.mark_stale_from()
        progress.skipped_trips.clear()
    warehouse.fact.overwrite(
        prepare_fact_rows(warehouse, raw).withColumn("load_run", lit(1))
    )
    return FactRun(load_run=1)


def append_fact(
    warehouse: Warehouse, raw: DataFrame, file_keys: Collection[int] | None = None
) -> FactRun:
    """Atomically append the valid trips in `raw` picked up after the watermark (the latest stored pickup).

    Late-arriving trips are skipped and counted; use `rebuild_fact` or `merge_files` to load them.
    Pass the `file_keys` of `raw` to avoid scanning other files' fact rows for that count.
    """
    fact = warehouse.fact
    drift = sync_schema(warehouse)
    watermark = latest_pickup(fact)
    load_run = get_last_load_run(fact) + 1
    with warehouse.progress.update() as progress:
        progress.mark_stale_from(watermark.date() if watermark else date.min)

    valid = filter_valid_trips(raw, warehouse.rules)
    is_new = (
        col("pickup_datetime") > timestamp_ntz_literal(watermark)
        if watermark
        else lit(True)
    )
    stored = read_files(fact, file_keys)
    _, skipped_by_file = run_concurrently(
        warehouse.spark,
        lambda: fact.add_partition(
            load_run, prepare_fact_rows(warehouse, raw.filter(is_new))
        ),
        lambda: count_missing_trips(valid.filter(~is_new), stored) if watermark else {},
    )
    run = FactRun(load_run, watermark, skipped_by_file, drift)
    level = logging.WARNING if run.skipped_trips else logging.INFO
    log.log(
        level,
        "Load run %d skipped %d new trips at or before %s",
        load_run,
        run.skipped_trips,
        watermark,
    )
    return run


def sync_schema(warehouse: Warehouse) -> SchemaDrift:
    """Migrate the fact table to the current schema if it has drifted, so readers see a single schema.

    Added columns are null in existing rows. The previous table is retained as a backup next to the new one,
    because it holds the only copy of the removed columns.
    """
    recover_fact(warehouse)
    fact = warehouse.fact
    stored_types = fact.stored_types() or FACT_TYPES
    drift = SchemaDrift.between(stored_types, FACT_TYPES)
    if drift:
        partition_types = [
            (name, dtype)
            for name, dtype in fact.read().dtypes
            if name in fact.partition_by
        ]
        old_schema = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in [*stored_types.items(), *partition_types]
        )
        values = {name: lit(None) for name in drift.added} | {
            name: col(name) for name in drift.retyped
        }
        casts = {name: value.cast(FACT_TYPES[name]) for name, value in values.items()}
        backup = fact.folder / f"{fact.name}_until_{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        with warehouse.progress.update() as progress:
            progress.fact_backup = backup.name
        fact.migrate(replace(fact, schema=old_schema).read().withColumns(casts), backup)
        with warehouse.progress.update() as progress:
            progress.fact_backup = None
        log.warning(
            "Rewrote the fact for %s; the earlier table is kept at %s",
            drift,
            backup.uri,
        )
    return drift


def recover_fact(warehouse: Warehouse) -> None:
    """Restore the fact table from its backup if an interrupted schema migration left it missing."""
    if backup_name := warehouse.progress.read().fact_backup:
        fact = warehouse.fact
        if not fact.location.exists():
            (fact.folder / backup_name).rename(fact.location)
            log.warning(
                "Restored the fact from %s, where a stopped change of columns had left it",
                backup_name,
            )
        with warehouse.progress.update() as progress:
            progress.fact_backup = None


def get_last_load_run(fact: Table) -> int:
    """Return the latest load run number, or 0 if there is none."""
    return max(
        (int(partition["load_run"]) for partition in fact.partitions(depth=1)),
        default=0,
    )


def latest_pickup(fact: Table) -> datetime | None:
    """Return the latest stored pickup time across fleets, scanning only the latest non-empty pickup month."""
    partitions = fact.partitions()
    for month in sorted(
        {partition["pickup_month"] for partition in partitions}, reverse=True
    ):
        trips = fact.read_partitions(
            partition for partition in partitions if partition["pickup_month"] == month
        )
        if max_pickup := trips.agg(F.max("pickup_datetime")).first()[0]:
            return max_pickup
    return None


def count_missing_trips(valid: DataFrame, stored: DataFrame) -> dict[int, int]:
    """Count the distinct valid trips missing from the stored fact rows, per file."""
    source_keys = valid.select(
        *RIDE_KEY_COLUMNS, file_key().alias("file_key"), lit(False).alias("is_stored")
    )
    counts = (
        source_keys.union(stored.select(*RIDE_KEY_COLUMNS, "file_key", lit(True)))
        .groupBy(*RIDE_KEY_COLUMNS, "file_key")
        .agg(bool_or("is_stored").alias("is_stored"))
        .filter("NOT is_stored")
        .groupBy("file_key")
        .count()
    )
    return dict(collect_bounded(counts, "trip files"))
