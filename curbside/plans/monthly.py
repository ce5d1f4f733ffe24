"""Run the scheduled monthly pipeline, or backfill it over a range of months."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from enum import Enum, auto
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from curbside.errors import MissingMonthError, SourceSchemaError
from curbside.execution import run_concurrently, create_local_dataframe, with_retries
from curbside.fleets import FLEETS
from curbside.functions.calendar import month_range
from curbside.operators.quality import filter_valid_trips
from curbside.plans.checks import CheckReport, check_warehouse
from curbside.plans.fact_table import (
    append_fact,
    get_last_load_run,
    latest_pickup,
    recover_fact,
    count_missing_trips,
)
from curbside.plans.loading import (
    FileSelection,
    TripFile,
    get_file_names,
    list_files,
    load_files,
    select_files,
)
from curbside.plans.publishing import refresh_downstream_tables, load_zones
from curbside.plans.warehouse import Warehouse, read_files
from curbside.sources.landing import Landing

log = logging.getLogger(__name__)

BUILT = "built"
MISSING_FILE = "missing_file"
REFUSED = "refused"

_AUDIT_SCHEMA = """run_month string, status string, raw_rows bigint, appended_trips bigint,
    fact_rows bigint, skipped_trips bigint, latest_pickup timestamp_ntz"""


class Step(Enum):
    """The points in a monthly run at which data has been persisted."""

    RAW_LOADED = auto()
    FACT_EXTENDED = auto()
    # All table writes are complete; only the audit record remains to be saved.
    FINISHED = auto()


# Callback invoked after each step of each month. It may raise to abort the job at that step.
StepListener = Callable[[str, Step], None]


@dataclass(frozen=True)
class MonthAudit:
    """Load metrics for a monthly run and the resulting fact table state. `skipped_trips` is cumulative.

    If the month was not built, `check_failures` is None and `problems` gives the reason.
    """

    run_month: str
    status: str
    raw_rows: int
    appended_trips: int
    fact_rows: int
    skipped_trips: int
    latest_pickup: datetime | None
    check_failures: int | None = 0
    problems: str = ""

    def raise_unless_built(self) -> None:
        if self.status != BUILT:
            error_class = (
                SourceSchemaError if self.status == REFUSED else MissingMonthError
            )
            raise error_class(
                f"Nothing was published for {self.run_month}: {self.problems}"
            )

    def to_record(self) -> dict[str, Any]:
        return asdict(self) | {
            "latest_pickup": self.latest_pickup and self.latest_pickup.isoformat()
        }

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> "MonthAudit":
        pickup_iso = record["latest_pickup"]
        return cls(
            **record
            | {"latest_pickup": pickup_iso and datetime.fromisoformat(pickup_iso)}
        )


@dataclass(frozen=True)
class RunReport:
    """A job's monthly audits and latest check results. `checks` is empty if nothing was ever published."""

    months: Sequence[MonthAudit]
    checks: CheckReport

    def raise_for_failures(self) -> None:
        """Raise if any month had a rejected file or a missing fleet, or if the latest checks found violations."""
        for audit in self.months:
            audit.raise_unless_built()
        self.checks.raise_for_failures()

    def to_frame(self, spark: SparkSession) -> DataFrame:
        columns = StructType.fromDDL(_AUDIT_SCHEMA).names
        return create_local_dataframe(
            spark,
            ([getattr(audit, name) for name in columns] for audit in self.months),
            _AUDIT_SCHEMA,
        )


def run_month(
    warehouse: Warehouse,
    landing: Landing,
    zone_lookup: DataFrame,
    month: str,
    accept_empty_files: bool = False,
) -> RunReport:
    """Load the zones and one month of both fleets, append to the fact table, refresh downstream tables and run checks.

    Apart from the checks, the cost scales with the month's data rather than the warehouse size. If a file is
    missing a column or a fleet has no rows, the run fails without changing any published table. Set
    `accept_empty_files` to allow files with no rows. Runs are idempotent.
    """
    runner = _MonthlyRunner(warehouse, landing, zone_lookup, accept_empty_files)
    audit = runner.run(month)
    audit.raise_unless_built()
    return RunReport([audit], runner.latest_checks())


def backfill(
    warehouse: Warehouse,
    landing: Landing,
    zone_lookup: DataFrame,
    first_month: str,
    last_month: str,
    on_step: StepListener | None = None,
    accept_empty_files: bool = False,
) -> RunReport:
    """Run the full monthly pipeline for each month in the range, in order, continuing past failed months.

    A built month is recorded only after it is published and checked. Recorded months are skipped
    unless they failed and their files have since been fixed.
    """
    runner = _MonthlyRunner(
        warehouse, landing, zone_lookup, accept_empty_files, on_step
    )
    audits = [
        runner.settled(month) or runner.run(month)
        for month in month_range(first_month, last_month)
    ]
    return RunReport(audits, runner.latest_checks())


@dataclass
class _MonthlyRunner:
    """Runs monthly loads against a cached landing area listing. Steps are idempotent and retried up to twice."""

    warehouse: Warehouse
    landing: Landing
    zone_lookup: DataFrame
    accept_empty_files: bool
    on_step: StepListener | None = None
    checks: CheckReport | None = None

    def settled(self, month: str) -> MonthAudit | None:
        """Return the month's recorded audit, or None if there is none or the month failed but can now be built."""
        record = self.warehouse.progress.read().completed_months.get(month)
        if record and (
            record["status"] == BUILT
            or self._problems(select_files(self._files, month=month))
        ):
            return MonthAudit.from_record(record)
        return None

    def run(self, month: str) -> MonthAudit:
        """Load the month's valid files and, if there are no validation errors, publish all pending data."""
        warehouse = self.warehouse
        recover_fact(warehouse)
        with warehouse.progress.update() as progress:
            previous_load_run = progress.started_months.setdefault(
                month, get_last_load_run(warehouse.fact)
            )

        selection = select_files(self._files, month=month)
        problems, _ = self._steps(
            lambda: self._problems(selection),
            lambda: load_files(warehouse, self.landing, selection.accepted),
        )
        self._reached(month, Step.RAW_LOADED)
        if problems:
            log.error("Nothing is published for %s: %s", month, "; ".join(problems))
            with_retries(self._count_waiting_trips)
        else:
            self._publish(month)

        loaded = warehouse.raw_rows({file.file_key for file in selection.accepted})
        check_failures, raw_rows, (appended, fact_rows), max_pickup = self._steps(
            lambda: None if problems else self._check().failures,
            loaded.count,
            warehouse.fact.read()
            .agg(count_if(col("load_run") > previous_load_run), count("*"))
            .first,
            lambda: latest_pickup(warehouse.fact),
        )
        self._reached(month, Step.FINISHED)
        with warehouse.progress.update() as progress:
            status = (
                REFUSED if selection.refused else MISSING_FILE if problems else BUILT
            )
            skipped = sum(progress.skipped_trips.values())
            audit = MonthAudit(
                month,
                status,
                raw_rows,
                appended,
                fact_rows,
                skipped,
                max_pickup,
                check_failures,
                "; ".join(problems),
            )
            progress.completed_months[month] = audit.to_record()
            del progress.started_months[month]
        log.info("%s", audit)
        return audit

    def latest_checks(self) -> CheckReport:
        """Return the check results of the last built month, or run the checks if this job has built none."""
        if self.checks is None and not self.warehouse.absent_tables():
            with_retries(self._check)
        return self.checks or CheckReport([])

    def _problems(self, selection: FileSelection) -> list[str]:
        """Return the validation errors, if any, that block publishing the selected files."""
        if selection.problems or self.accept_empty_files:
            return selection.problems
        rows_by_fleet = {
            fleet.name: self.landing.read(fleet, get_file_names(selection.files, fleet))
            for fleet in FLEETS
        }
        return [
            f"No {name} rows for {selection.month}"
            for name, trips in rows_by_fleet.items()
            if trips.isEmpty()
        ]

    def _publish(self, month: str) -> None:
        warehouse = self.warehouse
        pending_keys = warehouse.progress.read().files_awaiting_fact
        with_retries(lambda: load_zones(warehouse, self.zone_lookup))
        run = with_retries(
            lambda: append_fact(
                warehouse, warehouse.raw_rows(pending_keys), pending_keys
            )
        )
        self._reached(month, Step.FACT_EXTENDED)
        with warehouse.progress.update() as progress:
            progress.mark_in_fact(pending_keys, run.skipped_by_file)
        if progress.files_awaiting_merge:
            log.warning(
                "%d reloaded files still await their correction",
                len(progress.files_awaiting_merge),
            )
        with_retries(lambda: refresh_downstream_tables(warehouse))

    def _count_waiting_trips(self) -> None:
        """Count the pending files' valid trips that are not yet in the fact table and record them as skipped."""
        warehouse = self.warehouse
        pending_keys = warehouse.progress.read().files_awaiting_fact
        valid = filter_valid_trips(warehouse.raw_rows(pending_keys), warehouse.rules)
        skipped_by_file = count_missing_trips(
            valid, read_files(warehouse.fact, pending_keys)
        )
        with warehouse.progress.update() as progress:
            progress.count_skipped(pending_keys, skipped_by_file)

    def _check(self) -> CheckReport:
        self.checks = check_warehouse(self.warehouse, self.zone_lookup)
        return self.checks

    def _steps(self, *steps: Callable[[], Any]) -> list[Any]:
        return run_concurrently(
            self.warehouse.spark,
            *(lambda step=step: with_retries(step) for step in steps),
        )

    def _reached(self, month: str, step: Step) -> None:
        if self.on_step:
            self.on_step(month, step)

    @cached_property
    def _files(self) -> list[TripFile]:
        return with_retries(lambda: list_files(self.landing))
