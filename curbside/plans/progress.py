"""Track a warehouse's pending work in a write-ahead log.

A job records the downstream work a change requires before making the change, and clears it once done.
After an interruption, the next job can resume the pending work without a full rescan.
"""

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from curbside.sources.filesystem import Location


@dataclass
class Progress:
    """Pipeline checkpoint state. Files are identified by `file_key` and dates are ISO strings."""

    files_awaiting_fact: set[int] = field(default_factory=set)
    files_awaiting_audit: set[int] = field(default_factory=set)
    # Files whose raw rows were overwritten. Appending cannot correct their trips; only a merge or a rebuild can.
    files_awaiting_merge: set[int] = field(default_factory=set)
    # Name of the fact table backup while a schema migration is in progress.
    fact_backup: str | None = None
    # The aggregate marts are stale for these pickup dates and for all dates on or after `stale_from`.
    stale_dates: set[str] = field(default_factory=set)
    stale_from: str | None = None
    # Per-file counts of valid trips that are in the raw tables but not in the fact table.
    skipped_trips: dict[int, int] = field(default_factory=dict)
    # The last load run before each unfinished monthly run began, and the audit record of each completed one.
    started_months: dict[str, int] = field(default_factory=dict)
    completed_months: dict[str, dict[str, Any]] = field(default_factory=dict)

    def mark_stale_from(self, start_date: date = date.min) -> None:
        """Mark the marts as stale from the given pickup date onward (all dates by default)."""
        self.stale_from = min(
            start_date.isoformat(), self.stale_from or date.max.isoformat()
        )

    def has_stale_dates_in(self, month_start: str) -> bool:
        """Return whether the month beginning on `month_start` has any stale dates."""
        month = _month(month_start)
        return month in map(_month, self.stale_dates) or bool(
            self.stale_from and month >= _month(self.stale_from)
        )

    def mark_in_fact(self, file_keys: set[int], skipped_trips: dict[int, int]) -> None:
        """Mark files as loaded into the fact table and queue them for the audit tables."""
        self.files_awaiting_fact -= file_keys
        self.files_awaiting_audit |= file_keys
        self.count_skipped(file_keys, skipped_trips)

    def count_skipped(self, file_keys: set[int], skipped_trips: dict[int, int]) -> None:
        """Replace the skipped trip counts for the given files."""
        other_counts = {
            key: count
            for key, count in self.skipped_trips.items()
            if key not in file_keys
        }
        self.skipped_trips = other_counts | skipped_trips

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=sorted, indent=1)

    @classmethod
    def from_json(cls, text: str) -> "Progress":
        fields = {
            name: set(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        fields["skipped_trips"] = {
            int(key): count for key, count in fields["skipped_trips"].items()
        }
        return cls(**fields)


class ProgressLog:
    """Versioned JSON snapshots in a folder, each committed atomically by a rename. The highest version is current."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._lock = threading.Lock()

    def read(self) -> Progress:
        return self._read(self._latest_number())

    @contextmanager
    def update(self) -> Iterator[Progress]:
        """Yield the current progress for editing and commit it if the block succeeds."""
        with self._lock:
            version = self._latest_number()
            progress = self._read(version)
            yield progress
            with self._folder.draft() as temp_file:
                temp_file.write_text(progress.to_json())
                temp_file.rename(self._snapshot(version + 1))

    def _read(self, version: int) -> Progress:
        return (
            Progress.from_json(self._snapshot(version).read_text())
            if version
            else Progress()
        )

    def _latest_number(self) -> int:
        stems = (name.removesuffix(".json") for name in self._folder.list_names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def _snapshot(self, version: int) -> Location:
        return self._folder / f"{version:08d}.json"


def _month(day: str) -> str:
    return day.rpartition("-")[0]
