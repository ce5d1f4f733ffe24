"""Source, trigger and checkpoint handling shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbside.execution import union_all
from curbside.fleets import FLEETS, Fleet
from curbside.operators.quality import DEFAULT_RULES, QualityRules, filter_valid_trips
from curbside.operators.staging import normalize_raw_trips
from curbside.sources.dataset import Dataset
from curbside.sources.filesystem import Location

_POLL_SECONDS = 5


@dataclass(frozen=True)
class StreamSettings:
    """Trigger interval, batch size limit and data quality rules for a streaming job.

    Without an `interval`, such as '1 minute', the job processes all available data and then stops.
    """

    interval: str | None = None
    max_files_per_batch: int = 10_000
    rules: QualityRules = DEFAULT_RULES


class TripStream(ABC):
    """Base class for jobs that stream a dataset's trips and write tables and checkpoints to a directory.

    A job restarted on the same directory resumes from its checkpoints.
    """

    def __init__(
        self, dataset: Dataset, folder: str, settings: StreamSettings | None = None
    ) -> None:
        self.dataset = dataset
        self.folder = Location(dataset.spark, folder)
        self.settings = settings or StreamSettings()

    def start(self) -> list[StreamingQuery]:
        """Start the job's streaming queries in the background."""
        interval = self.settings.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", (self.folder / "checkpoints" / name).uri)
            .start()
            for name, writer in self._writers().items()
        ]

    def run(self) -> Self:
        """Run until all available input is processed or, with an interval, until a query fails or all are stopped."""
        queries = self.start()
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self

    @abstractmethod
    def _writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def _raw(self, fleets: Sequence[Fleet] = FLEETS) -> DataFrame:
        max_files = self.settings.max_files_per_batch
        return union_all(
            normalize_raw_trips(self.dataset.trip_stream(fleet, max_files), fleet)
            for fleet in fleets
        )

    def _valid(self, fleets: Sequence[Fleet] = FLEETS) -> DataFrame:
        return filter_valid_trips(self._raw(fleets), self.settings.rules)
