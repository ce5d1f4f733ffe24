"""Plain Parquet tables with explicit schemas and retry-safe write operations."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from curbside.execution import collect_bounded
from curbside.sources.filesystem import Location
from curbside.sources.scratch import COMPRESSION

# A partition spec with values as they appear in directory names, such as {"pickup_month": "2025-03-01"}.
Partition = Mapping[str, str]


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files that any Spark reader can open. Assumes a single writer at a time.

    `schema` includes the partition columns, which are numbers or dates. With `rebalance`, rows are
    shuffled before a write so that each partition gets a few well-sized files rather than one per
    task, while large partitions are still split across tasks. The shuffle is unnecessary for rows
    already clustered by source file or time range.
    """

    folder: Location
    name: str
    schema: str
    partition_by: Sequence[str] = ()
    rebalance: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def location(self) -> Location:
        return self.folder / self.name

    @property
    def data_columns(self) -> list[str]:
        """The columns stored in the data files, which excludes the partition columns."""
        return [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in self.partition_by
        ]

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        paths = [self.location.pattern] if self.location.exists() else []
        return self.spark.read.schema(self.schema).parquet(*paths)

    def content(self) -> DataFrame:
        """Read the table's user-facing columns, dropping the partition columns."""
        return self.read().drop(*self.partition_by)

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given existing partitions without listing files in the others."""
        paths = [self._locate(partition).pattern for partition in partitions]
        reader = self.spark.read.schema(self.schema)
        return (
            reader.option("basePath", self.location.uri).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def read_existing(self, requested: Iterable[Partition]) -> DataFrame:
        """Read the partitions matching `requested` on the first partition column, skipping missing ones."""
        column = self.partition_by[0]
        values = {partition[column] for partition in requested}
        return self.read_partitions(
            partition
            for partition in self.partitions(depth=1)
            if partition[column] in values
        )

    def partitions(self, depth: int | None = None) -> list[Partition]:
        """List partitions from directory names alone, up to `depth` partition columns deep."""
        return list(self._partitions_below({}, depth or len(self.partition_by)))

    def stored_types(self) -> dict[str, str] | None:
        """Return the column types in the data files, ignoring the declared schema, or None if there is no data."""
        for partition in self._partitions_below({}, len(self.partition_by)):
            if self._locate(partition).any_entry():
                return dict(
                    self.spark.read.parquet(self._locate(partition).pattern).dtypes
                )
        return None

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        writer = self._writer(rows, self.partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.location.uri, mode="overwrite")

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Replace only the partitions present in `rows`, using dynamic partition overwrite.

        Spark commits the partitions only after every task has succeeded, so a failed write changes
        nothing and `rows` may be derived from this same table.
        """
        writer = self._writer(rows, self.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.location.uri, mode="overwrite")

    def replace_where(
        self, rows: DataFrame, predicate: Callable[[Partition], bool]
    ) -> None:
        """Replace the partitions matching `predicate` with `rows`, truncating any that receive no rows."""
        old_files = [
            (part, self._locate(part).any_entry())
            for part in self.partitions()
            if predicate(part)
        ]
        self.overwrite_partitions(rows)
        # File names are unique per write, so a partition that still has an old file received no rows.
        for partition, old_file in old_files:
            if old_file and old_file.exists():
                self._empty(partition)

    def add_partition(self, value: int, rows: DataFrame) -> None:
        """Write `rows` under a new value of the first partition column, committing with a single rename."""
        first_column, *remaining_columns = self.partition_by
        with self.location.draft() as temp_path:
            self._writer(rows, remaining_columns).parquet(temp_path.uri)
            temp_path.rename(self._locate({first_column: str(value)}))

    def has_partition(self, value: int) -> bool:
        """Return whether `add_partition` has completed for this value."""
        return self._locate({self.partition_by[0]: str(value)}).exists()

    def migrate(self, rows: DataFrame, backup: Location) -> None:
        """Replace the entire table with a rewritten copy, moving the previous version to `backup`."""
        with self.folder.draft() as temp_path:
            self._writer(rows, self.partition_by).parquet(temp_path.uri)
            self.location.rename(backup)
            try:
                temp_path.rename(self.location)
            except Exception:
                backup.rename(self.location)
                raise

    def _writer(self, rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
        rows = rows.select(*self.data_columns, *partition_by)
        if self.rebalance:
            rows = rows.hint("rebalance", *partition_by)
        return rows.write.option("compression", COMPRESSION).partitionBy(*partition_by)

    def _empty(self, partition: Partition) -> None:
        partition_spec = ", ".join(
            f"{name} = '{value}'" for name, value in partition.items()
        )
        self.spark.sql(
            f"INSERT OVERWRITE {{stored}} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
            stored=self.read(),
            nothing=self.read_partitions([]).drop(*partition),
        )

    def _locate(self, partition: Partition) -> Location:
        return self.location / "/".join(
            f"{name}={value}" for name, value in partition.items()
        )

    def _partitions_below(self, parent: Partition, depth: int) -> Iterator[Partition]:
        if len(parent) == depth:
            yield parent
            return
        for entry in self._locate(parent).list_names():
            column, _, value = entry.partition("=")
            if column == self.partition_by[len(parent)]:
                yield from self._partitions_below({**parent, column: value}, depth)


def get_partitions(rows: DataFrame, columns: Sequence[str]) -> list[Partition]:
    """Return the distinct partitions that `rows` would be written to."""
    partition_rows = collect_bounded(rows.select(*columns).distinct(), "partitions")
    return [{column: str(row[column]) for column in columns} for row in partition_rows]


def publish(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or overwrite the table `name` in `folder` with `rows`, then read it back."""
    table = Table(
        Location(rows.sparkSession, folder), name, rows.schema.toNullable().toDDL()
    )
    table.overwrite(rows)
    return table.read()
