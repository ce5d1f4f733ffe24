"""Data checks. Each can list its violations, and a list of them can be counted in one query."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from curbside.execution import union_all
from curbside.sources.scratch import materialize


def find_null_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row once for every one of `columns` that is null in it, which `column_name` names."""
    lacking = array_compact(array(*(when(isnull(name), name) for name in columns)))
    any_null = " OR ".join(f"`{name}` IS NULL" for name in columns)
    return rows.filter(any_null).select(explode(lacking).alias("column_name"), "*")


def find_duplicate_values(
    rows: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """The non-null values of a column that occur more than once in a group of `by`, with their `row_count`.

    Texts are first counted by their 8-byte hashes, in a job that runs at once. Only those whose hash
    repeats are then shuffled and compared in full, so the answer is exact.
    """
    values = rows.filter(isnotnull(column)).select(*by, column)
    if isinstance(values.schema[-1].dataType, StringType):
        values = _filter_duplicate_hashes(values)
    return (
        values.groupBy(*by, column)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_unaccepted_values(
    rows: DataFrame, accepted: Mapping[str, Sequence[Any]], by: Sequence[str] = ()
) -> DataFrame:
    """Count the non-null values that lie outside their column's list, checking all columns in one scan."""
    bad_values = {
        name: _unaccepted_value(name, values).cast("string")
        for name, values in accepted.items()
    }
    findings = [
        struct(lit(name).alias("column_name"), bad.alias("bad_value"))
        for name, bad in bad_values.items()
    ]
    return (
        rows.filter(coalesce(*bad_values.values()).isNotNull())
        .select(*by, inline(array(*findings)))
        .filter("bad_value IS NOT NULL")
        .groupBy(*by, "column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def find_orphan_rows(
    rows: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """The rows whose non-null `column` matches no row of `parent`."""
    keys = parent.select(col(parent_column).alias(column))
    return rows.filter(isnotnull(column)).join(keys, column, "left_anti")


def find_missing_dates(
    days: DataFrame, series: Sequence[str], day_column: str = "pickup_date"
) -> DataFrame:
    """The dates missing between the first and the last day of each series.

    `days` has one row per series and day, so a series is never longer than the calendar.
    """
    following = lead(day_column).over(Window.partitionBy(*series).orderBy(day_column))
    between = sequence(date_add(day_column, 1), date_sub("following", 1))
    return (
        days.withColumn("following", following)
        .filter(datediff("following", day_column) > 1)
        .select(*series, explode(between).alias("missing_date"))
    )


@dataclass(frozen=True)
class Check:
    """A declared expectation about one column of a named relation."""

    name: ClassVar[str]
    relation: str
    column: str


@dataclass(frozen=True)
class NotNull(Check):
    """Fails once per null row."""

    name = "not_null"

    def failures(self) -> Column:
        return count_if(isnull(self.column))


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails once per distinct non-null value outside `values`."""

    name = "accepted_values"
    values: tuple[Any, ...]

    def failures(self) -> Column:
        return count_distinct(_unaccepted_value(self.column, self.values))


@dataclass(frozen=True)
class Unique(Check):
    """Fails once per non-null value that repeats."""

    name = "unique"


@dataclass(frozen=True)
class Relationship(Check):
    """Fails once per row whose non-null value is missing from the parent relation."""

    name = "relationships"
    parent: str
    parent_column: str


def count_failures(
    checks: Sequence[Check], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """One row per check, passing or not. Checks that look at single rows share a scan of their relation."""
    shared_scans: dict[str, dict[Check, Column]] = {}
    results = []
    for check in checks:
        rows = relations[check.relation]
        match check:
            case NotNull() | AcceptedValues():
                shared_scans.setdefault(check.relation, {})[check] = check.failures()
            case Unique():
                results.append(
                    _aggregate_failure_counts(
                        find_duplicate_values(rows, check.column), {check: F.count("*")}
                    )
                )
            case Relationship():
                per_value = rows.groupBy(check.column).count()
                unmatched = find_orphan_rows(
                    per_value,
                    check.column,
                    relations[check.parent],
                    check.parent_column,
                )
                results.append(
                    _aggregate_failure_counts(
                        unmatched, {check: coalesce(F.sum("count"), lit(0))}
                    )
                )
            case _:
                raise TypeError(f"Unknown kind of check: {check!r}")
    results += [
        _aggregate_failure_counts(relations[name], counts)
        for name, counts in shared_scans.items()
    ]
    return union_all(results).withColumn("passed", col("failures") == 0)


def _filter_duplicate_hashes(rows: DataFrame) -> DataFrame:
    hashed = rows.withColumn("_hash", xxhash64("*"))
    repeated = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").drop("count"),
        "repeated-hashes",
    )
    return (
        rows.limit(0)
        if repeated.isEmpty()
        else hashed.join(repeated, "_hash", "left_semi").drop("_hash")
    )


def _unaccepted_value(column: str, values: Sequence[Any]) -> Column:
    return when(~col(column).isin(*values), col(column))


def _aggregate_failure_counts(
    rows: DataFrame, counts: Mapping[Check, Column]
) -> DataFrame:
    results = [
        struct(
            lit(check.relation).alias("relation_name"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            count.alias("failures"),
        )
        for check, count in counts.items()
    ]
    return rows.agg(array(*results).alias("results")).select(inline("results"))
