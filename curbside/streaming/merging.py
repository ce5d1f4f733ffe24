"""Deduplicate or upsert a micro-batch against earlier batches. Both operations are idempotent on replay.

Pickup time is part of the trip key, so all duplicates of a trip fall on the same day. Tables are partitioned
by that day and by the batch that first inserted the trip. Each batch reads only the partitions for its own
days and filters out rows outside its pickup time ranges.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbside.execution import collect_bounded
from curbside.functions.calendar import timestamp_ntz_literal
from curbside.operators.fact import dedup_sort_key
from curbside.sources.scratch import COMPRESSION
from curbside.sources.table import Table, get_partitions

# Partition columns of the tables used by `unseen_trips` and `upsert_trips`.
DAY_PARTITION_COLUMNS = ("pickup_day", "batch_id")
DAY_PARTITION_SCHEMA = "pickup_day date, batch_id bigint"

# Limits the size of the predicate on existing rows. Narrower gaps are scanned, which does not affect results.
_MAX_SKIPPED_GAPS = 16


@contextmanager
def unseen_trips(ledger: Table, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
    """Yield the deduplicated trips that no earlier batch recorded, ready to be written to the ledger.

    The columns of `batch` must include `pickup_datetime`, uniquely identify a trip, and match across duplicates.
    """
    with _materialize_batch(ledger, batch.distinct(), batch_id) as materialized:
        incoming_df = materialized.rows
        existing_df = materialized.earlier_rows(ledger)
        join_condition = [
            incoming_df[name].eqNullSafe(existing_df[name]) for name in batch.columns
        ]
        with _materialize_temporarily(
            ledger, incoming_df.join(existing_df, join_condition, "left_anti")
        ) as new_df:
            yield new_df


def upsert_trips(table: Table, batch: DataFrame, batch_id: int) -> None:
    """Upsert rows with distinct `trip_id`s, keeping the lowest `dedup_sort_key` regardless of arrival order.

    New trips are appended. An existing partition is rewritten only if one of its trips is superseded.
    Trips for new days are written without rebalancing, so `batch` should be clustered by pickup time.
    """
    schema = f"{table.schema}, merged_by bigint"
    redo_log = replace(
        table,
        name=f"{table.name}_last_merge",
        schema=schema,
        partition_by=["merged_by"],
        rebalance=False,
    )
    if redo_log.has_partition(batch_id):
        table.overwrite_partitions(redo_log.read())

    with _materialize_batch(table, batch, batch_id) as materialized:
        is_existing_day = col("pickup_day").isin(materialized.stored_days(table))
        incoming_df = materialized.rows.filter(is_existing_day)
        existing_df = materialized.earlier_rows(table)
        inserts_df = incoming_df.join(existing_df, "trip_id", "left_anti").hint(
            "rebalance", *DAY_PARTITION_COLUMNS
        )
        replace(table, rebalance=False).overwrite_partitions(
            materialized.rows.filter(~is_existing_day).unionByName(inserts_df)
        )

        existing_keys_df = existing_df.select(
            "trip_id", "batch_id", dedup_sort_key().alias("stored_order")
        )
        superseding_df = (
            incoming_df.drop("batch_id")
            .join(existing_keys_df, "trip_id")
            .filter(dedup_sort_key() < col("stored_order"))
        )
        with _materialize_temporarily(
            table, superseding_df.drop("stored_order")
        ) as updates_df:
            if affected_partitions := get_partitions(updates_df, DAY_PARTITION_COLUMNS):
                unchanged_df = table.read_partitions(affected_partitions).join(
                    updates_df, "trip_id", "left_anti"
                )
                # Write the redo log first: the batch alone cannot restore a partition lost during the swap.
                redo_log.overwrite(redo_log.read_partitions([]))
                redo_log.add_partition(batch_id, unchanged_df.unionByName(updates_df))
                table.overwrite_partitions(redo_log.read())


@dataclass(frozen=True)
class _MaterializedBatch:
    """A batch's rows with partition columns, and each day's `first` and `last` pickup time, sorted by day."""

    rows: DataFrame
    batch_id: int
    spans: list[Row]

    def stored_days(self, table: Table) -> list[date]:
        """Return the days in this batch that already have a partition in the table."""
        existing_days = {
            partition["pickup_day"] for partition in table.partitions(depth=1)
        }
        return [
            span.pickup_day
            for span in self.spans
            if str(span.pickup_day) in existing_days
        ]

    def earlier_rows(self, table: Table) -> DataFrame:
        """Return rows from earlier batches that could be duplicates of rows in this batch."""
        day_partitions = [{"pickup_day": str(span.pickup_day)} for span in self.spans]
        df = table.read_existing(day_partitions).filter(col("batch_id") < self.batch_id)
        pickup = col("pickup_datetime")
        if self.spans:
            df = df.filter(
                pickup.between(
                    timestamp_ntz_literal(self.spans[0].first),
                    timestamp_ntz_literal(self.spans[-1].last),
                )
            )
        widest_gaps = sorted(
            pairwise(self.spans), key=lambda gap: gap[0].last - gap[1].first
        )[:_MAX_SKIPPED_GAPS]
        for prev_span, next_span in widest_gaps:
            df = df.filter(
                (pickup <= timestamp_ntz_literal(prev_span.last))
                | (pickup >= timestamp_ntz_literal(next_span.first))
            )
        return df


@contextmanager
def _materialize_batch(
    table: Table, batch: DataFrame, batch_id: int
) -> Iterator[_MaterializedBatch]:
    """Add partition columns and materialize the batch so that downstream joins do not recompute it."""
    batch_df = batch.selectExpr(
        "*", "cast(pickup_datetime AS date) AS pickup_day", f"{batch_id}L AS batch_id"
    )
    with _materialize_temporarily(table, batch_df) as df:
        bounds = [
            F.min("pickup_datetime").alias("first"),
            F.max("pickup_datetime").alias("last"),
        ]
        yield _MaterializedBatch(
            df,
            batch_id,
            sorted(collect_bounded(df.groupBy("pickup_day").agg(*bounds), "days")),
        )


@contextmanager
def _materialize_temporarily(beside: Table, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage rows in a directory that is deleted on exit, so long-running jobs do not leak scratch tables."""
    with beside.folder.draft() as staging_dir:
        rows.write.option("compression", COMPRESSION).parquet(staging_dir.uri)
        yield beside.spark.read.schema(rows.schema).parquet(staging_dir.pattern)
