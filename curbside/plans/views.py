"""Expose the warehouse tables as lazy views for ad hoc queries, without materializing them."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from curbside.fleets import FLEETS, Fleet
from curbside.models.features import trip_features
from curbside.operators import quality
from curbside.operators.dimensions import build_dim_zone
from curbside.operators.fact import fact_trips
from curbside.operators.marts import as_mart_rows
from curbside.operators.staging import staged_trips
from curbside.sources.dataset import Dataset


class TripViews:
    """Views over a folder of input tables. Spark applies column pruning and predicate pushdown to each query."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        fleets: Sequence[Fleet] = FLEETS,
        rules: quality.QualityRules = quality.DEFAULT_RULES,
    ) -> None:
        self.dataset = Dataset(spark, data_dir)
        self.fleets = fleets
        self.rules = rules

    @cached_property
    def raw(self) -> DataFrame:
        return self.dataset.raw(self.fleets)

    @cached_property
    def staged(self) -> DataFrame:
        return staged_trips(self.raw)

    @cached_property
    def flagged(self) -> DataFrame:
        return quality.flagged_trips(self.raw, self.rules)

    @cached_property
    def valid(self) -> DataFrame:
        return quality.filter_valid_trips(self.raw, self.rules)

    @cached_property
    def rejected(self) -> DataFrame:
        return quality.filter_rejected_trips(self.flagged)

    @cached_property
    def quality_counts(self) -> DataFrame:
        return quality.quality_counts(self.flagged)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_trips(self.valid)

    @cached_property
    def mart_rows(self) -> DataFrame:
        """A view of the fact rows that can be used in place of the daily or hourly mart."""
        return as_mart_rows(self.fact)

    @cached_property
    def zones(self) -> DataFrame:
        return build_dim_zone(self.dataset.zone_lookup())

    @cached_property
    def features(self) -> DataFrame:
        return trip_features(self.fact, self.zones)
