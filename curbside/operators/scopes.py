"""Trip filtering and sampling for analyses."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from curbside.fleets import CARD_PAYMENT
from curbside.operators.fact import RIDE_KEY_COLUMNS


@dataclass(frozen=True)
class Period:
    """An inclusive range of pickup dates."""

    first: date
    last: date

    @classmethod
    def of_year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


REPORTING_YEAR = Period.of_year(2025)


def filter_trips(
    df: DataFrame,
    period: Period = REPORTING_YEAR,
    fleet: str | None = None,
    card_only: bool = False,
) -> DataFrame:
    """Filter fact or mart rows to a period and, optionally, to one fleet or to card payments.

    If `pickup_month` is present it is filtered too, which enables partition pruning on stored tables.
    """
    predicate = col("pickup_date").between(period.first, period.last)
    if "pickup_month" in df.columns:
        predicate &= col("pickup_month").between(
            period.first.replace(day=1), period.last
        )
    if fleet is not None:
        predicate &= col("taxi_type") == fleet
    if card_only:
        predicate &= col("payment_type") == CARD_PAYMENT
    return df.filter(predicate)


def sample_trips(
    fact_df: DataFrame, fraction: float = 0.03, seed: int = 42
) -> DataFrame:
    """Sample each trip with probability `fraction`.

    Sampling uses a hash of the trip key, so it is deterministic regardless of row order, partitioning
    or task retries, and Spark can push it below the deduplication shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "file_key", *RIDE_KEY_COLUMNS), 32
    )
    return fact_df.filter(sample_hash < round(fraction * 2**32))
