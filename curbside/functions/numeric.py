"""Exact arithmetic on monetary amounts, so that results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MONEY = "decimal(10,2)"
MONEY_LIMIT = 10**8
MONEY_TOTAL = "decimal(20,2)"

# Spark keeps all 18 decimal places when a value of this type is divided by a count.
_QUOTIENT = "decimal(38,18)"


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def amount_per(total: Column, count: Column) -> Column:
    """Divide a scale-2 decimal total by a count, returning a double, or null if the count is 0.

    Both operands are scaled to integers first, so equal fractions give identical doubles and compare as ties.
    """
    return try_divide((total * 100).cast("double"), count * 100)


def exact_mean(amount: Column | str) -> Column:
    """Return the mean of a scale-2 decimal as a double. Spark's `avg` would keep only six decimal places."""
    return amount_per(F.sum(amount), F.count(amount))


def percentage(part: Column, total: Column) -> Column:
    """Return `100 * part / total` as a double, or null if `total` is 0."""
    return try_divide(part * 100.0, total)


def decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide using decimal arithmetic, so that halfway values stay exact for later rounding."""
    return try_divide(numerator.cast(_QUOTIENT), denominator)
