"""Small linear systems solved row by row, for fitting one model per group without leaving the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    element_at,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of doubles."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def solve_positive_definite(augmented: Column) -> Column:
    """Solve `A x = b`, given the rows of `[A | b]` as an array of arrays.

    Uses Gauss-Jordan elimination, which needs no pivoting when A is positive definite.
    """

    def eliminate_column(matrix: Column, k: Column) -> Column:
        def reduce_row(row: Column, i: Column) -> Column:
            scaled = transform(row, lambda x: x / row[k])
            eliminated = zip_with(
                row, matrix[k], lambda x, pivot: x - row[k] * pivot / matrix[k][k]
            )
            return when(i == k, scaled).otherwise(eliminated)

        return transform(matrix, reduce_row)

    reduced_matrix = aggregate(
        sequence(lit(0), size(augmented) - 1), augmented, eliminate_column
    )
    return transform(reduced_matrix, lambda row: element_at(row, -1))
