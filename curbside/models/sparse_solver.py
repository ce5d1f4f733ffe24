"""Conjugate gradient solver for sparse linear systems stored as DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from curbside.errors import CurbsideError
from curbside.sources.scratch import materialize


def solve_conjugate_gradient(
    matrix: DataFrame,
    equations: DataFrame,
    tolerance: float = 1e-13,
    max_steps: int = 1_000,
) -> DataFrame:
    """Solve `A x = b` for a positive definite A and return `equations` with the solution in column `x`.

    `matrix` holds each nonzero `entry` of A, indexed by (`term`, `other_term`). `equations` has one row per
    `term` with A's `diagonal` and the initial `residual` at x = 0, which equals b.

    Uses the Chronopoulos-Gear (1989) variant with Jacobi preconditioning, so each iteration needs one
    matrix-vector product, one materialized table and one aggregation of two sums. Stops when the
    preconditioned residual norm falls to `tolerance` times its initial value.
    """
    preconditioned = col("residual") / col("diagonal")
    state = equations.withColumns(
        dict.fromkeys(["x", "direction", "direction_image"], lit(0.0))
    )
    sq_norms, alpha = [], 1.0
    for _ in range(max_steps):
        vector = state.select(
            col("term").alias("other_term"), preconditioned.alias("factor")
        )
        matvec = (
            matrix.join(vector, "other_term")
            .groupBy("term")
            .agg(expr("sum(entry * factor) AS image"))
        )
        state = materialize(state.drop("image").join(matvec, "term"), "solver-step")
        sq_norm, curvature = state.agg(
            F.sum(preconditioned * col("residual")),
            F.sum(preconditioned * col("image")),
        ).first()
        if not sq_norm or (sq_norms and sq_norm <= tolerance**2 * sq_norms[0]):
            return state.select(*equations.columns, "x")

        beta = sq_norm / sq_norms[-1] if sq_norms else 0.0
        alpha = sq_norm / (curvature - beta * sq_norm / alpha)
        sq_norms.append(sq_norm)
        direction = preconditioned + beta * col("direction")
        direction_matvec = col("image") + beta * col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "x": col("x") + alpha * direction,
                "residual": col("residual") - alpha * direction_matvec,
            }
        )
    raise CurbsideError(f"The linear system was not solved in {max_steps:,} steps")
