"""Conjugate gradient solver for sparse, symmetric positive definite linear systems.

A system consists of ``coefficients`` (``term``, ``other``, ``weight``) and ``targets`` (``term``,
``target``). The solver uses a Jacobi (diagonal) preconditioner and iterates until the residual
is negligible.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import union_all
from paintflow.session import get_setting
from paintflow.sources.scratch import materialize

# Convergence threshold for the squared residual norm, relative to that of the targets.
_TOLERANCE = 1e-24


def solve(
    coefficients: DataFrame, targets: DataFrame, max_steps: int = 1_000
) -> DataFrame:
    """Solve for the ``value`` of each ``term``, raising an error if the solver does not converge.

    The coefficients are counted first, and a small system is solved in a single task. A larger one
    runs the same iterations as distributed joins, without ever collecting a vector.
    """
    coefficients = materialize(coefficients)
    if coefficients.count() > get_setting(
        targets.sparkSession, "spark.paintflow.maxLocalCoefficients"
    ):
        return _solve_by_joins(coefficients, targets, max_steps)

    def solve_in_memory(system: pd.DataFrame) -> pd.DataFrame:
        system = system.sort_values(["term", "other"])
        rhs = system[system["other"].isna()]
        entries = system[system["other"].notna()]
        rows, columns = (
            pd.Index(rhs["term"]).get_indexer(entries[name])
            for name in ("term", "other")
        )
        weights = entries["weight"].to_numpy()
        residual = rhs["target"].to_numpy()
        diagonal = weights[rows == columns]
        solution = np.zeros(len(rhs))
        direction = residual / diagonal
        sq_norm = initial_sq_norm = (residual * direction).sum()
        for _ in range(max_steps):
            if sq_norm <= _TOLERANCE * initial_sq_norm:
                return pd.DataFrame({"term": rhs["term"], "value": solution})
            matvec = np.bincount(rows, weights * direction[columns])
            step_size = sq_norm / (direction * matvec).sum()
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            sq_norm, prev_sq_norm = (residual**2 / diagonal).sum(), sq_norm
            direction = residual / diagonal + sq_norm / prev_sq_norm * direction
        raise ArithmeticError(f"no convergence in {max_steps} steps")

    single_group = union_all([coefficients, targets]).groupBy()
    return single_group.applyInPandas(solve_in_memory, "term string, value double")


def _solve_by_joins(
    coefficients: DataFrame, targets: DataFrame, max_steps: int
) -> DataFrame:
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioned = residual / F.col("diagonal")
    diagonal = coefficients.where("term = other").select(
        "term", F.col("weight").alias("diagonal")
    )
    initial_state = targets.withColumnRenamed("target", "residual").join(
        diagonal, "term"
    )
    state = materialize(
        initial_state.withColumns({"value": F.lit(0.0), "direction": preconditioned})
    )
    sq_norm = initial_sq_norm = state.agg(F.sum(residual * preconditioned)).first()[0]
    for _ in range(max_steps):
        if sq_norm <= _TOLERANCE * initial_sq_norm:
            return state.select("term", "value")
        direction_df = state.select(F.col("term").alias("other"), direction)
        entries_by_term = lookup_join(
            coefficients, direction_df, "other", "term", "inner"
        ).groupBy("term")
        matvec_df = entries_by_term.agg(
            F.sum(F.col("weight") * direction).alias("image")
        )
        state = materialize(state.join(matvec_df, "term"))
        step_size = sq_norm / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "value": F.col("value") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = state.withColumns(updates).drop("image")
        sq_norm, prev_sq_norm = (
            state.agg(F.sum(residual * preconditioned)).first()[0],
            sq_norm,
        )
        state = state.withColumn(
            "direction", preconditioned + sq_norm / prev_sq_norm * direction
        )
    raise ArithmeticError(f"no convergence in {max_steps} steps")
