"""Least-squares fit of two crossed factors of arbitrary cardinality."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, zeroifnull

from pitlake.operators.skew import skew_aware_join
from pitlake.sources.workspace import release, materialize_step


class _SolverSums(NamedTuple):
    """The residual's squared norm, the curvature along it, and the observations' squared norm."""

    norm: float
    bend: float
    scale: float


def fit_ridge_effects(
    cells: DataFrame, penalty: float, tolerance: float = 1e-11, max_steps: int = 500
) -> DataFrame:
    """Estimate each ``subject``'s ``effect``, with an unpenalized intercept per ``stratum``.

    ``cells`` holds the ``count`` and ``total`` of the observations for each subject and stratum.
    It is read on every iteration, so it should be materialized. The effects minimize the squared
    residuals of ``intercept + effect`` plus ``penalty`` times the squared effects.

    Eliminating the intercepts leaves a sparse linear system in the effects. It is solved with the
    Chronopoulos and Gear (1989) variant of Jacobi-preconditioned conjugate gradients, which needs
    one pass per iteration. All vectors are DataFrames; only a few sums per iteration are collected
    to the driver.
    """
    state = materialized = materialize_step(_initialize_state, cells, penalty)
    prev_norm = step_size = None
    for _ in range(max_steps):
        prev_materialized = materialized
        materialized, shift, (norm, curvature, scale) = _apply_preconditioner(
            state, cells, penalty
        )
        release(prev_materialized)
        if norm <= tolerance**2 * scale:
            return materialized.select("subject", "effect")
        centred = {
            "scaled": col("scaled") - shift,
            "image": col("image") - penalty * shift,
        }
        momentum = norm / prev_norm if prev_norm else 0.0
        step_size = (
            norm / (curvature - momentum * norm / step_size)
            if step_size
            else norm / curvature
        )
        state = _advance_state(materialized.withColumns(centred), momentum, step_size)
        prev_norm = norm
    raise RuntimeError(f"the effects did not converge in {max_steps} steps")


def _initialize_state(cells: DataFrame, penalty: float) -> DataFrame:
    """Set effects to 0 and residuals to each subject's total deviation from its stratum means."""
    means = cells.groupBy("stratum").agg(
        (F.sum("total") / F.sum("count")).alias("mean")
    )
    subjects = (
        skew_aware_join(cells, means, ["stratum"])
        .groupBy("subject")
        .agg(
            F.sum("total").alias("total"),
            (F.sum("count") + float(penalty)).alias("diagonal"),
            F.sum(col("total") - col("count") * col("mean")).alias("residual"),
        )
    )
    zeros = dict.fromkeys(["effect", "direction", "direction_image"], lit(0.0))
    return subjects.withColumns(zeros)


def _apply_preconditioner(
    state: DataFrame, cells: DataFrame, penalty: float
) -> tuple[DataFrame, float, _SolverSums]:
    """Materialize the ``scaled`` residual and its ``image``, collecting the sums in the same pass.

    The effects sum to 0, so the caller must centre ``scaled`` by its mean, which is also returned.
    This removes a constant offset that only the penalty constrains and that would converge slowest.
    """
    residual = col("residual")
    scaled = col("scaled")
    image = col("image")
    metrics = [
        avg(scaled),
        F.sum(residual * scaled),
        F.sum(image * scaled) - penalty * avg(scaled) * F.sum(scaled),
        F.sum(col("total") ** 2 / col("diagonal")),
    ]
    observation = Observation()
    state = state.withColumn("scaled", residual / col("diagonal"))
    all_metrics = array(*map(zeroifnull, metrics)).alias("all")
    state = materialize_step(
        lambda: _apply_system_matrix(state, cells).observe(observation, all_metrics)
    )
    shift, *sums = observation.get["all"]
    return state, shift, _SolverSums(*sums)


def _apply_system_matrix(state: DataFrame, cells: DataFrame) -> DataFrame:
    """Set ``image`` to the system matrix (with stratum intercepts eliminated) times ``scaled``."""
    count = col("count")
    intercepts = (
        skew_aware_join(cells, state.select("subject", "scaled"), ["subject"])
        .groupBy("stratum")
        .agg((F.sum(count * col("scaled")) / F.sum(count)).alias("level"))
    )
    absorbed = (
        skew_aware_join(cells, intercepts, ["stratum"])
        .groupBy("subject")
        .agg(F.sum(count * col("level")).alias("absorbed"))
    )
    image = col("diagonal") * col("scaled") - col("absorbed")
    return state.join(absorbed, "subject").withColumn("image", image).drop("absorbed")


def _advance_state(state: DataFrame, momentum: float, step_size: float) -> DataFrame:
    """Take one conjugate gradient step, updating the search direction, effects and residual."""
    direction = col("scaled") + momentum * col("direction")
    direction_image = col("image") + momentum * col("direction_image")
    return state.withColumns(
        {
            "effect": col("effect") + step_size * direction,
            "residual": col("residual") - step_size * direction_image,
            "direction": direction,
            "direction_image": direction_image,
        }
    )
