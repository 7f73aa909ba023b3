"""Ridge-penalized maximum likelihood using Newton's method, with one pass over the data per step."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The log-likelihood, its gradient and its negative Hessian at the given coefficients.
ObjectiveEvaluation = tuple[float, np.ndarray, np.ndarray]

_MAX_STEPS = 100
_STEP_TOLERANCE = 1e-7


def maximize(
    evaluate: Callable[[np.ndarray], ObjectiveEvaluation], penalty: np.ndarray
) -> np.ndarray:
    """Return the coefficients b that maximize a concave log-likelihood minus sum(penalty * b**2) / 2."""

    def evaluate_penalized(coefficients: np.ndarray) -> ObjectiveEvaluation:
        log_likelihood, gradient, information = evaluate(coefficients)
        return (
            log_likelihood - penalty @ coefficients**2 / 2,
            gradient - penalty * coefficients,
            information + np.diag(penalty),
        )

    coefficients = np.zeros(len(penalty))
    objective, gradient, information = evaluate_penalized(coefficients)
    step = np.linalg.solve(information, gradient)
    for _ in range(_MAX_STEPS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            return coefficients + step
        new_objective, gradient, information = evaluate_penalized(coefficients + step)
        if new_objective >= objective - 1e-10 * abs(objective):
            coefficients, objective = coefficients + step, new_objective
            step = np.linalg.solve(information, gradient)
        else:
            step = step / 2
    raise ArithmeticError(f"The fit did not converge in {_MAX_STEPS} steps.")


def sum_over_batches(
    df: DataFrame,
    compute_batch_stats: Callable[[np.ndarray, dict[str, np.ndarray]], np.ndarray],
) -> np.ndarray:
    """Sum a fixed-length vector computed per Arrow batch, collecting only the total to the driver.

    `compute_batch_stats` receives the `terms` array column as a matrix and the other columns by name.
    It runs on the executors, so it should be a local function that depends only on NumPy.
    """

    def sum_partition(batches):
        total = None
        for batch in batches:
            terms = batch["terms"].flatten().to_numpy().reshape(len(batch), -1)
            other_cols = {
                name: batch[name].to_numpy()
                for name in batch.schema.names
                if name != "terms"
            }
            batch_stats = compute_batch_stats(terms, other_cols)
            total = batch_stats if total is None else total + batch_stats
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    partial_sums = df.mapInArrow(sum_partition, "place bigint, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("place")["value"].to_numpy()
