"""Maximum likelihood estimation for models with a few positive parameters, on tables of any size.

Spark aggregates the log-likelihood at a few dozen parameter sets in one pass. Finite differences
give the gradient and Hessian for the next Newton step. Only the aggregates are collected.
"""

import json
import logging
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tellsign.operators.slices import literal_array

logger = logging.getLogger(__name__)

# Maps a matrix with one parameter set per row to the mean log-likelihood of each set.
Likelihood = Callable[[np.ndarray], np.ndarray]

# All step sizes are in log-parameter space.
_FINITE_DIFF_STEP = 1e-3
_MAX_STEP_SIZE = 3.0
_LINE_SEARCH_FACTORS = np.array([1, 1 / 3, 1 / 9])
_MIN_GAIN = 1e-9
_MAX_ITERATIONS = 100


def evaluate_weighted_mean(
    df: DataFrame, term_fn: Callable[..., Column], param_sets: np.ndarray
) -> np.ndarray:
    """Return the mean of ``term_fn``, weighted by the ``count`` column, for each parameter set."""
    param_array = literal_array(
        map(json.dumps, param_sets.tolist()), ArrayType(DoubleType())
    )
    exploded_df = df.select("*", F.posexplode(param_array).alias("_set", "_values"))
    value = term_fn(*[F.col("_values")[index] for index in range(param_sets.shape[1])])
    means_df = exploded_df.groupBy("_set").agg(
        F.sum(value * F.col("count")) / F.sum("count")
    )
    return np.array([mean for _, mean in sorted(means_df.collect())])


def maximise(
    likelihood: Likelihood,
    initial_guesses: Sequence[Sequence[float]],
    lower_bounds: Sequence[float],
    upper_bounds: Sequence[float],
) -> list[float]:
    """Return the maximum likelihood parameters within the bounds, starting from the best guess.

    A parameter that the data cannot identify stays at its initial value or drifts towards a bound.
    """
    log_lower = np.log(lower_bounds)
    log_upper = np.log(upper_bounds)
    log_guesses = np.log(initial_guesses)
    candidates = log_guesses[[np.argmax(likelihood(np.exp(log_guesses)))]]
    offsets = _build_stencil(len(log_lower))
    best_value, max_step = -np.inf, _MAX_STEP_SIZE
    for _ in range(_MAX_ITERATIONS):
        eval_points = (candidates[:, None] + _FINITE_DIFF_STEP * offsets).reshape(
            -1, len(log_lower)
        )
        values = likelihood(np.exp(eval_points)).reshape(len(candidates), -1)
        best_index = np.argmax(values[:, 0])
        if values[best_index, 0] > best_value:
            point = candidates[best_index]
            best_value = values[best_index, 0]
            max_step = _MAX_STEP_SIZE
            gradient, hessian = _estimate_derivatives(
                values[best_index], len(log_lower)
            )
        else:
            max_step = np.linalg.norm(candidates[-1] - point) / 3
        is_free = (
            np.where(gradient > 0, log_upper - point, point - log_lower)
            > _FINITE_DIFF_STEP
        )
        step = _compute_newton_step(
            gradient * is_free, hessian * np.outer(is_free, is_free), max_step
        )
        if gradient @ step < _MIN_GAIN:
            break
        # Scale the step to stop at the first bound, so it keeps its direction along a ridge.
        slack = np.where(step > 0, log_upper - point, point - log_lower)
        step = step / np.max(
            np.abs(step)[slack > _FINITE_DIFF_STEP] / slack[slack > _FINITE_DIFF_STEP],
            initial=1,
        )
        candidates = np.clip(
            point + np.outer(_LINE_SEARCH_FACTORS, step), log_lower, log_upper
        )
    else:
        logger.warning(
            "the likelihood was still rising after %d passes", _MAX_ITERATIONS
        )
    return np.exp(point).tolist()


def _build_stencil(num_params: int) -> np.ndarray:
    """Return stencil offsets: the centre, a step per axis and axis pair, then their negatives."""
    unit_vectors = np.eye(num_params)
    forward = np.array(
        [*unit_vectors, *[u + v for u, v in combinations(unit_vectors, 2)]]
    )
    return np.vstack([np.zeros(num_params), forward, -forward])


def _estimate_derivatives(
    values: np.ndarray, num_params: int
) -> tuple[np.ndarray, np.ndarray]:
    forward, backward = np.split(values[1:], 2)
    second_diffs = (forward + backward - 2 * values[0]) / _FINITE_DIFF_STEP**2
    hessian = np.diag(second_diffs[:num_params])
    for (i, j), pair_diff in zip(
        combinations(range(num_params), 2), second_diffs[num_params:]
    ):
        hessian[i, j] = hessian[j, i] = (
            pair_diff - second_diffs[i] - second_diffs[j]
        ) / 2
    return (forward - backward)[:num_params] / (2 * _FINITE_DIFF_STEP), hessian


def _compute_newton_step(
    gradient: np.ndarray, hessian: np.ndarray, max_step: float
) -> np.ndarray:
    """Return a saddle-free Newton ascent step, clipped to ``max_step`` along each eigenvector."""
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    return eigenvectors @ np.clip(
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), _MIN_GAIN),
        -max_step,
        max_step,
    )
