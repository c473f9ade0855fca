"""Fit L2-regularized logistic regressions with few features, using Newton's method over Spark aggregates.

The objective is the sum over examples of ``ln(1 + e^z) - y * z``, plus half the sum of the squared weights.
Features are not scaled, and one customer's totals can be extreme outliers. This slows down first-order
solvers, while Newton's method usually converges in about ten passes over the data. Multiple models,
such as cross-validation folds, share each pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.models.logistic import LogisticModel
from tallyrisk.runtime import cached
from tallyrisk.schemas import LABEL

MAX_PASSES = 100
MAX_PASSES_WITHOUT_IMPROVEMENT = 12

# Stop when the predicted decrease from the next step is below this fraction of the objective.
_TOLERANCE = 1e-12

# Newton step multipliers for the line search in each pass. A unit step changes an outlier's log-odds
# by only about 1, so the larger steps save many passes.
_STEP_LENGTHS = np.array([1.0, 3.0, 12.0])


class NotConvergedError(RuntimeError):
    """Raised when the optimizer stopped before converging."""


@dataclass(frozen=True)
class FitTask:
    """The feature columns and training row filter for one model."""

    inputs: Sequence[str]
    learns_from: Column


@dataclass(frozen=True)
class Fit:
    """A fitted model with its training row count, final objective value and convergence status."""

    model: LogisticModel
    examples: int
    objective: float
    converged: bool
    passes: int

    def finished_model(self) -> LogisticModel:
        """Return the model, or raise ``NotConvergedError`` if the fit did not converge."""
        if not self.converged:
            raise NotConvergedError(
                f"The fit did not converge in {self.passes} passes."
            )
        return self.model


def fit_logistic(examples: DataFrame, inputs: Sequence[str]) -> Fit:
    """Fit one model on all ``examples``, which must contain both classes."""
    (fit,) = fit_logistic_batch(examples, [FitTask(inputs, F.lit(True))])
    if fit is None:
        raise ValueError("The training rows must hold both labels.")
    return fit


def fit_logistic_batch(
    examples: DataFrame, tasks: Sequence[FitTask]
) -> list[Fit | None]:
    """Fit multiple models in shared passes, returning None for any task whose training rows lack a class."""
    inputs = list(dict.fromkeys(name for task in tasks for name in task.inputs))
    masks = {f"_task_{index}": task.learns_from for index, task in enumerate(tasks)}
    column_names = [LABEL, *inputs, *masks]
    train_df = examples.withColumns(masks).select(
        *(F.col(name).cast("double") for name in column_names)
    )
    with cached(train_df):
        counts = train_df.agg(
            *(F.array(F.sum(mask), F.sum(F.col(mask) * F.col(LABEL))) for mask in masks)
        ).first()
        states = [
            (
                _OptimizerState(task.inputs, mask, int(n_rows), int(n_pos))
                if n_rows and 0 < n_pos < n_rows
                else None
            )
            for task, mask, (n_rows, n_pos) in zip(tasks, masks, counts)
        ]
        while active_states := [
            state for state in states if state and not state.finished
        ]:
            trials = [
                (state, weights) for state in active_states for weights in state.trials
            ]
            loss_stats = iter(_compute_loss_derivatives(train_df, trials))
            for state in active_states:
                state.advance([next(loss_stats) for _ in state.trials])
    return [state and state.result() for state in states]


class _OptimizerState:
    """Newton optimizer state for one model. The intercept is the first element of each weight vector."""

    def __init__(self, inputs: Sequence[str], mask: str, n_rows: int, n_pos: int):
        self.inputs, self.mask = inputs, mask
        self._rows = n_rows
        self._penalised = np.array([0.0] + [1.0] * len(inputs))
        self._weights = (1 - self._penalised) * math.log(n_pos / (n_rows - n_pos))
        self._objective = math.inf
        self._step = np.zeros_like(self._weights)
        self._promised = math.inf
        self._passes = 0
        self._fruitless_passes = 0
        self.trials = [self._weights]

    @property
    def converged(self) -> bool:
        return self._promised < _TOLERANCE * self._objective

    @property
    def finished(self) -> bool:
        return (
            self.converged
            or self._passes >= MAX_PASSES
            or self._fruitless_passes >= MAX_PASSES_WITHOUT_IMPROVEMENT
        )

    def advance(self, loss_stats: Sequence[np.ndarray]) -> None:
        """Accept the best trial and recompute the Newton step, or backtrack if none improves the objective."""
        self._passes += 1
        objectives = [
            stats[0] + self._penalised @ weights**2 / 2
            for stats, weights in zip(loss_stats, self.trials)
        ]
        best_index = int(np.nanargmin(objectives))
        if objectives[best_index] < self._objective:
            self._weights, self._objective = (
                self.trials[best_index],
                objectives[best_index],
            )
            self._fruitless_passes = 0
            self._aim(loss_stats[best_index])
        else:
            self._fruitless_passes += 1
            self._step = self._step / (2 * _STEP_LENGTHS[-1])
        self.trials = [
            self._weights + step_size * self._step for step_size in _STEP_LENGTHS
        ]

    def result(self) -> Fit:
        intercept, *weights = self._weights.tolist()
        model = LogisticModel(intercept, dict(zip(self.inputs, weights)))
        return Fit(
            model,
            self._rows,
            float(self._objective),
            bool(self.converged),
            self._passes,
        )

    def _aim(self, stats: np.ndarray) -> None:
        n_weights = len(self._weights)
        gradient = stats[1 : 1 + n_weights] + self._penalised * self._weights
        hessian = stats[1 + n_weights :].reshape(n_weights, n_weights) + np.diag(
            self._penalised
        )
        # Diagonal preconditioning keeps the system solvable when features differ by many orders of magnitude.
        scale = 1 / np.sqrt(np.maximum(np.diag(hessian), 1e-12))
        scaled_hessian = hessian * np.outer(scale, scale) + 1e-13 * np.eye(n_weights)
        self._step = -scale * np.linalg.solve(scaled_hessian, scale * gradient)
        self._promised = abs(gradient @ self._step) / 2


def _compute_loss_derivatives(
    df: DataFrame, trials: Sequence[tuple[_OptimizerState, np.ndarray]]
) -> list[np.ndarray]:
    """Compute the log loss, gradient and Hessian in a single pass, returning one flat array per trial."""
    col_index = {name: index for index, name in enumerate(df.columns, start=1)}
    label_index = col_index[LABEL]
    trial_specs = [
        ([0, *map(col_index.get, state.inputs)], col_index[state.mask], weights)
        for state, weights in trials
    ]

    # Nested functions are serialized by value, so executors do not need this package installed.
    def aggregate_partition(batches):
        total = None
        for batch in batches:
            columns = np.array(
                [
                    np.ones(batch.num_rows),
                    *(column.to_numpy() for column in batch.columns),
                ]
            )
            stats = []
            for input_indices, mask_index, weights in trial_specs:
                x = columns[input_indices]
                mask = columns[mask_index]
                sign = 1 - 2 * columns[label_index]
                neg_margin = sign * (weights @ x)
                loss = np.logaddexp(0, neg_margin)
                abs_error = mask * np.exp(neg_margin - loss)
                stats += [
                    [mask @ loss],
                    x @ (sign * abs_error),
                    ((x * (abs_error * np.exp(-loss))) @ x.T).ravel(),
                ]
            total = np.concatenate(stats) + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch({"slot": np.arange(len(total)), "value": total})

    partial_sums_df = df.mapInArrow(aggregate_partition, "slot long, value double")
    totals = np.array(
        [
            value
            for _, value in sorted(
                partial_sums_df.groupBy("slot").sum("value").collect()
            )
        ]
    )
    lengths = [1 + len(weights) + len(weights) ** 2 for _, weights in trials]
    return np.split(totals, np.cumsum(lengths)[:-1])
