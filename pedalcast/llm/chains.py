"""Chains of sparse logistic models (Read et al., "Classifier Chains for Multi-label Classification", 2009)."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np

_SWEEPS, _SWEEPS_PER_FULL_SWEEP = 40, 10
_LASSO, _RIDGE = 0.25, 0.05
_MAX_STEP = 2


class SparseMatrix(NamedTuple):
    """A sparse matrix in COO format: the `rows`, `columns` and `values` of its nonzero entries, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]


def fit_chain(
    features: SparseMatrix, labels: np.ndarray, folds: np.ndarray
) -> list[np.ndarray]:
    """Fit one model per column of `labels`: an intercept, a weight per preceding label, and a weight per feature.

    Each model is trained on the out-of-fold probabilities of the preceding models, so it relies on them only as far as
    they generalize to unseen texts. Feature weights are constrained to be non-negative.
    """
    n_rows, n_features = features.shape
    all_rows = np.arange(n_rows)
    offsets = np.searchsorted(features.columns, np.arange(n_features + 1))
    columns = [
        (features.rows[span], features.values[span])
        for span in map(slice, offsets, offsets[1:])
    ]
    chain_inputs, models = [np.ones(n_rows)], []
    for index, label in enumerate(labels.T):
        fit = partial(
            _fit_logistic,
            [(all_rows, values) for values in chain_inputs] + columns,
            len(chain_inputs),
            label,
        )
        models.append(fit(np.ones(n_rows))[0])
        if index + 1 < labels.shape[1]:
            out_of_fold = np.zeros(n_rows)
            for fold in np.unique(folds):
                out_of_fold[folds == fold] = fit(folds != fold)[1][folds == fold]
            chain_inputs.append(out_of_fold)
    return models


def predict_chain(models: list[np.ndarray], features: SparseMatrix) -> list[np.ndarray]:
    """Predict the probabilities for each label, in chain order."""
    chain_inputs = [np.ones(features.shape[0])]
    for weights in models:
        chain_weights, feature_weights = np.split(weights, [len(chain_inputs)])
        margins = sum(
            weight * values
            for weight, values in zip(chain_weights, chain_inputs, strict=True)
        )
        margins += np.bincount(
            features.rows,
            feature_weights[features.columns] * features.values,
            len(margins),
        )
        chain_inputs.append(_sigmoid(margins))
    return chain_inputs[1:]


def _fit_logistic(
    inputs: list[tuple[np.ndarray, np.ndarray]],
    n_signed: int,
    label: np.ndarray,
    counted: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an elastic-net logistic regression by coordinate descent on the rows selected by the `counted` mask.

    Returns the weights and the predicted probabilities for all rows. Only the first `n_signed` weights may be negative.
    """
    weights = np.zeros(len(inputs))
    margins = np.zeros(len(label))
    for sweep in range(_SWEEPS):
        for index in (
            np.flatnonzero(weights)
            if sweep % _SWEEPS_PER_FULL_SWEEP
            else range(len(inputs))
        ):
            rows, values = inputs[index]
            probs = _sigmoid(margins[rows])
            masked_values = counted[rows] * values
            gradient = (probs - label[rows]) @ masked_values + _RIDGE * weights[index]
            hessian = (probs * (1 - probs) * values) @ masked_values + _RIDGE
            newton_weight = weights[index] - gradient / hessian
            threshold = _LASSO / hessian if index else 0
            new_weight = max(newton_weight - threshold, 0) + min(
                newton_weight + threshold, 0
            ) * (index < n_signed)
            step = min(max(new_weight - weights[index], -_MAX_STEP), _MAX_STEP)
            weights[index] += step
            margins[rows] += step * values
    return weights, _sigmoid(margins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
