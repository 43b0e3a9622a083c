"""A linear support vector machine with naive Bayes features (Wang and Manning, 2012), trained on a bounded sample.

Each example is an array of distinct feature indices. Each indicator is scaled by the feature's log-count ratio
between the classes, and the vector is L2-normalised so that short and long texts are comparable.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.05


@dataclass(frozen=True)
class Classifier:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return (
            float(self.weights[features] @ _scale_features(self.ratios, features))
            + self.bias
        )

    def probability(self, features: np.ndarray) -> float:
        """Return the calibrated probability of label 1."""
        return 0.5 + 0.5 * math.tanh(
            (self.slope * self.margin(features) + self.shift) / 2
        )


def fit_classifier(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int, cost: float
) -> Classifier:
    """Fit on all examples and calibrate probabilities using cross-validated margins.

    With fewer than two classes, return a constant classifier that scores 0 if only label 0 was seen and 1 otherwise.
    """
    if labels.all() or not labels.any():
        zeros = np.zeros(n_features, np.float32)
        return Classifier(zeros, zeros, math.inf if labels.all() else -math.inf)

    full_model = _fit_hinge(examples, labels, n_features, cost)
    folds = np.where(labels, labels.cumsum(), (~labels).cumsum()) % _FOLDS
    margins = np.empty(len(labels))
    for fold in range(_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        has_both_classes = 0 < labels[train_idx].sum() < len(train_idx)
        fold_model = (
            _fit_hinge(
                [examples[i] for i in train_idx], labels[train_idx], n_features, cost
            )
            if has_both_classes
            else full_model
        )
        margins[folds == fold] = [
            fold_model.margin(examples[i]) for i in np.flatnonzero(folds == fold)
        ]
    slope, shift = _fit_sigmoid(margins, labels)
    return replace(full_model, slope=slope, shift=shift)


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Smoothing pseudocounts are proportional to class size, so an unseen feature has a log ratio of zero.
    """
    counts = np.zeros((2, n_features))
    for features, label in zip(examples, labels):
        counts[int(label)][features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 4 / totals.min()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def _scale_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    values = ratios[features]
    return values / (math.sqrt(values @ values) or 1.0)


def _fit_hinge(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int, cost: float
) -> Classifier:
    """Fit by dual coordinate descent (Hsieh et al., 2008), solving exactly for one example's multiplier per step.

    Shrinking skips examples well on the correct side of the margin until the rest converge, then rechecks them.
    """
    ratios = log_count_ratios(examples, labels, n_features)
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    multipliers = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    all_indices = list(range(len(labels)))
    active = all_indices
    for _ in range(_MAX_EPOCHS):
        largest_step, still_active = 0.0, []
        for i in rng.permutation(active).tolist():
            features = examples[i]
            sign = 1.0 if labels[i] else -1.0
            values = _scale_features(ratios, features)
            gradient = sign * (float(weights[features] @ values) + bias) - 1
            # An example's squared norm is 2: a unit vector plus the constant bias feature.
            step = min(max(multipliers[i] - gradient / 2, 0.0), cost) - multipliers[i]
            if step:
                multipliers[i] += step
                weights[features] += step * sign * values
                bias += step * sign
                largest_step = max(largest_step, abs(step))
            if multipliers[i] or gradient < 2 * _TOLERANCE:
                still_active.append(i)
        if largest_step < _TOLERANCE and active is all_indices:
            break
        active = all_indices if largest_step < _TOLERANCE else still_active
    return Classifier(ratios, weights, bias)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method, smoothing the targets so that separable margins give a finite slope."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        hessian = design.T @ (
            design * (fitted * (1 - fitted))[:, None]
        ) + 1e-3 * np.eye(2)
        coefficients -= np.clip(
            np.linalg.solve(hessian, design.T @ (fitted - targets)), -2, 2
        )
    return float(coefficients[0]), float(coefficients[1])
