"""Positive-unlabelled (PU) learning: train a classifier without labelled negatives.

The risk on the unobserved negatives equals the risk of classifying all unlabelled examples as
negative, minus the class prior times the risk of classifying the positives as negative. A flexible
model can drive that estimate below zero by overfitting, so it is clamped at zero (Kiryo, Niu,
du Plessis and Sugiyama, 2017). The prior comes from best-bin estimation (Garg et al., 2021).

The functions take feature matrices with one row per sampled example. All models are linear.
"""

from collections.abc import Callable

import numpy as np

STEPS, LEARNING_RATE = 400, 0.05
PRIOR_FOLDS, PRIOR_CONFIDENCE = 3, 0.1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], initial_weights: np.ndarray
) -> np.ndarray:
    """Run full-batch Adam with a learning rate that decays linearly to zero."""
    weights = initial_weights.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, STEPS + 1):
        grad = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights -= LEARNING_RATE * (1 - step / STEPS) * direction
    return weights


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a logistic regression of positive versus unlabelled, with balanced class weights."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_term = (
            sigmoid(unlabelled @ weights) @ unlabelled / max(1, len(unlabelled))
        )
        positive_term = (
            sigmoid(-(positives @ weights)) @ positives / max(1, len(positives))
        )
        return unlabelled_term - positive_term + l2_penalty * weights

    return _minimise_with_adam(
        compute_gradient, np.zeros(positives.shape[1], positives.dtype)
    )


def estimate_prior(
    positives: np.ndarray, unlabelled: np.ndarray, l2_penalty: float
) -> float:
    """Estimate the class prior, the fraction of positives among the unlabelled examples.

    Above a score threshold that no negative reaches, the ratio of the unlabelled tail probability
    to the positive one equals the prior. The threshold with the lowest upper confidence bound on
    this ratio is used. Scores are out-of-fold predictions.
    """
    samples = (positives, unlabelled)
    folds = [np.arange(len(sample)) % PRIOR_FOLDS for sample in samples]
    scores = [np.empty(len(sample)) for sample in samples]
    for fold in range(PRIOR_FOLDS):
        train_samples = [
            sample[fold_ids != fold] for sample, fold_ids in zip(samples, folds)
        ]
        weights = _fit_logistic_regression(*train_samples, l2_penalty)
        for sample, fold_ids, score in zip(samples, folds, scores):
            score[fold_ids == fold] = sample[fold_ids == fold] @ weights
    thresholds = np.unique(scores[0])
    positive_tail, unlabelled_tail = (
        1 - np.sort(s).searchsorted(thresholds) / len(s) for s in scores
    )
    error_bound = sum(
        np.sqrt(np.log(4 / PRIOR_CONFIDENCE) / (2 * len(sample))) for sample in samples
    )
    best_index = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(1, unlabelled_tail[best_index] / positive_tail[best_index]))


def minimise_non_negative_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, l2_penalty: float
) -> np.ndarray:
    """Return weights that minimise the non-negative risk with sigmoid loss and an L2 penalty."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_scores = sigmoid(positives @ weights)
        unlabelled_scores = sigmoid(unlabelled @ weights)
        positive_grad = (
            (positive_scores * (1 - positive_scores)) @ positives / len(positives)
        )
        unlabelled_grad = (
            (unlabelled_scores * (1 - unlabelled_scores)) @ unlabelled / len(unlabelled)
        )
        grad = l2_penalty * weights - prior * positive_grad
        if unlabelled_scores.mean() > prior * positive_scores.mean():
            grad += unlabelled_grad - prior * positive_grad
        return grad

    return _minimise_with_adam(
        compute_gradient, _fit_logistic_regression(positives, unlabelled, l2_penalty)
    )
