"""Positive-unlabelled (PU) learning: train a classifier without negative examples.

Unlabelled rows are positive with probability `prior`, so the risk on negatives can be estimated as the
risk on all rows minus `prior` times the risk on positives. This unbiased estimate can go negative on a
finite sample, which allows overfitting, so it is clamped at zero (Kiryo et al., NeurIPS 2017):

    prior * mean_P loss(+)  +  max(0, mean_U loss(-)  -  prior * mean_P loss(-))

Each step runs one Spark aggregation over all rows and collects only the risks, gradients and Hessian.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from rulewright.sources.shipping import ship_library

MAX_STEPS = 15

_TOLERANCE = 2e-3
# Initial prior, used to fit the model that ranks rows for class prior estimation.
_WORKING_PRIOR = 0.25
# Overestimating the prior causes false positives, while underestimating it only lowers confidence in positives.
_PRIOR_MARGIN = 0.02
_SCORE_BINS = 1000
# Distances from the positives' mean, in standard deviations. A feature has no effect below the first knot.
_KNOTS = (2.0, 4.0)
_SATURATION = 4.0


@dataclass(frozen=True)
class PuModel:
    """Logistic regression on each feature's deviation above or below the positive class mean.

    All weights except the first (the intercept) are non-positive, so one anomaly cannot offset another.
    """

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def basis(self, features: np.ndarray) -> np.ndarray:
        z_scores = (features - self.centre) / self.scale
        knot_distances = np.hstack(
            [sign * z_scores - knot for sign in (1, -1) for knot in _KNOTS]
        )
        return np.column_stack(
            [
                np.ones(len(features)),
                np.tanh(np.maximum(knot_distances, 0) / _SATURATION),
            ]
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.basis(features) @ self.weights)


def fit_positive_unlabelled(
    df: DataFrame, resolution: np.ndarray, prior: float | None = None
) -> PuModel | None:
    """Fit on a materialized DataFrame of `features` arrays and a `positive` flag. Return None if no row is positive.

    The unlabelled sample consists of all rows, including the positives. `resolution` is the smallest
    meaningful spread of each feature. If `prior` is omitted, the overall fraction of positives is estimated.
    """
    ship_library(df.sparkSession)
    n_features = len(resolution)

    def compute_moments(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
        positives = features[is_positive]
        return np.r_[
            len(features),
            len(positives),
            positives.sum(axis=0),
            (positives**2).sum(axis=0),
        ]

    totals = _sum_batch_statistics(df, compute_moments, 2 + 2 * n_features)
    sample = _Sample(df, *totals[:2])
    if not sample.positives:
        return None
    mean, mean_square = totals[2:].reshape(2, n_features) / sample.positives
    scale = np.sqrt(np.maximum(mean_square - mean**2, 0) + resolution**2)
    model = PuModel(
        mean, scale, np.zeros(1 + 2 * len(_KNOTS) * n_features), _WORKING_PRIOR
    )
    if prior is None:
        model = sample.minimise_risk(model)
        prior = sample.estimate_prior(model)
    return sample.minimise_risk(replace(model, prior=prior))


@dataclass(frozen=True)
class _Sample:
    rows: DataFrame
    size: float
    positives: float

    def minimise_risk(self, model: PuModel) -> PuModel:
        """Run Newton's method with backtracking, halving each step until it lowers the risk."""
        risk, step = self._risk_and_step(model)
        for _ in range(MAX_STEPS):
            intercept, *coefficients = model.weights + step
            trial = replace(
                model, weights=np.r_[intercept, np.minimum(coefficients, 0)]
            )
            trial_risk, next_step = self._risk_and_step(trial)
            if abs(trial_risk - risk) <= _TOLERANCE * risk:
                return trial if trial_risk < risk else model
            model, risk, step = (
                (trial, trial_risk, next_step)
                if trial_risk < risk
                else (model, risk, step / 2)
            )
        return model

    def estimate_prior(self, model: PuModel) -> float:
        """Estimate the class prior by best-bin estimation (Garg et al., NeurIPS 2021).

        The fraction of all rows above any score threshold is at least `prior` times the fraction of positives
        above it, with equality once no negatives remain. Uses the threshold with the lowest upper confidence bound.
        """

        def compute_histograms(
            features: np.ndarray, is_positive: np.ndarray
        ) -> np.ndarray:
            bins = ((1 - model.probability(features)) * (_SCORE_BINS - 1)).astype(
                np.int64
            )
            return np.r_[
                np.bincount(bins, minlength=_SCORE_BINS),
                np.bincount(bins[is_positive], minlength=_SCORE_BINS),
            ]

        counts = (
            _sum_batch_statistics(self.rows, compute_histograms, 2 * _SCORE_BINS)
            .reshape(2, -1)
            .cumsum(axis=1)
        )
        unlabelled_tail, positive_tail = counts[:, counts[1] > 0] / [
            [self.size],
            [self.positives],
        ]
        best_bin = np.argmin(
            (unlabelled_tail + self.size**-0.5 + self.positives**-0.5) / positive_tail
        )
        return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1.0)) * (
            1 - _PRIOR_MARGIN
        )

    def _risk_and_step(self, model: PuModel) -> tuple[float, np.ndarray]:
        unlabelled_weight = 1 / self.size
        labelled_weight = model.prior / self.positives
        n_weights = len(model.weights)

        def compute_statistics(
            features: np.ndarray, is_positive: np.ndarray
        ) -> np.ndarray:
            basis = model.basis(features)
            margin = basis @ model.weights
            probability = _sigmoid(margin)
            positive_weights = is_positive * labelled_weight
            negative_weights = unlabelled_weight - positive_weights
            risks = positive_weights @ np.logaddexp(
                0, -margin
            ), negative_weights @ np.logaddexp(0, margin)
            gradients = (
                np.stack(
                    [
                        positive_weights * (probability - 1),
                        negative_weights * probability,
                    ]
                )
                @ basis
            )
            hessian = (
                basis.T * (unlabelled_weight * probability * (1 - probability))
            ) @ basis
            return np.r_[risks, gradients.ravel(), hessian.ravel()]

        totals = _sum_batch_statistics(
            self.rows, compute_statistics, 2 + (2 + n_weights) * n_weights
        )
        positive_risk, negative_risk = totals[:2]
        positive_gradient, negative_gradient, *hessian = totals[2:].reshape(
            -1, n_weights
        )
        ridge = max(0.2 / self.positives, 1e-4)
        gradients = np.column_stack(
            [positive_gradient + ridge * model.weights, negative_gradient]
        )
        is_free = np.ones(n_weights, bool)
        while True:
            steps = -np.linalg.solve(
                hessian * np.outer(is_free, is_free) + ridge * np.eye(n_weights),
                gradients * is_free[:, None],
            )
            # Freeze weights that are at their bound and would violate it after the step.
            violates_bound = np.r_[
                False, (model.weights[1:] == 0) & (steps[1:].sum(axis=1) > 0)
            ]
            if not violates_bound.any():
                break
            is_free &= ~violates_bound
        positive_step, negative_step = steps.T
        # Apply only as much of the negative-class step as is needed, to first order, to reduce that risk to zero.
        residual_risk = negative_risk + negative_gradient @ positive_step
        step_scale = np.clip(
            residual_risk / max(-negative_gradient @ negative_step, 1e-12), 0, 1
        )
        risk = (
            positive_risk
            + max(negative_risk, 0)
            + ridge / 2 * model.weights @ model.weights
        )
        return risk, positive_step + step_scale * negative_step


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _sum_batch_statistics(
    df: DataFrame,
    statistics_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum `statistics_fn(features, positive)`, a vector of length `size`, over all batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in filter(len, batches):
            features = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .astype(np.float64)
            )
            total += statistics_fn(
                features, batch["positive"].to_numpy(zero_copy_only=False)
            )
        yield pa.record_batch({"total": [total]})

    partial_sums_df = df.select("features", "positive").mapInArrow(
        sum_partition, "total array<double>"
    )
    zeros_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"array_repeat(0d, {size})"
    )
    return (
        partial_sums_df.union(zeros_df)
        .select(Summarizer.sum(array_to_vector("total")))
        .first()[0]
        .toArray()
    )
