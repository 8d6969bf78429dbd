"""Market regime detection with a two-state (calm, stressed) hidden Markov model.

Spark aggregates all tickers to one row per trading day. The model is fitted on the driver to those
rows, of which there are a few hundred a year regardless of market size. Two states can be fitted to
any data, so stress probabilities are weighted by the evidence for two states over one.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.models.store import ModelStore
from closebell.operators.returns import with_plausible_return
from closebell.operators.selection import ticker_window
from closebell.sources.scratch import materialize
from closebell.sources.tables import Warehouse

FEATURES = ("relative_move", "volume_surprise")
# Priors: regimes are persistent, each state has one pseudo-observation at the overall mean, and
# features have non-zero variance. These keep the fit well defined for any number of days.
PRIOR_TRANSITIONS = np.array([[20.0, 0.5], [0.5, 20.0]])
PRIOR_DAYS = 1
PRIOR_VARIANCE = 0.01
MAX_EM_ITERATIONS = 500


class SmoothingResult(NamedTuple):
    """Each day's state probabilities, the expected transition counts, and the log likelihood."""

    states: np.ndarray
    steps: np.ndarray
    log_likelihood: float


@dataclass(frozen=True)
class RegimeModel:
    """A Gaussian HMM with tied covariance, where state 0 is calm and state 1 is stressed.

    ``belief`` is the posterior probability that the market has more than one state.
    """

    means: np.ndarray
    covariance: np.ndarray
    transitions: np.ndarray
    belief: float = 1.0
    converged: bool = True

    def smooth(self, observations: np.ndarray) -> SmoothingResult:
        """Run forward-backward smoothing. A day missing a feature is inferred from nearby days."""
        residuals = observations[:, None] - self.means
        distances = ((residuals @ np.linalg.inv(self.covariance)) * residuals).sum(
            axis=2
        )
        log_density = np.nan_to_num(
            -(distances + np.linalg.slogdet(self.covariance)[1]) / 2
        )
        emissions = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        predicted = 1 / len(self.means)
        log_likelihood = log_density.max(axis=1).sum()
        for day in range(len(observations)):
            log_likelihood += math.log((predicted * emissions[day]).sum())
            forward[day] = _normalise_probabilities(predicted * emissions[day])
            predicted = forward[day] @ self.transitions
        for day in range(len(observations) - 1, 0, -1):
            backward[day - 1] = _normalise_probabilities(
                self.transitions @ (emissions[day] * backward[day])
            )
        joint_probs = (
            forward[:-1, :, None]
            * self.transitions
            * (emissions * backward)[1:, None, :]
        )
        joint_probs /= joint_probs.sum(axis=(1, 2), keepdims=True)
        return SmoothingResult(
            _normalise_probabilities(forward * backward),
            joint_probs.sum(axis=0),
            float(log_likelihood),
        )

    def stress_probability(self, observations: np.ndarray) -> np.ndarray:
        """Return each day's probability that a stressed state exists and the market is in it."""
        return self.belief * self.smooth(observations).states[:, 1]


def compute_daily_market_features(prices: DataFrame) -> DataFrame:
    """Compute each trading day's market return, and its moves and volumes relative to ticker means.

    ``relative_move`` is near 1 when absolute returns are average, and ``volume_surprise`` is near 0
    when volumes are. Both grow logarithmically, so a single outlier can't signal market stress.
    """
    full_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    abs_return = F.abs("day_return")
    volume = F.ln("volume")
    mean_abs_return = F.avg(abs_return).over(full_window)
    mean_volume = F.avg(volume).over(full_window)
    features = F.log2(1 + F.try_divide(abs_return, mean_abs_return)), F.asinh(
        volume - mean_volume
    )
    return (
        with_plausible_return(prices)
        .withColumns(dict(zip(FEATURES, features)))
        .groupBy("trade_date")
        .agg(
            F.count("day_return").alias("return_count"),
            F.avg("day_return").alias("market_return"),
            *(F.avg(name).alias(name) for name in FEATURES),
        )
    )


def market_regimes(prices: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Label each trading day ``calm`` or ``stressed`` retrospectively, and save the model."""
    daily_features = materialize(compute_daily_market_features(prices), "market-days")
    arrow_table = daily_features.toArrow().sort_by("trade_date")
    observations = np.column_stack([arrow_table[name].to_numpy() for name in FEATURES])
    model = fit_regimes(observations)
    parameters = {
        name: np.asarray(value).tolist() for name, value in vars(model).items()
    }
    ModelStore(warehouse, "market_regimes").save("parameters", parameters)
    stress_probs = model.stress_probability(observations)
    predictions = prices.sparkSession.createDataFrame(
        pa.table(
            {
                "trade_date": arrow_table["trade_date"],
                "stress_probability": stress_probs,
            }
        )
    )
    regime = F.when(F.col("stress_probability") > 0.5, "stressed").otherwise("calm")
    return daily_features.join(predictions, "trade_date").withColumn("regime", regime)


def fit_regimes(observations: np.ndarray) -> RegimeModel:
    """Fit by expectation-maximisation, initialising the most volatile 20% of days as stressed.

    ``belief`` in the second state is derived from the Bayesian information criterion (BIC). The
    model also records whether the fit ``converged``.
    """
    is_complete = ~np.isnan(observations).any(axis=1)
    complete_obs = observations[is_complete]
    is_volatile = complete_obs[:, 0].argsort().argsort() >= 0.8 * len(complete_obs)
    weights = np.column_stack([~is_volatile, is_volatile]).astype(float)
    transition_counts = 0
    for _ in range(MAX_EM_ITERATIONS):
        model = _estimate_parameters(
            complete_obs,
            weights,
            _normalise_probabilities(transition_counts + PRIOR_TRANSITIONS),
        )
        state_probs, transition_counts, log_likelihood = model.smooth(observations)
        weights, previous_weights = state_probs[is_complete], weights
        if converged := np.allclose(weights, previous_weights, rtol=0, atol=1e-5):
            break
    one_state_model = _estimate_parameters(
        complete_obs, np.ones((len(complete_obs), 1)), np.ones((1, 1))
    )
    # The second state adds one mean per feature and two transition probabilities.
    bic_penalty = (
        (observations.shape[1] + 2) / 2 * math.log(len(complete_obs) + 2 * PRIOR_DAYS)
    )
    log_odds = (
        log_likelihood
        - one_state_model.smooth(observations).log_likelihood
        - bic_penalty
    )
    order = np.argsort(model.means[:, 0])
    return replace(
        model,
        means=model.means[order],
        transitions=model.transitions[np.ix_(order, order)],
        belief=(1 + math.tanh(log_odds / 2)) / 2,
        converged=converged,
    )


def _estimate_parameters(
    observations: np.ndarray, weights: np.ndarray, transitions: np.ndarray
) -> RegimeModel:
    overall_mean = observations.sum(axis=0) / max(len(observations), 1)
    means = (weights.T @ observations + PRIOR_DAYS * overall_mean) / (
        weights.sum(axis=0) + PRIOR_DAYS
    )[:, None]
    residuals = observations[:, None] - means
    scatter = np.einsum("ds,dsi,dsj->ij", weights, residuals, residuals)
    scatter += PRIOR_DAYS * PRIOR_VARIANCE * np.eye(observations.shape[1])
    return RegimeModel(means, scatter / (len(observations) + PRIOR_DAYS), transitions)


def _normalise_probabilities(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
