"""Vectorized Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Prediction requires only the table count of each dish. In a restaurant with discount d and strength
s, the tables share the factor (s + d)(s + 2d)... That product is a Gamma integral, so the dishes
are conditionally independent given a draw g from Gamma(s / d + tables). A dish with c customers and
parent probability p has t tables with weight S(c, t) * (d * g * p)^t, where the generalized
Stirling number S sums over all seating arrangements (Teh, 2006).
"""

from __future__ import annotations

import numpy as np

# Above this customer count, sample from a saddlepoint approximation of the distribution.
MAX_EXACT_CUSTOMERS = 256
_WEIGHTS_PER_BATCH = 2**20


def sample_tables(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count given its rate d * g * p. Dishes with no customers get 0."""
    table_counts = np.minimum(customer_counts, 1)
    order = np.flatnonzero(customer_counts > 1)
    order = order[np.argsort(customer_counts[order], kind="stable")]
    bounds = np.searchsorted(customer_counts[order], np.arange(MAX_EXACT_CUSTOMERS + 2))
    log_stirling = np.zeros(1)
    for size in range(2, min(customer_counts.max(initial=0), MAX_EXACT_CUSTOMERS) + 1):
        # Stirling recurrence: the last customer either joins one of t existing tables, with weight
        # (size - 1) - d * t, or starts a new table.
        log_join_weights = log_stirling + np.log(
            size - 1 - discount * np.arange(1, size)
        )
        log_stirling = np.logaddexp(
            np.append(log_join_weights, -np.inf), np.append(-np.inf, log_stirling)
        )
        for start in range(bounds[size], bounds[size + 1], _WEIGHTS_PER_BATCH // size):
            dishes = order[
                start : min(start + _WEIGHTS_PER_BATCH // size, bounds[size + 1])
            ]
            log_weights = log_stirling[:, None] + np.arange(size)[:, None] * np.log(
                rates[dishes]
            )
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            table_counts[dishes] = 1 + (
                cum_weights < rng.random(len(dishes)) * cum_weights[-1]
            ).sum(axis=0)
    large = order[bounds[-1] :]
    table_counts[large] = _sample_large(
        customer_counts[large], rates[large].astype(float), discount, rng
    )
    return table_counts


def _sample_large(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts using the saddlepoint approximation.

    Tables after the first follow a Poisson process, tilted to match the remaining customer count.
    """
    remaining = customer_counts - 1
    # Newton's method for the log-odds of the tilt z: rate * z / (1 - z)^(1 - d) = remaining.
    log_target = np.log(remaining / rates)
    log_odds = log_target.copy()
    for _ in range(12):
        residual = log_odds - discount * np.logaddexp(0, log_odds) - log_target
        log_odds -= residual / (1 - discount * np.exp(-np.logaddexp(0, -log_odds)))
    log_complement = -np.logaddexp(0, log_odds)
    mean = -rates / discount * np.expm1(discount * log_complement)
    complement = np.exp(log_complement)
    explained_variance = remaining * complement / (1 - discount * (1 - complement))
    # Match a binomial distribution to this mean and to the variance conditional on the fixed total.
    trials = np.clip(
        np.round(mean**2 / np.maximum(explained_variance, 1e-100)),
        np.ceil(mean),
        remaining,
    )
    return 1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
