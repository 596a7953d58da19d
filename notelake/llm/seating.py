"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Dishes are conditionally independent given the new-table weight. Marginalising over seating
arrangements, c customers occupy t tables with probability proportional to weight**t * S(c, t),
where S is the generalised Stirling number for the discount (Teh, 2006). Each dish's table count
can therefore be resampled in a single draw, vectorised across dishes.
"""

from functools import lru_cache

import numpy as np

# Stirling numbers are precomputed up to this count. Larger counts use an asymptotic approximation.
MAX_TABULATED_CUSTOMERS = 256


@lru_cache(maxsize=4)
def _log_stirling(discount: float) -> np.ndarray:
    log_s = np.full((MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1), -np.inf)
    log_s[1, 1] = 0
    for count in range(1, MAX_TABULATED_CUSTOMERS):
        tables = np.arange(1, count + 1)
        log_s[count + 1, tables] = log_s[count, tables] + np.log(
            count - discount * tables
        )
        log_s[count + 1, 1:] = np.logaddexp(log_s[count + 1, 1:], log_s[count, :-1])
    return log_s


def _sample_tables_exact(
    customers: int, weights: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    tables = np.arange(1, customers + 1)[:, None]
    logits = _log_stirling(discount)[customers, tables] + tables * np.log(weights)
    cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
    return 1 + (cumulative < rng.random(len(weights)) * cumulative[-1]).sum(axis=0)


def _sample_tables_asymptotic(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts as 1 plus a binomial matching the mean and variance at saddle point z.

    The saddle point solves customers - 1 = weight * z * (1 - z)**(discount - 1).
    """
    extra_customers = customers - 1
    logit = np.zeros(len(customers))
    for step in 2.0 ** np.arange(12, -24, -1):
        log_z = -np.logaddexp(0, -logit)
        log1m_z = -np.logaddexp(0, logit)
        logit += step * np.sign(
            np.log(extra_customers / weights) - log_z + (1 - discount) * log1m_z
        )
    mean = -weights * np.expm1(discount * log1m_z) / discount
    mean_minus_variance = (
        extra_customers * np.exp(log1m_z) / (1 - discount * np.exp(log_z))
    )
    trials = np.clip(
        np.ceil(mean**2 / np.maximum(mean_minus_variance, 1e-100)), 1, extra_customers
    )
    return 1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count between 1 and `customers` for each dish."""
    weights = np.maximum(weights, 1e-100)
    tables = np.ones_like(customers)
    capped_counts = np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1).astype(np.uint16)
    order = np.argsort(capped_counts, kind="stable")
    starts = np.searchsorted(
        capped_counts[order], np.arange(2, MAX_TABULATED_CUSTOMERS + 2)
    )
    _, *tabulated, large = np.split(order, starts)
    for count, dishes in enumerate(tabulated, 2):
        if len(dishes):
            tables[dishes] = _sample_tables_exact(count, weights[dishes], discount, rng)
    tables[large] = _sample_tables_asymptotic(
        customers[large], weights[large], discount, rng
    )
    return tables


def sample_new_table_factor(
    tables: np.ndarray | int, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a restaurant's new-table weight factor, an auxiliary variable decoupling its dishes."""
    return discount * rng.gamma(strength / discount + tables)
