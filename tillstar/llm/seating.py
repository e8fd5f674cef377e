"""Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process (Teh, 2006).

Predictions depend on a seating arrangement only through each dish's table count, so the counts are sampled and the
table assignments are marginalized out. The dishes of a restaurant are coupled only through its total table count.
Given one auxiliary gamma variable per restaurant (see ``draw_eagerness``) they are conditionally independent, so all
dishes can be resampled in parallel across executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

# Table counts are sampled from the exact distribution for dishes with up to 2 ** _EXACT_POWER customers.
_EXACT_POWER = 9


@dataclass(frozen=True)
class PitmanYorProcess:
    """A Pitman-Yor process. Larger ``discount`` and ``strength`` values put more weight on the parent distribution."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | float,
        total_tables: np.ndarray | float,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return each dish's predictive probability, given its probability under the parent distribution."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def draw_eagerness(
        self, total_tables: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample each restaurant's auxiliary gamma variable, given its total table count."""
        return rng.gamma(self.strength / self.discount + total_tables, self.discount)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count. Its weight is its restaurant's auxiliary variable times its parent probability.

        The probability of ``t`` tables is proportional to ``weights ** t`` times a generalized Stirling number, the
        total weight of all seating arrangements with ``t`` tables. For customer counts beyond the precomputed
        Stirling numbers, the sample matches the mean and variance of the saddle-point approximation.
        """
        tables = np.minimum(customers, 1)
        weights = np.maximum(weights, np.finfo(np.float64).tiny)
        multi_customer_dishes = np.flatnonzero(customers > 1)
        powers = np.ceil(np.log2(customers[multi_customer_dishes]))
        for power in range(1, _EXACT_POWER + 1):
            dishes = multi_customer_dishes[powers == power]
            support = np.arange(1, 2**power + 1)
            logits = _log_stirling(self.discount)[customers[dishes], 1 : 2**power + 1]
            logits += np.log(weights[dishes])[:, None] * support
            cumulative = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            tables[dishes] += (
                cumulative < rng.random((len(dishes), 1)) * cumulative[:, -1:]
            ).sum(axis=1)
        frequent_dishes = multi_customer_dishes[powers > _EXACT_POWER]
        tables[frequent_dishes] = self._draw_for_crowds(
            customers[frequent_dishes], weights[frequent_dishes], rng
        )
        return tables

    def _draw_for_crowds(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample approximate table counts for dishes with many customers.

        The numbers of tables of each size ``s`` are approximately independent Poisson variables, tilted by
        ``(1 - slack) ** s`` so that the expected customer count matches. ``log(slack)`` is found by bisection.
        """
        low = np.full(len(customers), -700.0)
        high = np.zeros(len(customers))
        for _ in range(50):
            mid = (low + high) / 2
            too_many = np.log(weights) + np.log(-np.expm1(mid)) + (
                self.discount - 1
            ) * mid > np.log(customers)
            low = np.where(too_many, mid, low)
            high = np.where(too_many, high, mid)
        slack = np.exp(low)
        mean = weights / self.discount * (1 - slack**self.discount)
        variance = mean - customers * slack / (
            slack + (1 - self.discount) * (1 - slack)
        )
        noise = (rng.poisson(mean) - mean) * np.sqrt(np.clip(variance / mean, 0, 1))
        return np.clip(np.rint(1 + mean + noise), 1, customers)


@cache
def _log_stirling(discount: float) -> np.ndarray:
    """Return log generalized Stirling numbers, indexed by customer count and table count.

    The recurrence has two terms: the last customer either starts a new table or joins an existing one.
    """
    size = 2**_EXACT_POWER + 1
    log_values = np.full((size, size), -np.inf)
    log_values[0, 0] = log_values[1, 1] = 0.0
    for customers in range(1, size - 1):
        tables = np.arange(1, customers + 1)
        log_values[customers + 1, tables + 1] = log_values[customers, tables]
        existing_table_term = log_values[customers, tables] + np.log(
            customers - discount * tables
        )
        log_values[customers + 1, tables] = np.logaddexp(
            log_values[customers + 1, tables], existing_table_term
        )
    return log_values
