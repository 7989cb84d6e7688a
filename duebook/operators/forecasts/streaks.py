"""Forecasts of missed payments and eventual default, given a loan's missed-payment streak."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, get, greatest, least, lit, when

from duebook.functions.lending import is_active, is_missed, miss_streak_delta
from duebook.functions.numbers import clamp, zero_if_null
from duebook.operators.relations import (
    payment_histories,
    streak_after,
    streak_histories,
)
from duebook.plans.sizing import collect_bounded, create_local_df
from duebook.policy import CLOSED, DEFAULTED, STREAK_RULE, StreakRule


def eventual_default_by_streak(
    loans: DataFrame, payments: DataFrame, max_streak: int = 5
) -> DataFrame:
    """Estimate the probability of eventual default per streak length from observed transitions.

    Streaks are capped at ``max_streak``. After its last payment, a defaulted or closed loan
    transitions to the matching absorbing state; an open loan has no final transition. Spark counts
    the transitions in the ledger, and the small absorbing Markov chain is solved on the driver.
    """
    n_states = max_streak + 1
    default = n_states
    repaid = n_states + 1
    censored = n_states + 2
    status = col("loan_status")
    outcome = (
        when(status == DEFAULTED, default)
        .when(status == CLOSED, repaid)
        .otherwise(censored)
    )
    transitions = (
        streak_histories(payments)
        .mark_ends()
        .join(loans.select("loan_id", outcome.alias("ending")))
        .groupBy(
            when(~col("is_first"), least("streak_before", lit(max_streak))).alias(
                "before"
            ),
            least(streak_after(), lit(max_streak)).alias("state"),
            when(col("is_last"), col("ending")).otherwise(censored).alias("ending"),
        )
        .count()
    )

    counts = np.zeros((n_states, n_states + 2), dtype=np.int64)
    seen = set()
    for prev_state, state, end_state, count in collect_bounded(
        transitions, 3 * n_states * (n_states + 1)
    ):
        seen.add(state)
        if prev_state is not None:
            counts[prev_state, state] += count
        if end_state != censored:
            counts[state, end_state] += count
    probs = _absorption_probabilities(counts, default)
    rows = [
        (state, int(counts[state].sum()), float(probs[state])) for state in sorted(seen)
    ]
    schema = "streak_state int, moves long, default_chance double"
    return create_local_df(loans.sparkSession, rows, schema)


def expected_misses_ahead(
    loans: DataFrame, payments: DataFrame, rule: StreakRule = STREAK_RULE
) -> DataFrame:
    """Compute expected missed payments over each active loan's remaining term under ``rule``."""
    histories = payment_histories(payments, is_missed().alias("missed"))
    streaks = histories.closing_balances(
        "current_streak", miss_streak_delta(col("missed"))
    )
    last_posted_month = greatest("month_number", lit(0))
    remaining_emis = (
        greatest(col("tenure_months"), last_posted_month) - last_posted_month
    )
    forecast_misses = expected_misses(
        col("current_streak"), col("remaining_emis"), rule
    )
    return (
        loans.filter(is_active())
        .join(streaks, "loan_id", "left")
        .select(
            "loan_id",
            zero_if_null("current_streak").alias("current_streak"),
            remaining_emis.alias("remaining_emis"),
        )
        .withColumn("expected_misses", forecast_misses)
    )


def expected_misses(
    streak: Column, instalments: Column, rule: StreakRule = STREAK_RULE
) -> Column:
    """Return the exact expected number of misses in the next n instalments, given a streak.

    Once the miss probability reaches 1 the streak only grows, so payments occur only in a few low
    streak states. With Q the transition matrix between those states and q their payment
    probabilities, the expected number of payments is (I + Q + ... + Q^(n-1)) q. Diagonalizing Q
    reduces this to a short sum of geometric series, whose cost is independent of n.
    """
    if rule.step <= 0 or rule.base <= 0:
        raise ValueError("The streak rule needs a positive base and step")
    miss_probs = np.arange(rule.base, 1 - 1e-12, rule.step)
    if not miss_probs.size:
        return instalments.cast("double")
    eigenvalues, weights = _payment_eigenmodes(miss_probs)
    state = least(streak, lit(miss_probs.size)).cast("int")
    expected_payments = sum(
        get(lit(weights[:, mode]), state) * _geometric_sum(eigenvalue, instalments)
        for mode, eigenvalue in enumerate(eigenvalues.tolist())
    )
    return clamp(instalments - zero_if_null(expected_payments), 0.0, instalments)


def _payment_eigenmodes(miss_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of Q and their weights in each streak state's payment probability.

    A streak changes by at most one per step, so the transition matrix Q is tridiagonal and can be
    symmetrized by diagonal scaling.
    """
    up_probs = miss_probs[:-1]
    down_probs = 1 - miss_probs[1:]
    scale = np.sqrt(np.cumprod([1, *(up_probs / down_probs)]))
    symmetric = np.diag(np.sqrt(up_probs * down_probs), -1)
    symmetric[0, 0] = 1 - miss_probs[0]
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric, UPLO="L")
    weights = eigenvectors * (scale * (1 - miss_probs) @ eigenvectors) / scale[:, None]
    if not np.allclose(weights.sum(axis=1), 1 - miss_probs, rtol=0, atol=1e-9):
        raise ValueError(
            "The streak rule's step is too small for an exact result in doubles"
        )
    return eigenvalues, weights


def _geometric_sum(ratio: float, n_terms: Column) -> Column:
    """Sum ``n_terms`` of 1 + ratio + ratio^2 + ..., avoiding cancellation when ratio is near 1."""
    if ratio >= 1:
        return n_terms
    if ratio > 0:
        return expm1(n_terms * math.log(ratio)) / (ratio - 1)
    return (1 - F.pow(lit(ratio), n_terms)) / (1 - ratio)


def _absorption_probabilities(counts: np.ndarray, target: int) -> np.ndarray:
    """Compute each state's probability of eventually reaching ``target`` from transition counts."""
    n_states = len(counts)
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Exclude states that can't reach the target: a closed class would make the system singular.
    can_reach_target = counts[:, target] > 0
    for _ in range(n_states):
        can_reach_target |= counts[:, :n_states] @ can_reach_target > 0
    indices = np.flatnonzero(can_reach_target)
    result = np.zeros(n_states)
    result[indices] = np.linalg.solve(
        np.eye(indices.size) - probs[np.ix_(indices, indices)], probs[indices, target]
    )
    return result.clip(0, 1)
