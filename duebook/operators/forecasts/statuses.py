"""Markov chain forecast of the payment status distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    coalesce,
    col,
    element_at,
    explode,
    lag,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from duebook.functions.lending import is_active
from duebook.functions.numbers import first_match, safe_divide
from duebook.operators.relations import payment_histories
from duebook.policy import PAYMENT_STATUSES

STATES = range(len(PAYMENT_STATUSES))


def payment_status_forecast(
    loans: DataFrame, payments: DataFrame, months: int = 12
) -> DataFrame:
    """Forecast the expected number of active loans per category, payment status and month.

    Starts from each active loan's latest status in ``PAYMENT_STATUSES`` and applies the category's
    historical transition matrix. Rows with any other status are ignored. A status with no observed
    outgoing transitions is treated as absorbing, and loans are assumed to remain active.
    """

    def apply_transition(counts: Column) -> Column:
        matrix = col("chances")
        return array(
            *(sum(counts[src] * matrix[src][dst] for src in STATES) for dst in STATES)
        )

    distributions = aggregate(
        array_repeat(lit(0), months),
        array("start").cast("array<array<double>>"),
        lambda acc, _: array_append(acc, apply_transition(element_at(acc, -1))),
    )
    return (
        _build_markov_chains(loans, payments)
        .filter(array_max("start") > 0)
        .select("loan_category", posexplode(distributions).alias("months_ahead", "mix"))
        .select(
            "loan_category",
            "months_ahead",
            explode(map_from_arrays(lit(list(PAYMENT_STATUSES)), "mix")).alias(
                "payment_status", "expected_loans"
            ),
        )
    )


def _build_markov_chains(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Build each category's initial state vector (``start``) and transition matrix (``chances``).

    The initial state vector counts active loans by their latest status.
    """
    status = col("payment_status")
    state = col("state")
    state_index = first_match(
        (status == PAYMENT_STATUSES[index], index) for index in STATES
    )
    valid_payments = payments.filter(status.isin(*PAYMENT_STATUSES))
    histories = payment_histories(valid_payments, state_index.alias("state"))
    is_current = (col("is_last") & col("active")).alias("now")
    transitions = (
        histories.look_back(previous=lag(state).over(histories.window))
        .mark_ends()
        .join(loans.select("loan_id", "loan_category", is_active().alias("active")))
        .groupBy("loan_category", "previous", state, is_current)
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def transition_prob(src: int, dst: int) -> Column:
        is_outgoing = col("previous") == src
        prob = safe_divide(
            count_where(is_outgoing & (state == dst)), count_where(is_outgoing)
        )
        return coalesce(prob, lit(float(src == dst)))

    return transitions.groupBy("loan_category").agg(
        array(*(count_where(col("now") & (state == index)) for index in STATES)).alias(
            "start"
        ),
        array(
            [array([transition_prob(src, dst) for dst in STATES]) for src in STATES]
        ).alias("chances"),
    )
