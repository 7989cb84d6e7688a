"""Rule-based probabilities of loan default and missed instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from duebook.functions.lending import is_defaulted, miss_chance
from duebook.functions.scorecard import (
    PROBABILITY_SCALE,
    has_scorecard_category,
    scorecard_points,
)
from duebook.operators.relations import streak_after, streak_histories, join_customers
from duebook.policy import SCORECARD, STREAK_RULE, Scorecard, StreakRule


def scorable_loans(
    loans: DataFrame, customers: DataFrame, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Return loans covered by the scorecard, with customer columns and scorecard ``points``."""
    eligible = join_customers(
        loans.filter(has_scorecard_category(scorecard)), customers.drop("city")
    )
    return eligible.withColumn("points", scorecard_points(scorecard))


def default_probability(
    loans: DataFrame, customers: DataFrame, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Add ``default_probability`` to every loan; null for an unknown customer or category."""
    probability = (scorecard_points(scorecard) / PROBABILITY_SCALE).alias(
        "default_probability"
    )
    return join_customers(loans, customers.drop("city"), "left").select(
        *loans.columns, probability
    )


def missed_streak(payments: DataFrame) -> DataFrame:
    """Compute the missed-payment streak before and after each payment.

    A missed payment increments the streak. Any other payment decrements it, to a minimum of 0,
    rather than resetting it.
    """
    streaks = streak_histories(payments).rows.withColumn("streak_after", streak_after())
    return streaks.select("emi_id", "loan_id", "streak_before", "streak_after")


def miss_probability(
    payments: DataFrame,
    scored_loans: DataFrame,
    flag_col: str | None = None,
    rule: StreakRule = STREAK_RULE,
) -> DataFrame:
    """Compute each instalment's rule-based miss probability, conditional on the loan's outcome.

    ``scored_loans`` is the output of ``default_probability``; payments with no matching loan are
    excluded. Defaults are identified by ``flag_col`` if given, otherwise by loan status. Because
    it uses the known outcome, the result is descriptive and not a forecast.
    """
    has_defaulted = col(flag_col) if flag_col else is_defaulted()
    defaulter_base_prob = col("default_probability") * rule.defaulter_share
    base_prob = when(has_defaulted, defaulter_base_prob).otherwise(rule.base)
    joined = streak_histories(payments).join(
        scored_loans.select("loan_id", base_prob.alias("base"))
    )
    probability = miss_chance(col("streak_before"), rule, col("base"))
    return joined.select("emi_id", "loan_id", probability.alias("miss_probability"))
