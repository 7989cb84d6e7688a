"""Fixed-weight default-risk scorecard, evaluated on loans joined with their borrowers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, when

from duebook.functions.numbers import first_match, is_product_less_than
from duebook.policy import SCORECARD, Scorecard

# Scores are integer millionths: enough precision for four-decimal weights times two-decimal factors.
PROBABILITY_SCALE = 1_000_000
FACTOR_SCALE = 100

# Maps band name to (condition, weight) for one attribute. The first matching band applies.
Bands = dict[str, tuple[Column, float]]


def exceeds_income_multiple(multiple: int) -> Column:
    """Check whether the principal exceeds a multiple of annual income (income is floored at 1)."""
    income = col("monthly_income")
    amount = col("loan_amount")
    exceeds_limit = is_product_less_than(income, 12 * multiple, amount, 1)
    return when(income > 0, exceeds_limit).otherwise(amount > multiple)


def scorecard_bands(scorecard: Scorecard = SCORECARD) -> dict[str, Bands]:
    """Return the scorecard's bands, keyed by attribute."""
    score = col("credit_score")
    category = col("loan_category")
    (tenure_threshold, tenure_weight), (age_threshold, age_weight) = (
        scorecard.tenure_from,
        scorecard.age_under,
    )
    return {
        "loan_to_income": {
            f"ratio_over_{threshold}": (exceeds_income_multiple(threshold), weight)
            for threshold, weight in scorecard.ratio_over
        },
        "credit_score": {
            **{
                f"score_under_{threshold}": (score < threshold, weight)
                for threshold, weight in scorecard.score_under
            },
            **{
                f"score_over_{threshold}": (score > threshold, weight)
                for threshold, weight in scorecard.score_over
            },
        },
        "loan_category": {
            name: (category == name, factor)
            for name, factor in scorecard.category_factors
        },
        "employment_type": {
            name: (col("employment_type") == name, weight)
            for name, weight in scorecard.employment
        },
        "tenure_months": {
            "long_tenure": (col("tenure_months") >= tenure_threshold, tenure_weight)
        },
        "age": {"young": (col("age") < age_threshold, age_weight)},
    }


def has_scorecard_category(scorecard: Scorecard = SCORECARD) -> Column:
    """Check whether the scorecard defines a factor for the loan's category."""
    return col("loan_category").isin(
        [category for category, _ in scorecard.category_factors]
    )


def scorecard_points(scorecard: Scorecard = SCORECARD) -> Column:
    """Compute the probability of default as integer points, scaled by ``PROBABILITY_SCALE``.

    Integer points keep equality and band threshold comparisons exact. Returns null for an unknown
    category or a missing input.
    """
    bands = scorecard_bands(scorecard)

    def scaled_weight(attribute: str, scale: int) -> Column:
        cases = bands[attribute].values()
        return first_match(
            ((condition, round(value * scale)) for condition, value in cases), 0
        )

    scale = PROBABILITY_SCALE // FACTOR_SCALE
    borrower_risks = (
        scaled_weight(name, scale) for name in ("loan_to_income", "credit_score")
    )
    risk = sum(borrower_risks, round(scorecard.base * scale))
    adjustments = sum(
        scaled_weight(name, PROBABILITY_SCALE)
        for name in ("tenure_months", "age", "employment_type")
    )
    raw_score = risk * scaled_weight("loan_category", FACTOR_SCALE) + adjustments

    is_scorable = has_scorecard_category(scorecard)
    for name in (
        "loan_amount",
        "tenure_months",
        "monthly_income",
        "credit_score",
        "age",
    ):
        is_scorable &= isnotnull(name)
    lower, upper = (lit(round(bound * PROBABILITY_SCALE)) for bound in scorecard.bounds)
    return when(is_scorable, greatest(least(raw_score, upper), lower))
