"""Effective (reducing-balance) interest rates for flat-rate loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

# Convergence is quadratic: five iterations reach double precision from any loan's initial guess.
NEWTON_STEPS = 6


def with_monthly_rate(loans: DataFrame) -> DataFrame:
    """Add ``monthly_rate``: the reducing-balance rate at which the instalments repay the principal.

    The rate is 0 if the instalments total no more than the principal, and null unless principal,
    instalment and tenure are all positive. The instalment per unit of principal is convex in the
    rate, with a slope between 1/2 and 1, so Newton's method converges to the root from above.
    """
    principal = col("loan_amount")
    emi = col("emi_amount")
    tenure = col("tenure_months")
    has_valid_terms = (principal > 0) & (emi > 0) & (tenure > 0)
    interest = (emi * tenure - principal).cast("double")
    initial_guess = 2 * interest / principal / (tenure.cast("double") + 1)
    df = loans.withColumns(
        {
            "_target": try_divide(emi.cast("double"), principal),
            "monthly_rate": when(has_valid_terms & (interest > 0), initial_guess),
        }
    )

    rate = col("monthly_rate")
    repaid = col("_repaid")
    repaid_fraction = -expm1(log1p(rate) * -1.0 * tenure)
    slope = (1 - rate * tenure * (1 - repaid) / (repaid * (1 + rate))) / repaid
    # The formulas lose precision near a zero rate, so clamp to the known bounds for stability.
    step = (rate / repaid - col("_target")) / greatest(least(slope, lit(1.0)), lit(0.5))
    next_rate = greatest(rate - step, rate / 2)
    for _ in range(NEWTON_STEPS):
        df = df.withColumn("_repaid", repaid_fraction).withColumn(
            "monthly_rate", next_rate
        )
    final_rate = when(has_valid_terms, coalesce(rate, lit(0.0)))
    return df.select(*loans.columns, final_rate.alias("monthly_rate"))


def effective_interest_rate(loans: DataFrame) -> DataFrame:
    """Compute each loan's annual reducing-balance rate, in percent, from its recorded EMI."""
    # Cast to 12 decimal places first so floating-point error can't round a tie the wrong way.
    annual_rate = (col("monthly_rate") * 1200).cast("decimal(38,12)")
    rounded_rate = F.round(annual_rate, 4).cast("double").alias("effective_rate_pct")
    return with_monthly_rate(loans).select("loan_id", rounded_rate)
