"""Calibration, discrimination and population stability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, log

from duebook.functions.dates import month_label, month_start
from duebook.functions.numbers import band_index, zero_if_null, percent, safe_divide
from duebook.functions.scorecard import PROBABILITY_SCALE
from duebook.operators.measures import roll_up_default_counts, default_counts
from duebook.operators.portfolio.breakdowns import SMOOTHING
from duebook.operators.relations import join_customers
from duebook.operators.rules.scoring import scorable_loans
from duebook.plans.sizing import create_local_df
from duebook.policy import SCORE_BAND_EDGES, SCORECARD, Scorecard


def scorecard_calibration(
    loans: DataFrame,
    customers: DataFrame,
    num_bands: int = 20,
    scorecard: Scorecard = SCORECARD,
) -> DataFrame:
    """Compute expected and actual defaults and the Brier score per equal-width probability band."""
    counts = default_counts(scorable_loans(loans, customers, scorecard), "points")
    prob = col("points") / PROBABILITY_SCALE
    defaults = col("defaults")
    squared_error = (
        defaults * (1 - prob) ** 2 + (col("total_loans") - defaults) * prob**2
    )
    band = floor(col("points").cast("long") * num_bands / PROBABILITY_SCALE).cast("int")
    return counts.groupBy(band.alias("band")).agg(
        F.sum("total_loans").alias("total_loans"),
        F.sum(defaults).alias("defaults"),
        F.sum(prob * col("total_loans")).alias("expected_defaults"),
        (F.sum(squared_error) / F.sum("total_loans")).alias("brier_score"),
    )


def score_discrimination(
    loans: DataFrame, customers: DataFrame, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Compute the exact AUC and Kolmogorov-Smirnov statistic for the scorecard and credit score.

    Both metrics use counts per distinct score, avoiding a loan-level sort or pairwise comparison.
    """
    risk_scores = {
        "scorecard": col("points").cast("double"),
        "credit_score": -col("credit_score").cast("double"),
    }
    joint_counts = default_counts(
        scorable_loans(loans, customers, scorecard), "points", "credit_score"
    )
    by_score = joint_counts.withColumns(risk_scores).unpivot(
        ["total_loans", "defaults"], list(risk_scores), "score_name", "risk"
    )
    placeholder_rows = [(0, 0, name, 0.0) for name in risk_scores]
    placeholders = create_local_df(
        loans.sparkSession, placeholder_rows, by_score.schema
    )
    counts = roll_up_default_counts(
        by_score.union(placeholders), "score_name", "risk"
    ).withColumn("non_defaults", col("total_loans") - col("defaults"))

    window = Window.partitionBy("score_name")

    def compute_pmf_cdf(outcome: str) -> tuple[Column, Column]:
        """Return the fraction of the outcome's loans at (PMF) and up to (CDF) each risk score."""
        total = F.sum(outcome).over(window)
        return safe_divide(outcome, total), safe_divide(
            F.sum(outcome).over(window.orderBy("risk")), total
        )

    (bad_pmf, bad_cdf), (good_pmf, good_cdf) = compute_pmf_cdf(
        "defaults"
    ), compute_pmf_cdf("non_defaults")
    roc_steps = counts.withColumns(
        {"area": bad_pmf * (good_cdf - good_pmf / 2), "gap": F.abs(bad_cdf - good_cdf)}
    )
    return roc_steps.groupBy("score_name").agg(
        zero_if_null(F.sum("defaults")).alias("defaults"),
        zero_if_null(F.sum("non_defaults")).alias("non_defaults"),
        F.sum("area").alias("auc"),
        F.max("gap").alias("ks"),
    )


def approval_cutoffs(
    loans: DataFrame, customers: DataFrame, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Compute approval and default metrics for loans scoring at or below each scorecard cutoff."""
    counts = default_counts(scorable_loans(loans, customers, scorecard), "points")
    cutoff_window = Window.orderBy("points")
    global_window = Window.partitionBy()
    approved, defaults = (
        F.sum(name).over(cutoff_window) for name in ("total_loans", "defaults")
    )
    total_defaults = F.sum("defaults").over(global_window)
    return counts.select(
        (col("points") / PROBABILITY_SCALE).alias("cutoff"),
        approved.alias("approved_loans"),
        defaults.alias("approved_defaults"),
        percent(approved, F.sum("total_loans").over(global_window)).alias(
            "approval_pct"
        ),
        percent(defaults, approved).alias("default_rate_pct"),
        percent(total_defaults - defaults, total_defaults).alias(
            "defaults_avoided_pct"
        ),
    )


def credit_band_drift(
    loans: DataFrame, customers: DataFrame, edges: Sequence[int] = SCORE_BAND_EDGES
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of credit score bands.

    Each month is compared against all prior months combined.
    """
    bands = [f"band_{index}" for index in range(len(edges) + 1)]
    monthly_counts = (
        join_customers(loans, customers.select("customer_id", "credit_score"))
        .withColumn("band", band_index(col("credit_score"), edges))
        .groupBy(month_start("disbursed_date").alias("month"))
        .agg(
            count("*").alias("total_loans"),
            *(
                count_if(col("band") == index).alias(name)
                for index, name in enumerate(bands)
            ),
        )
    )
    prior_window = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    prior_loans = F.sum("total_loans").over(prior_window)

    def compute_psi_term(band: str) -> Column:
        actual = (col(band) + SMOOTHING) / (col("total_loans") + SMOOTHING * len(bands))
        expected = (F.sum(band).over(prior_window) + SMOOTHING) / (
            prior_loans + SMOOTHING * len(bands)
        )
        return (actual - expected) * log(actual / expected)

    return monthly_counts.select(
        month_label("month").alias("disbursed_month"),
        "total_loans",
        zero_if_null(prior_loans).alias("earlier_loans"),
        sum(map(compute_psi_term, bands), lit(0.0)).alias("stability_index"),
    )
