"""Approximate percentiles and distinct counts from sketches built per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    year,
)

from duebook.functions.dates import month_label, month_start
from duebook.functions.lending import is_defaulted, is_late, is_missed
from duebook.functions.numbers import band_index
from duebook.operators.relations import join_customers, join_loans
from duebook.operators.reports.borrowers import scored_customers
from duebook.plans.workspace import materialize

# A percentile's rank error is at most 1 / PERCENTILE_ACCURACY of its group's row count.
PERCENTILE_ACCURACY = 2_000

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def approx_risk_quartiles(
    customers: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Assign each scored customer a risk quartile (1 = highest risk) using approximate cutoffs.

    This avoids a global sort, and tied scores get the same quartile.
    """
    score_col = "composite_risk_score"
    df = materialize(
        scored_customers(customers, loans, payments).select("customer_id", score_col)
    )
    cutoffs = df.approxQuantile(score_col, [0.25, 0.5, 0.75], 1 / accuracy)
    return df.withColumn(
        "risk_quartile", (4 - band_index(col(score_col), cutoffs)).cast("long")
    )


def approx_ratio_percentiles(
    loans: DataFrame,
    customers: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Estimate percentiles of the loan-to-annual-income ratio, per category and default status."""
    incomes = customers.filter(col("monthly_income") > 0).select(
        "customer_id", "monthly_income"
    )
    ratio = col("loan_amount") / (col("monthly_income") * 12.0)
    ratio_percentiles = percentile_approx(
        ratio, [level / 100 for level in percentiles], accuracy
    )
    ratio_by_percentile = map_from_arrays(lit(list(percentiles)), "ratios")
    return (
        join_customers(loans, incomes)
        .groupBy("loan_category", is_defaulted().alias("defaulted"))
        .agg(count("*").alias("total_loans"), ratio_percentiles.alias("ratios"))
        .select("*", explode(ratio_by_percentile).alias("percentile", "ratio"))
        .select("loan_category", "defaulted", "percentile", "total_loans", "ratio")
    )


def approx_lateness_percentiles(
    customers: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Estimate ``days_late`` percentiles for late payments, per due month and employment type."""
    enriched_loans = join_customers(
        loans, customers.select("customer_id", "employment_type")
    )
    late_payments = payments.filter(is_late() & isnotnull("days_late"))
    days_late = percentile_approx(
        "days_late", [level / 100 for level in percentiles], accuracy
    )
    return (
        join_loans(late_payments, enriched_loans.select("loan_id", "employment_type"))
        .groupBy(month_start("due_date").alias("due_month"), "employment_type")
        .agg(
            count("*").alias("late_emis"),
            *(
                days_late[index].alias(f"p{level}_days")
                for index, level in enumerate(percentiles)
            ),
        )
        .withColumn("due_month", month_label("due_month"))
    )


def approx_borrowers_with_misses(
    loans: DataFrame, payments: DataFrame, months: int = 6
) -> DataFrame:
    """Estimate monthly, rolling and cumulative counts of distinct borrowers with a missed payment.

    Missed payments are scanned once to build one HyperLogLog sketch per month. The sketches are
    then merged for the rolling window of ``months`` months and for the cumulative count.
    """
    sketches = (
        join_loans(payments.filter(is_missed()), loans.select("loan_id", "customer_id"))
        .groupBy(month_start("due_date").alias("month"))
        .agg(
            count("*").alias("missed_emis"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("borrowers"),
        )
    )
    month_window = Window.orderBy(year("month") * 12 + month("month"))

    def estimate_borrowers(window: WindowSpec) -> Column:
        return hll_sketch_estimate(hll_union_agg("borrowers").over(window))

    return sketches.select(
        month_label("month").alias("due_month"),
        "missed_emis",
        hll_sketch_estimate("borrowers").alias("borrowers_month"),
        estimate_borrowers(month_window.rangeBetween(1 - months, 0)).alias(
            f"borrowers_{months}mo"
        ),
        estimate_borrowers(month_window).alias("borrowers_to_date"),
    )
