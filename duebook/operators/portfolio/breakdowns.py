"""Default rates across combinations of borrower and loan attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode, lit, log, when

from duebook.functions.numbers import percent
from duebook.functions.scorecard import exceeds_income_multiple
from duebook.operators.measures import (
    roll_up_default_counts,
    default_counts,
    with_default_rate,
)
from duebook.operators.relations import join_customers

# Additive smoothing constant, applied to every count in a distribution to avoid log(0).
SMOOTHING = 0.5


def default_rate_cube(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Count loans, defaults and distinct borrowers by category, employment type, city and year.

    Returns all grouping sets of the four dimensions, with null meaning "all". Borrower counts are
    exact. They are additive across employment type and city, as a borrower has only one of each.
    Only the four grouping sets of category and year are therefore expanded per borrower, rather
    than all sixteen.
    """
    year = F.year("disbursed_date").alias("disbursed_year")
    base_counts = default_counts(loans, "customer_id", "loan_category", year).join(
        customers.select("customer_id", "employment_type", "city"), "customer_id"
    )
    dimensions = ["loan_category", "employment_type", "city", "disbursed_year"]

    def expand_grouping_sets(df: DataFrame, columns: list[str]) -> DataFrame:
        for name in columns:
            df = df.withColumn(name, explode(array(name, lit(None))))
        return df

    def sum_measures(df: DataFrame) -> DataFrame:
        measures = ("total_loans", "defaults", "borrowers")
        return df.groupBy(*dimensions).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    expanded = expand_grouping_sets(base_counts, ["loan_category", "disbursed_year"])
    per_borrower = roll_up_default_counts(expanded, "customer_id", *dimensions)
    totals = sum_measures(per_borrower.withColumn("borrowers", lit(1)))
    return with_default_rate(
        sum_measures(expand_grouping_sets(totals, ["employment_type", "city"]))
    )


def default_driver_strength(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute weight of evidence (WoE) per attribute value and information value per attribute."""

    def to_yes_no(condition: Column) -> Column:
        return when(condition, "yes").otherwise("no")

    factors = {
        "loan_category": col("loan_category"),
        "employment_type": col("employment_type"),
        "city": col("city"),
        "young": to_yes_no(col("age") < 28),
        "long_tenure": to_yes_no(col("tenure_months") >= 60),
        "low_score": to_yes_no(col("credit_score") < 600),
        "high_ratio": to_yes_no(exceeds_income_multiple(5)),
    }
    segments = default_counts(
        join_customers(loans, customers),
        *(value.alias(name) for name, value in factors.items()),
    )
    by_factor = segments.unpivot(
        ["total_loans", "defaults"], [*factors], "factor", "factor_value"
    )
    counts = roll_up_default_counts(by_factor, "factor", "factor_value")

    bad = col("defaults") + SMOOTHING
    good = col("total_loans") - col("defaults") + SMOOTHING
    # Information value (IV) is the difference in mean log odds between bad and good loans.
    log_odds = log(bad / good)
    iv = F.sum(bad * log_odds) / F.sum(bad) - F.sum(good * log_odds) / F.sum(good)
    factor_stats = counts.groupBy("factor").agg(
        F.sum(bad).alias("all_bad"),
        F.sum(good).alias("all_good"),
        when((count("*") > 1) & (iv > 0), iv).otherwise(0.0).alias("information_value"),
    )
    woe = log((bad / col("all_bad")) / (good / col("all_good")))
    return counts.join(broadcast(factor_stats), "factor").select(
        *counts.columns, woe.alias("weight_of_evidence"), "information_value"
    )


def repeat_default_matrix(loans: DataFrame) -> DataFrame:
    """Compute the default rate of defaulters' other loans for each pair of loan categories.

    Pair counts are products of each borrower's per-category counts, which avoids a loan-level
    self-join.
    """
    borrower_counts = default_counts(loans, "customer_id", "loan_category")
    defaulted = borrower_counts.filter(col("defaults") > 0).select(
        "customer_id",
        col("loan_category").alias("defaulted_category"),
        col("defaults").alias("first_loans"),
    )
    other_counts = borrower_counts.withColumnRenamed("loan_category", "other_category")
    self_pair = (col("defaulted_category") == col("other_category")).cast("int")
    pair_counts = (
        defaulted.join(other_counts, "customer_id")
        .filter(col("total_loans") > self_pair)
        .groupBy("defaulted_category", "other_category")
        .agg(
            F.sum(col("first_loans") * (col("total_loans") - self_pair)).alias(
                "loan_pairs"
            ),
            count("*").alias("borrowers"),
            F.sum(col("first_loans") * (col("defaults") - self_pair)).alias(
                "also_defaulted"
            ),
        )
    )
    baseline = default_counts(loans, col("loan_category").alias("other_category"))
    return pair_counts.join(baseline, "other_category").select(
        *pair_counts.columns,
        percent("also_defaulted", "loan_pairs").alias("repeat_rate_pct"),
        percent("defaults", "total_loans").alias("base_rate_pct"),
    )
