"""Collections watchlists for loans and borrowers, and backtests of early-warning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    try_element_at,
    unix_date,
    when,
)

from duebook.functions.lending import is_active, is_defaulted, is_missed
from duebook.functions.numbers import MONEY_TOTAL, sum_money, zero_if_null, percent
from duebook.operators.measures import default_counts
from duebook.operators.relations import PAYMENT_ORDER, join_customers, join_loans
from duebook.plans.sizing import create_local_df
from duebook.plans.top_rows import top_n_per_group
from duebook.policy import MIN_CLUSTER_MISSES, MISS_CLUSTER_MONTHS, EARLY_MONTHS


def collections_watchlist(
    loans: DataFrame,
    payments: DataFrame,
    num_recent: int = MISS_CLUSTER_MONTHS,
    min_missed: int = MIN_CLUSTER_MISSES,
    early_months: int = EARLY_MONTHS,
) -> DataFrame:
    """Find active loans with recent misses, an early miss or a borrower with a defaulted loan."""
    latest_first = [desc(name) for name in PAYMENT_ORDER]
    outcomes = payments.select("loan_id", *PAYMENT_ORDER, is_missed().alias("missed"))
    recent_misses = (
        top_n_per_group(outcomes, ["loan_id"], latest_first, num_recent, "position")
        .groupBy("loan_id")
        .agg(count_if("missed").alias("recent_missed"))
    )
    all_misses = (
        payments.filter(is_missed())
        .groupBy("loan_id")
        .agg(
            F.min("month_number").alias("first_missed_month"),
            sum_money("emi_amount").alias("missed_amount"),
        )
    )
    defaulters = loans.filter(is_defaulted()).groupBy("customer_id").count()
    indicators = (
        join_customers(loans.filter(is_active()), defaulters, "left")
        .join(all_misses, "loan_id", "left")
        .join(recent_misses, "loan_id", "left")
        .select(
            "loan_id",
            "customer_id",
            zero_if_null("recent_missed").alias("recent_missed"),
            (col("first_missed_month") <= early_months)
            .eqNullSafe(True)
            .alias("early_miss"),
            zero_if_null("count").alias("other_defaults"),
            zero_if_null("missed_amount").cast(MONEY_TOTAL).alias("missed_amount"),
        )
    )
    return indicators.filter(
        (col("recent_missed") >= min_missed)
        | col("early_miss")
        | (col("other_defaults") > 0)
    )


def customer_missed_window(
    loans: DataFrame,
    payments: DataFrame,
    days: int = 180,
    min_missed: int = MIN_CLUSTER_MISSES,
) -> DataFrame:
    """Find borrowers with at least ``min_missed`` misses in any rolling window of ``days`` days.

    Misses across all of a borrower's loans are aggregated by due date first, so the window holds
    at most one row per calendar day.
    """
    misses = join_loans(
        payments.filter(is_missed()), loans.select("loan_id", "customer_id")
    )
    trailing_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("due_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return (
        misses.groupBy("customer_id", "due_date")
        .count()
        .withColumn("missed", F.sum("count").over(trailing_window))
        .filter(col("missed") >= min_missed)
        .groupBy("customer_id")
        .agg(
            F.max("missed").alias("worst_missed_count"),
            F.min("due_date").alias("first_flag_date"),
        )
    )


def early_warning_backtest(
    loans: DataFrame, payments: DataFrame, max_horizon: int = 12, max_missed: int = 3
) -> DataFrame:
    """Compute precision and recall for a grid of early-warning rules.

    Each rule flags loans with a miss in at least ``min_missed`` of their first ``horizon_months``
    months. Only a loan's first few missed months affect the result, so loans are pre-aggregated by
    those months and the rules are evaluated on the counts rather than on individual loans.
    """
    missed_months = (
        payments.filter(is_missed() & (col("month_number") <= max_horizon))
        .select("loan_id", "month_number")
        .distinct()
    )
    first_misses = (
        top_n_per_group(
            missed_months, ["loan_id"], [col("month_number")], max_missed, "position"
        )
        .groupBy("loan_id")
        .agg(sort_array(collect_list(greatest("month_number", lit(1)))).alias("months"))
    )
    pattern_counts = default_counts(
        loans.join(first_misses, "loan_id", "left"), "months"
    )
    zero_counts = create_local_df(
        loans.sparkSession, [(None, 0, 0)], pattern_counts.schema
    )

    flagged = try_element_at("months", "min_missed") <= col("horizon_months")
    return (
        pattern_counts.union(zero_counts)
        .withColumn("horizon_months", explode(sequence(lit(1), lit(max_horizon))))
        .withColumn("min_missed", explode(sequence(lit(1), lit(max_missed))))
        .groupBy("horizon_months", "min_missed")
        .agg(
            zero_if_null(F.sum(when(flagged, col("total_loans")))).alias(
                "flagged_loans"
            ),
            zero_if_null(F.sum(when(flagged, col("defaults")))).alias(
                "flagged_defaults"
            ),
            F.sum("defaults").alias("all_defaults"),
        )
        .withColumn("precision_pct", percent("flagged_defaults", "flagged_loans"))
        .withColumn("recall_pct", percent("flagged_defaults", "all_defaults"))
        .drop("all_defaults")
    )
