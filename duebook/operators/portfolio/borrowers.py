"""Point-in-time analyses of borrower risk and repayment history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from duebook.functions.lending import is_missed
from duebook.functions.numbers import zero_if_null, percent
from duebook.operators.relations import join_customers, join_loans
from duebook.operators.reports.borrowers import composite_risk_score, with_risk_tiles
from duebook.plans.joins import skew_aware_join
from duebook.plans.workspace import materialize
from duebook.policy import BOOK_DATE

YEAR_BEFORE_BOOK_DATE = BOOK_DATE.replace(year=BOOK_DATE.year - 1)


def risk_quartile_migration(
    customers: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    start_date: date = YEAR_BEFORE_BOOK_DATE,
    end_date: date = BOOK_DATE,
) -> DataFrame:
    """Count customer transitions between exact risk quartiles from ``start_date`` to ``end_date``.

    Scores use the payments due on or before each date. Quartile 0 means "not scored yet".
    """
    is_due_by_start = col("due_date") <= start_date
    per_loan = (
        payments.filter(col("due_date") <= end_date)
        .groupBy("loan_id")
        .agg(
            count_if(is_due_by_start).alias("from_emis"),
            count_if(is_due_by_start & is_missed()).alias("from_missed"),
            count("*").alias("to_emis"),
            count_if(is_missed()).alias("to_missed"),
        )
    )
    scores = materialize(
        per_loan.join(loans.select("loan_id", "customer_id"), "loan_id")
        .groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in per_loan.columns[1:]))
        .join(customers, "customer_id")
        .select(
            "customer_id",
            composite_risk_score("from_missed", "from_emis").alias("from_score"),
            composite_risk_score("to_missed", "to_emis").alias("to_score"),
        )
    )
    baseline = with_risk_tiles(
        scores.dropna(subset="from_score"), "from_score", 4, "from_quartile"
    )
    transitions = (
        with_risk_tiles(scores, "to_score", 4, "to_quartile")
        .join(baseline.select("customer_id", "from_quartile"), "customer_id", "left")
        .groupBy(zero_if_null("from_quartile").alias("from_quartile"), "to_quartile")
        .agg(count("*").alias("borrowers"))
    )
    from_quartile_total = F.sum("borrowers").over(Window.partitionBy("from_quartile"))
    return transitions.withColumn(
        "share_pct", percent("borrowers", from_quartile_total)
    )


def borrower_history_at_disbursement(
    loans: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count the borrower's loans, instalments and misses strictly before each loan's disbursement.

    Loans and payments are unioned and aggregated to at most one row per borrower per day. Payments
    due on or after the borrower's last disbursement can't affect the result and are dropped first.
    """
    last_loans = loans.groupBy("customer_id").agg(
        F.max("disbursed_date").alias("last_disbursed")
    )
    loan_borrowers = join_customers(loans.select("loan_id", "customer_id"), last_loans)
    instalments = (
        join_loans(payments, loan_borrowers)
        .filter(col("due_date") < col("last_disbursed"))
        .select("customer_id", "due_date", lit(False), is_missed())
    )
    disbursements = loans.select("customer_id", "disbursed_date", lit(True), lit(False))
    daily_counts = (
        disbursements.union(instalments)
        .toDF("customer_id", "day", "is_loan", "missed")
        .groupBy("customer_id", "day")
        .agg(
            count_if("is_loan").alias("loans"),
            count_if(~col("is_loan")).alias("emis"),
            count_if("missed").alias("missed"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    prior_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    last_missed_date = F.max(when(col("missed") > 0, col("day"))).over(prior_window)
    history_cols = {
        "earlier_loans": zero_if_null(F.sum("loans").over(prior_window)),
        "earlier_emis": zero_if_null(F.sum("emis").over(prior_window)),
        "earlier_missed": zero_if_null(F.sum("missed").over(prior_window)),
        "days_since_miss": datediff("day", last_missed_date),
    }
    snapshots = (
        daily_counts.withColumns(history_cols)
        .filter(col("loans") > 0)
        .select("customer_id", col("day").alias("disbursed_date"), *history_cols)
    )
    joined = skew_aware_join(
        loans, snapshots, ["customer_id", "disbursed_date"], row_id="loan_id"
    )
    return joined.select("loan_id", *history_cols)
