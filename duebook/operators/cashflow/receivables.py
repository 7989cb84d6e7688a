"""Arrears aging, monthly collections and cash flow projection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    day,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from duebook.functions.dates import (
    instalment_due_date,
    loan_months_since,
    month_label,
    month_start,
)
from duebook.functions.lending import is_active
from duebook.functions.numbers import first_match, sum_money, zero_if_null, percent
from duebook.operators.relations import join_loans
from duebook.policy import BOOK_DATE, DAYS_PER_MONTH

ARREARS_BUCKET_EDGES = (30, 60, 90)


def loan_arrears(payments: DataFrame, as_of: date = BOOK_DATE) -> DataFrame:
    """Return the overdue instalment count, amount and days past due for each loan in arrears.

    An instalment is overdue if it was due before ``as_of`` and unpaid on that date, regardless of
    its status. ``days`` is the age of the oldest overdue instalment.
    """
    is_unpaid = isnull("paid_date") | (col("paid_date") > as_of)
    return (
        payments.filter((col("due_date") < as_of) & is_unpaid)
        .groupBy("loan_id")
        .agg(
            datediff(lit(as_of), F.min("due_date")).alias("days"),
            count("*").alias("overdue_emis"),
            sum_money("emi_amount").alias("overdue_amount"),
        )
    )


def age_bucket(days: Column, edges: tuple[int, ...] = ARREARS_BUCKET_EDGES) -> Column:
    """Map days past due to an aging bucket defined by ``edges``, or ``Current`` if zero or null."""
    bounds = zip((0, *edges), edges, strict=False)
    buckets = ((days <= high, f"{low + 1}-{high}") for low, high in bounds)
    return first_match(
        [(zero_if_null(days) == 0, "Current"), *buckets], f"{edges[-1] + 1}+"
    )


def arrears_aging(
    customers: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    service_cities: DataFrame,
    as_of: date = BOOK_DATE,
    edges: tuple[int, ...] = ARREARS_BUCKET_EDGES,
) -> DataFrame:
    """Aggregate active loans and their overdue instalments by sales zone and aging bucket.

    Each loan is bucketed by its oldest overdue instalment. Loans with no matching customer or city
    are assigned to the ``Unknown`` zone.
    """
    bucketed_loans = (
        loans.filter(is_active())
        .join(loan_arrears(payments, as_of), "loan_id", "left")
        .withColumns(
            {"age_bucket": age_bucket(col("days"), edges), "total_loans": lit(1)}
        )
    )

    def sum_by_bucket(df: DataFrame, group_col: Column | str) -> DataFrame:
        return df.groupBy(group_col, "age_bucket").agg(
            F.sum("total_loans").alias("total_loans"),
            zero_if_null(F.sum("overdue_emis")).alias("overdue_emis"),
            sum_money("overdue_amount").alias("overdue_amount"),
        )

    # Pre-aggregate on each join key to avoid skew from large borrowers or cities.
    with_city = sum_by_bucket(bucketed_loans, "customer_id").join(
        customers, "customer_id", "left"
    )
    with_zone = sum_by_bucket(with_city, "city").join(service_cities, "city", "left")
    return sum_by_bucket(
        with_zone, coalesce("sales_zone", lit("Unknown")).alias("sales_zone")
    )


def monthly_collections(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum amounts due and collected per category and calendar month, with a running balance."""
    cash_flows = (
        join_loans(payments, loans.select("loan_id", "loan_category"))
        .groupBy(
            "loan_category",
            month_start("due_date").alias("due_month"),
            month_start("paid_date").alias("paid_month"),
        )
        .agg(sum_money("emi_amount").alias("amount"))
        .unpivot(
            ["loan_category", "amount"], ["due_month", "paid_month"], "side", "month"
        )
        .filter(isnotnull("month"))
    )
    is_due = col("side") == "due_month"
    amount = col("amount")
    monthly_totals = cash_flows.groupBy("loan_category", "month").agg(
        sum_money(when(is_due, amount)).alias("due_amount"),
        sum_money(when(~is_due, amount)).alias("collected_amount"),
    )
    cumulative_window = Window.partitionBy("loan_category").orderBy("month")
    balance = F.sum(col("due_amount") - col("collected_amount")).over(cumulative_window)
    return monthly_totals.select(
        "loan_category",
        month_label("month").alias("calendar_month"),
        "due_amount",
        "collected_amount",
        percent("collected_amount", "due_amount").alias("collection_pct"),
        balance.alias("uncollected_balance"),
    )


def cashflow_projection(loans: DataFrame, as_of: date = BOOK_DATE) -> DataFrame:
    """Project active loans' instalments due after ``as_of``, per category and month.

    Loans with the same disbursement date and tenure share a schedule, so only distinct schedules
    are exploded. Their cardinality depends on the date range and products, not on portfolio size.
    """
    next_month = col("next_month")
    tenure = col("tenure_months")
    months_elapsed = loan_months_since("disbursed_date", as_of)
    instalments = (
        loans.filter(is_active())
        .groupBy("loan_category", "disbursed_date", "tenure_months")
        .agg(count("*").alias("loans"), sum_money("emi_amount").alias("amount"))
        .withColumn("next_month", greatest(months_elapsed, lit(0)) + 1)
        .filter(next_month <= tenure)
        .withColumn("month_number", explode(sequence(next_month, tenure)))
        .withColumn(
            "due_date", instalment_due_date("disbursed_date", col("month_number"))
        )
    )
    # Only an instalment due on the 31st can be its loan's second in a calendar month.
    first_in_month = (day("due_date") <= DAYS_PER_MONTH) | (
        col("month_number") == next_month
    )
    return (
        instalments.groupBy("loan_category", month_start("due_date").alias("due_month"))
        .agg(
            F.sum("loans").alias("instalments"),
            F.sum(when(first_in_month, col("loans"))).alias("paying_loans"),
            sum_money("amount").alias("due_amount"),
        )
        .withColumn("due_month", month_label("due_month"))
    )
