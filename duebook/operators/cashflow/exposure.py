"""Credit exposure by loan category and borrower."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    desc,
    greatest,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from duebook.functions.lending import elapsed_months, is_active
from duebook.functions.numbers import sum_money, percent, safe_divide, to_wide_decimal
from duebook.functions.scorecard import PROBABILITY_SCALE
from duebook.operators.rules.scoring import scorable_loans
from duebook.plans.top_rows import top_n_per_group
from duebook.policy import BOOK_DATE, DAYS_PER_MONTH, SCORECARD, Scorecard


def expected_default_exposure(
    loans: DataFrame,
    customers: DataFrame,
    as_of: date = BOOK_DATE,
    card: Scorecard = SCORECARD,
) -> DataFrame:
    """Sum active loans' remaining instalments per category, both unweighted and risk-weighted.

    The weight is the scorecard's probability of default. Amounts are not discounted, and no
    recovery is assumed.
    """
    emis_left = greatest(
        col("tenure_months").cast("long") - elapsed_months(as_of), lit(0)
    )
    exposure = col("emi_amount") * emis_left
    expected_exposure = col("points") / PROBABILITY_SCALE * exposure.cast("double")
    return (
        scorable_loans(loans.filter(is_active()), customers, card)
        .groupBy("loan_category")
        .agg(
            count("*").alias("active_loans"),
            sum_money(exposure).alias("exposure"),
            F.sum(expected_exposure).alias("expected_exposure"),
        )
    )


def top_exposures_by_city(
    loans: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each city's top borrowers by active principal, with their share of the city total."""
    exposures = (
        loans.filter(is_active())
        .groupBy("customer_id")
        .agg(count("*").alias("active_loans"), F.sum("loan_amount").alias("exposure"))
        .join(customers.select("customer_id", "city"), "customer_id")
    )
    order_by = [desc("exposure"), col("customer_id")]
    top_borrowers = top_n_per_group(
        exposures, ["city"], order_by, limit, "city_position"
    )
    totals = exposures.groupBy("city").agg(
        F.sum(to_wide_decimal("exposure")).alias("city_exposure")
    )
    return top_borrowers.join(totals, "city").select(
        "city",
        col("city_position").cast("long"),
        "customer_id",
        "active_loans",
        "exposure",
        percent("exposure", "city_exposure").alias("share_pct"),
    )


def peak_emi_burden(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each borrower's peak total EMI across concurrent loans and the date it first occurs.

    A loan runs from disbursement (inclusive) to the end of its tenure (exclusive). Start and end
    events are netted per day, so each borrower's window partition has at most one row per day.
    """
    start = unix_date("disbursed_date").cast("long")
    emi = col("emi_amount")
    end = start + col("tenure_months").cast("long") * DAYS_PER_MONTH
    loan_events = array(
        struct(start.alias("day"), lit(1).alias("loans"), emi.alias("emi")),
        struct(end.alias("day"), lit(-1).alias("loans"), (-emi).alias("emi")),
    )
    daily_deltas = (
        loans.filter((col("tenure_months") > 0) & (emi > 0))
        .select("customer_id", inline(loan_events))
        .groupBy("customer_id", "day")
        .agg(F.sum("loans").alias("loans"), sum_money("emi").alias("emi"))
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("day")
    burden = struct(
        F.sum("emi").over(cumulative_window).alias("emi"),
        (-col("day")).alias("earliness"),
        F.sum("loans").over(cumulative_window).alias("loans"),
    )
    daily_burden = daily_deltas.withColumn("burden", burden)
    peaks = daily_burden.groupBy("customer_id").agg(F.max("burden").alias("peak"))
    income = col("monthly_income")
    return peaks.join(customers, "customer_id").select(
        "customer_id",
        col("peak.emi").alias("peak_emi"),
        date_from_unix_date(-col("peak.earliness").cast("int")).alias("peak_date"),
        col("peak.loans").alias("running_loans"),
        when(income > 0, safe_divide("peak.emi", income)).alias("income_share"),
    )
