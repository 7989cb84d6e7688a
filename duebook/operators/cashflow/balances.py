"""Outstanding balance, days past due and loss given default for flat-rate loans.

A flat-rate loan repays its principal in equal instalments. An instalment counts as *repaid* from
the earliest paid date among its ledger rows, regardless of payment status. Missed or unposted
instalments repay no principal, and duplicate postings count once.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    get,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_add,
    try_multiply,
    when,
)

from duebook.functions.lending import is_active, is_defaulted
from duebook.functions.numbers import MONEY_TOTAL, sum_money, percent, to_wide_decimal
from duebook.operators.cashflow.receivables import ARREARS_BUCKET_EDGES
from duebook.plans.grouping import reduce_by_key
from duebook.policy import BOOK_DATE, DAYS_PER_MONTH


def with_repayments(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return loans with positive principal and tenure, with their repayment history added.

    The ``repaid_days`` and ``repaid_months`` arrays are sorted by payment date, and ``first_gap``
    is the first unpaid month. Payments are first deduplicated to one row per loan and month, so the
    arrays stay small even for pooled accounts.
    """
    month = col("month_number")
    tenure = col("tenure_months")
    valid_loans = loans.filter((col("loan_amount") > 0) & (tenure > 0))
    terms = valid_loans.select(col("loan_id").alias("lent_id"), tenure)
    is_scheduled = (col("loan_id") == col("lent_id")) & (col("month") <= tenure)
    paid = payments.filter((month >= 1) & isnotnull("paid_date"))
    paid = paid.select("loan_id", month.alias("month"), col("paid_date").alias("day"))
    histories = (
        reduce_by_key(paid, "loan_id", _first_payment_dates)
        .join(terms, is_scheduled, "left_semi")
        .groupBy("loan_id")
        .agg(collect_list(struct("day", "month")).alias("paid"))
    )
    # Loans with a duplicate loan_id share a payment history, but their tenures may differ.
    paid_within_tenure = F.filter("paid", lambda payment: payment["month"] <= tenure)
    repaid_months = col("repaid.month")
    unpaid_months = array_except(sequence(lit(1), size("repaid") + 1), repaid_months)
    return (
        valid_loans.distinct()
        .join(histories, "loan_id", "left")
        .withColumn("repaid", sort_array(coalesce(paid_within_tenure, array())))
        .select(
            *loans.columns,
            array_compact("repaid.day").alias("repaid_days"),
            repaid_months.alias("repaid_months"),
            array_min(unpaid_months).alias("first_gap"),
        )
    )


def outstanding_balance_on(as_of: Column) -> Column:
    """Return the outstanding principal on ``as_of``, rounded to the nearest cent."""
    tenure = col("tenure_months").cast("long")
    factor = (tenure - _count_months_repaid_by(as_of)) * 200
    numerator = try_add(try_multiply("loan_amount", factor), tenure)
    wide_numerator = to_wide_decimal("loan_amount") * factor + tenure
    # Decimals are much slower than 64-bit integers, so fall back to them only on overflow.
    cents = coalesce(
        call_function("div", numerator, 2 * tenure),
        ((wide_numerator - wide_numerator % (2 * tenure)) / (2 * tenure)).cast(
            "decimal(30,0)"
        ),
    )
    return (cents * Decimal("0.01")).cast(MONEY_TOTAL)


def days_past_due_on(as_of: Column) -> Column:
    """Return the days past due of the oldest unpaid instalment, or 0 if none is overdue."""
    repaid_later = F.slice(
        "repaid_months", _count_months_repaid_by(as_of) + 1, size("repaid_months")
    )
    oldest_unpaid = least(array_min(repaid_later), "first_gap")
    dpd = datediff(as_of, "disbursed_date") - oldest_unpaid * DAYS_PER_MONTH
    return when((oldest_unpaid <= col("tenure_months")) & (dpd > 0), dpd).otherwise(0)


def payoff_date() -> Column:
    """Return the first date on which ``outstanding_balance_on`` is zero, or null if it never is."""
    tenure = col("tenure_months")
    # The most instalments whose combined principal is under half a cent, and so rounds to zero.
    negligible_months = call_function(
        "div", floor((tenure - 1) / 200), col("loan_amount")
    )
    return get("repaid_days", (tenure - negligible_months - 1).cast("int"))


def portfolio_at_risk(
    loans: DataFrame,
    payments: DataFrame,
    as_of: date = BOOK_DATE,
    edges: tuple[int, ...] = ARREARS_BUCKET_EDGES,
) -> DataFrame:
    """Compute outstanding principal and portfolio at risk (PAR) per loan category.

    For each threshold in ``edges``, PAR is the percentage of outstanding principal on loans more
    than that many days past due. Only active loans disbursed on or before ``as_of`` are included.
    """
    active_loans = loans.filter(is_active() & (col("disbursed_date") <= as_of))
    as_of_cols = {
        "balance": outstanding_balance_on(lit(as_of)),
        "days": days_past_due_on(lit(as_of)),
    }
    at_risk = {
        f"par_{days}_pct": sum_money(when(col("days") > days, col("balance")))
        for days in edges
    }
    return (
        with_repayments(active_loans, payments)
        .withColumns(as_of_cols)
        .groupBy("loan_category")
        .agg(
            count("*").alias("active_loans"),
            sum_money("balance").alias("outstanding_principal"),
            *(
                percent(expr, sum_money("balance")).alias(name)
                for name, expr in at_risk.items()
            ),
        )
    )


def loss_given_default(
    loans: DataFrame, payments: DataFrame, defaults: DataFrame, recoveries: DataFrame
) -> DataFrame:
    """Compute the balance at default and loss given default (LGD) per loan category.

    A loan's recovery is the net amount received on or after its default date, clamped between zero
    and its balance. Amounts are not discounted. Defaults with no date contribute only to
    ``undated_defaults``.
    """
    balance = col("balance")
    default_date = col("default_date")
    net_recoveries = (
        recoveries.select("recovery_id", "loan_id", "recovered_date", "amount")
        .distinct()
        .groupBy("loan_id", "recovered_date")
        .agg(F.sum("amount").alias("amount"))
        .join(defaults, "loan_id")
        .filter(col("recovered_date") >= default_date)
        .groupBy("loan_id")
        .agg(sum_money("amount").alias("received"))
    )
    recovered = when(col("received") > 0, least("received", balance))
    total_balance = sum_money(balance)
    total_recovered = sum_money(recovered)
    return (
        with_repayments(loans.filter(is_defaulted()), payments)
        .join(defaults, "loan_id", "left")
        .join(net_recoveries, "loan_id", "left")
        .withColumn(
            "balance",
            when(default_date.isNotNull(), outstanding_balance_on(default_date)),
        )
        .groupBy("loan_category")
        .agg(
            count(default_date).alias("defaults"),
            count_if(default_date.isNull()).alias("undated_defaults"),
            total_balance.alias("default_balance"),
            total_recovered.alias("recovered_amount"),
            percent(total_balance - total_recovered, total_balance).alias("lgd_pct"),
        )
    )


def _first_payment_dates(paid: DataFrame) -> DataFrame:
    return paid.groupBy("loan_id", "month").agg(F.min("day").alias("day"))


def _count_months_repaid_by(as_of: Column) -> Column:
    """Count the months repaid by ``as_of``, using the sorted position of the following day.

    Unlike a higher-order ``filter``, this supports Spark codegen. The sentinel date is coalesced
    because Spark sorts non-nullable elements fastest.
    """
    sentinel_date = coalesce(date_add(as_of, 1), F.expr("DATE '0001-01-01'"))
    sorted_dates = sort_array(concat("repaid_days", array(sentinel_date)))
    return array_position(sorted_dates, sentinel_date).cast("int") - 1
