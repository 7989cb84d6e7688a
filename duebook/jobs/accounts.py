"""Accounting jobs for the loan book: month-end balances and expected loss provisions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lag,
    last_day,
    least,
    lit,
    months_between,
    sequence,
    when,
)

from duebook.functions.dates import month_label, month_start
from duebook.functions.lending import is_active, is_defaulted, has_matured
from duebook.functions.numbers import MONEY_TOTAL, sum_money, zero_if_null, safe_divide
from duebook.operators.cashflow.balances import (
    days_past_due_on,
    outstanding_balance_on,
    loss_given_default,
    payoff_date,
    with_repayments,
)
from duebook.operators.cashflow.receivables import age_bucket
from duebook.plans.joins import skew_aware_join
from duebook.plans.sizing import repartition_for_fanout
from duebook.policy import BOOK_DATE
from duebook.sources.store import TableStore

SNAPSHOTS = "month_end_snapshots"
PROVISION_HORIZON = timedelta(days=365)


def month_end_close(
    loans: DataFrame,
    payments: DataFrame,
    defaults: DataFrame,
    target: str,
    last_month: date,
) -> DataFrame:
    """Write month-end balance and arrears snapshots per loan, through the month of ``last_month``.

    A loan's final snapshot is for the first month in which it is repaid or written off. The new
    snapshots replace the stored ones only if every month's movements reconcile with its change in
    balance. Returns those movements by category and month.
    """
    month_end = last_day("month")
    prev_month_end = date_sub("month", 1)
    is_first = col("disbursed_date") > prev_month_end
    opening_balance = when(is_first, col("loan_amount").cast(MONEY_TOTAL)).otherwise(
        outstanding_balance_on(prev_month_end)
    )
    first_month = month_start("disbursed_date")
    cutoff_month = month_start(lit(last_month))
    histories = with_repayments(loans.filter(first_month <= cutoff_month), payments)
    end_date = least(
        cutoff_month, payoff_date(), when(is_defaulted(), col("default_date"))
    )
    months_on_book = greatest(
        months_between(month_start(end_date), first_month).cast("int"), lit(0)
    )
    snapshots = (
        repartition_for_fanout(histories.join(defaults, "loan_id", "left"), "loan_id")
        .withColumn("age", explode(sequence(lit(0), months_on_book)))
        .withColumn("month", add_months(first_month, "age"))
        .select(
            "loan_id",
            "loan_category",
            month_label("month").alias("calendar_month"),
            is_first.alias("is_first"),
            opening_balance.alias("opening_balance"),
            outstanding_balance_on(month_end).alias("balance"),
            days_past_due_on(month_end).alias("days_in_arrears"),
            _is_written_off_by(month_end).alias("is_written_off"),
        )
    )
    store = TableStore(loans.sparkSession, target)
    movements = store.write(
        "month_end_movements", _aggregate_movements(store.write(SNAPSHOTS, snapshots))
    )

    category_window = Window.partitionBy("loan_category").orderBy("calendar_month")
    balance_change = col("closing_balance") - zero_if_null(
        lag("closing_balance").over(category_window)
    )
    net_movement = col("disbursed") - col("repaid") - col("written_off")
    if (
        mismatch := movements.withColumn("gap", balance_change - net_movement)
        .filter(col("gap") != 0)
        .first()
    ):
        raise ArithmeticError(
            f"The movements don't explain the change in balance: {mismatch}"
        )
    store.commit()
    return movements


def loss_provisions(
    loans: DataFrame,
    payments: DataFrame,
    defaults: DataFrame,
    recoveries: DataFrame,
    target: str,
    as_of: date = BOOK_DATE,
) -> DataFrame:
    """Write each active loan's 12-month expected loss: balance * PD * LGD.

    Probability of default (PD) is the observed default rate of loans that were in the same arrears
    bucket a year ago. Loss given default (LGD) is computed per loan category. Both fall back to the
    portfolio-wide rate where there is no history. Table names are suffixed with ``as_of``, so only
    that date's tables are replaced.
    """
    store = TableStore(loans.sparkSession, target)
    as_of_col = lit(as_of)
    year_ago = lit(as_of - PROVISION_HORIZON)
    disbursed_date = col("disbursed_date")
    histories = with_repayments(loans, payments).join(defaults, "loan_id", "left")
    previously_active = (disbursed_date <= year_ago) & ~has_matured(year_ago)
    previously_active &= ~is_defaulted() | (col("default_date") > year_ago)
    currently_active = is_active() & (disbursed_date <= as_of_col)
    loan_states = histories.filter(previously_active | currently_active).select(
        "loan_id",
        "loan_category",
        when(previously_active, age_bucket(days_past_due_on(year_ago))).alias(
            "earlier_bucket"
        ),
        when(currently_active, age_bucket(days_past_due_on(as_of_col))).alias(
            "age_bucket"
        ),
        outstanding_balance_on(as_of_col).alias("balance"),
        _is_written_off_by(as_of_col).alias("has_defaulted"),
    )
    loan_states = store.write(f"standing_{as_of}", loan_states)

    cohorts = loan_states.dropna(subset="earlier_bucket")
    cohorts = cohorts.groupBy(col("earlier_bucket").alias("age_bucket")).agg(
        count("*").alias("total_loans"), count_if("has_defaulted").alias("defaults")
    )
    pd_by_bucket = cohorts.withColumn(
        "default_chance", safe_divide("defaults", "total_loans")
    )
    pd_by_bucket = store.write(f"default_chances_{as_of}", pd_by_bucket)
    losses = loss_given_default(loans, payments, defaults, recoveries)
    losses = store.write(f"loss_shares_{as_of}", losses)

    exposure_at_default = F.sum("default_balance")
    portfolio_pd = pd_by_bucket.agg(
        safe_divide(F.sum("defaults"), F.sum("total_loans"))
    ).scalar()
    portfolio_lgd = losses.agg(
        safe_divide(
            exposure_at_default - F.sum("recovered_amount"), exposure_at_default
        )
    ).scalar()
    active_loans = loan_states.dropna(subset="age_bucket")
    lgd_by_category = losses.select("loan_category", "lgd_pct")
    # The PD lookup is safe to broadcast because there are only five age buckets.
    provisions = (
        skew_aware_join(
            active_loans, lgd_by_category, ["loan_category"], "left", row_id="loan_id"
        )
        .join(broadcast(pd_by_bucket), "age_bucket", "left")
        .select(
            "loan_id",
            "age_bucket",
            "balance",
            coalesce("default_chance", portfolio_pd).alias("default_chance"),
            coalesce(col("lgd_pct") / 100, portfolio_lgd).alias("loss_share"),
        )
        .withColumn(
            "provision", col("balance") * col("default_chance") * col("loss_share")
        )
    )
    provisions = store.write(f"provisions_{as_of}", provisions)
    store.commit()
    return provisions


def _is_written_off_by(as_of: Column) -> Column:
    return is_defaulted() & coalesce(col("default_date") <= as_of, lit(False))


def _aggregate_movements(snapshots: DataFrame) -> DataFrame:
    balance = col("balance")
    is_on_book = ~col("is_written_off")
    is_over_90_dpd = col("days_in_arrears") > 90
    return snapshots.groupBy("loan_category", "calendar_month").agg(
        count("*").alias("total_loans"),
        sum_money(when(col("is_first"), col("opening_balance"))).alias("disbursed"),
        sum_money(col("opening_balance") - balance).alias("repaid"),
        sum_money(when(~is_on_book, balance)).alias("written_off"),
        sum_money(when(is_on_book, balance)).alias("closing_balance"),
        sum_money(when(is_on_book & is_over_90_dpd, balance)).alias("over90_balance"),
    )
