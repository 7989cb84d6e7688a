"""Status transitions and runs of missed payments in each loan's payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, struct, when

from duebook.functions.lending import is_missed
from duebook.functions.numbers import sum_money, percent
from duebook.operators.relations import payment_histories


def payment_roll_rates(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute payment status transition rates between consecutive months, per loan category."""
    histories = payment_histories(payments, col("payment_status").alias("to_status"))
    lagged = histories.look_back(
        from_status=lag("to_status").over(histories.window),
        from_month=lag("month_number").over(histories.window).cast("long"),
    ).rows
    per_loan = (
        lagged.filter(col("month_number") == col("from_month") + 1)
        .groupBy(*histories.slice_keys, "from_status", "to_status")
        .count()
    )
    transitions = (
        per_loan.join(loans.select("loan_id", "loan_category"), "loan_id")
        .groupBy("loan_category", "from_status", "to_status")
        .agg(F.sum("count").alias("moves"))
    )
    from_status_total = F.sum("moves").over(
        Window.partitionBy("loan_category", "from_status")
    )
    return transitions.withColumn("roll_rate_pct", percent("moves", from_status_total))


def missed_runs(payments: DataFrame) -> DataFrame:
    """Return each run of consecutive missed payments and the status that ended it, if any.

    Uses gaps-and-islands grouping: the payments in a run and the payment that ends it all have the
    same number of preceding non-missed payments. That count is the run id, even when the run spans
    multiple slices of a large loan's history.
    """
    missed = col("missed")
    histories = payment_histories(
        payments,
        is_missed().alias("missed"),
        when(is_missed(), col("emi_amount")).alias("missed_amount"),
        when(~is_missed(), col("payment_status")).alias("next_status"),
    )
    # Default to True because the first row of a slice may end a run from the previous slice.
    may_end_run = lag(missed, default=True).over(histories.window)
    run_payments = (
        histories.totals_before(run=(~missed).cast("int"))
        .rows.withColumn("in_run", missed | may_end_run)
        .filter("in_run")
    )
    runs = run_payments.groupBy("loan_id", "run").agg(
        F.min(struct("month_number", "emi_id")).alias("start"),
        F.max(when(missed, col("month_number"))).alias("end_month"),
        count_if(missed).alias("run_length"),
        sum_money("missed_amount").alias("missed_amount"),
        F.max("next_status").alias("next_status"),
    )
    return runs.filter(col("run_length") > 0).select(
        col("start.emi_id").alias("first_emi_id"),
        "loan_id",
        col("start.month_number").alias("start_month"),
        "end_month",
        "run_length",
        "missed_amount",
        "next_status",
    )
