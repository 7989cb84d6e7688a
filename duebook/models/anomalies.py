"""Detect loans with anomalous payment behaviour relative to their peer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count_if,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from duebook.functions.lending import is_late
from duebook.functions.numbers import band_index, zero_if_null, safe_divide
from duebook.functions.scorecard import has_scorecard_category
from duebook.operators.measures import aggregate_payments_by_loan
from duebook.operators.relations import join_customers
from duebook.plans.workspace import materialize
from duebook.policy import PAYMENT_STATUSES, SCORE_BAND_EDGES

# Each signal is a per-loan mean, mapped to its (sum, sum of squares, observation count) columns.
RATE_SIGNALS = {
    "missed_share": ("missed_count", "missed_count", "total_emis"),
    "late_share": ("late_count", "late_count", "total_emis"),
    "irregular_status_share": ("irregular_count", "irregular_count", "total_emis"),
}
MEAN_SIGNALS = {
    "avg_days_late": ("late_days_sum", "late_days_squares", "late_days_count")
}

# A loan's weight saturates near this row count, so a pooled account can't dominate the baseline.
BASELINE_ROWS = 120

# Smaller peer groups fall back to the whole portfolio and are labelled as such in the output.
MIN_PEERS = 30
ALL_LOANS_LABEL = "All loans"


def payment_anomalies(
    customers: DataFrame, loans: DataFrame, payments: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return loans at least ``threshold`` standard errors from their peers on any signal.

    Peers are the other loans with the same product and credit score band. The variance combines
    between-loan variance with the sampling variance over all the loan's rows. This avoids flagging
    a single miss on a new loan or a small deviation on a pooled account. Each output row has the
    loan's highest-scoring signal, its ``peer_group``, and the loan and peer values.
    """
    signals_df = _build_loan_signals(customers, loans, payments)
    anomaly = struct(
        "anomaly_score", "signal", "peer_group", "loan_value", "peer_value"
    )
    loan_cols = ["loan_id", "customer_id", "loan_category", "total_emis"]
    # Safe to broadcast: one row per product, band and signal gives fewer than 200 rows.
    return (
        signals_df.join(broadcast(_compute_peer_stats(signals_df)), ["group", "signal"])
        .withColumn(
            "peer_value",
            safe_divide(_leave_one_out_sum("total"), _leave_one_out_sum("weights")),
        )
        .withColumn("anomaly_score", _peer_z_score())
        .filter(col("anomaly_score") >= threshold)
        .groupBy(loan_cols)
        .agg(F.max(anomaly).alias("strongest"))
        .select(*loan_cols, "strongest.*")
    )


def _build_loan_signals(
    customers: DataFrame, loans: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per loan and observed ``signal``, with its ``loan_value`` and ``rows``."""
    peer_group = concat_ws(
        "/",
        when(has_scorecard_category(), col("loan_category")).otherwise("Other"),
        band_index(col("credit_score"), SCORE_BAND_EDGES).cast("string"),
    )
    loan_groups_df = join_customers(
        loans, customers.select("customer_id", "credit_score"), "left"
    ).select("loan_id", "customer_id", "loan_category", peer_group.alias("group"))
    irregular_count = count_if(~col("payment_status").isin(*PAYMENT_STATUSES))
    late_days_squares = F.sum(when(is_late(), col("days_late") ** 2))
    payment_stats_df = aggregate_payments_by_loan(
        payments,
        irregular_count.alias("irregular_count"),
        late_days_squares.alias("late_days_squares"),
    )
    signals = [
        struct(
            lit(signal).alias("signal"),
            safe_divide(sum_col, count_col).alias("loan_value"),
            safe_divide(sum_squares_col, count_col).alias("mean_square"),
            col(count_col).alias("rows"),
        )
        for signal, (sum_col, sum_squares_col, count_col) in (
            RATE_SIGNALS | MEAN_SIGNALS
        ).items()
    ]
    loan_stats_df = materialize(loan_groups_df.join(payment_stats_df, "loan_id"))
    return loan_stats_df.select("*", inline(array(signals))).filter(col("rows") > 0)


def _loan_contributions() -> dict[str, Column]:
    """Return expressions for a loan's contribution to each peer group aggregate."""
    value = col("loan_value")
    row_count = col("rows")
    weight = row_count / (1 + row_count / BASELINE_ROWS)
    return {
        "loans": lit(1),
        "weights": weight,
        "total": weight * value,
        "squares": weight * value * value,
        "scatter": weight * (col("mean_square") - value * value),
        "noise": weight / row_count,
    }


def _compute_peer_stats(signals_df: DataFrame) -> DataFrame:
    """Return the baseline ``peer_group`` and its aggregates for each group and signal."""
    sums = (
        F.sum(contribution).alias(name)
        for name, contribution in _loan_contributions().items()
    )
    has_min_peers = col("loans") >= MIN_PEERS
    portfolio_window = Window.partitionBy("signal")
    baseline_cols = {
        name: when(has_min_peers, col(name)).otherwise(
            F.sum(name).over(portfolio_window)
        )
        for name in _loan_contributions()
    }
    baseline_cols["peer_group"] = when(has_min_peers, col("group")).otherwise(
        ALL_LOANS_LABEL
    )
    return signals_df.groupBy("group", "signal").agg(*sums).withColumns(baseline_cols)


def _leave_one_out_sum(name: str) -> Column:
    return col(name) - _loan_contributions()[name]


def _peer_z_score() -> Column:
    """Compute a z-score, using binomial deviance for rates as rare events are far from normal."""
    value = col("loan_value")
    peer_mean = col("peer_value")
    weight_sum = _leave_one_out_sum("weights")
    is_rate = col("signal").isin(*RATE_SIGNALS)
    # A pseudocount of 0.5 per outcome keeps the score finite for events never seen among peers.
    smoothed_rate = (_leave_one_out_sum("total") + 0.5) / (weight_sum + 1)
    within_variance = safe_divide(
        _leave_one_out_sum("scatter"), weight_sum - _leave_one_out_sum("noise")
    )
    row_variance = when(is_rate, smoothed_rate * (1 - smoothed_rate)).otherwise(
        greatest(within_variance, lit(1.0))
    )
    observed_variance = F.abs(
        safe_divide(_leave_one_out_sum("squares"), weight_sum) - peer_mean * peer_mean
    )
    between_variance = greatest(
        observed_variance
        - row_variance * safe_divide(_leave_one_out_sum("noise"), weight_sum),
        lit(0.0),
    )
    variance = (
        between_variance
        + row_variance / col("rows")
        + safe_divide(observed_variance, _leave_one_out_sum("loans"))
    )
    deviance = 2 * sum(
        zero_if_null(observed * log(try_divide(observed, expected)))
        for observed, expected in (
            (value, smoothed_rate),
            (1 - value, 1 - smoothed_rate),
        )
    )
    squared_distance = when(is_rate, F.abs(deviance) * row_variance).otherwise(
        (value - peer_mean) ** 2
    )
    return sqrt(safe_divide(squared_distance, variance))
