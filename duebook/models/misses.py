"""Model missed instalments to validate and improve on the fixed streak rule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, log2, try_divide

from duebook.functions.lending import is_defaulted, is_missed, miss_streak_delta
from duebook.functions.numbers import zero_if_null
from duebook.models.features import (
    RIDGE_PENALTY,
    threshold_indicators,
    scaled_indicator,
    flatten,
    bin_and_scale,
    term_features,
)
from duebook.models.logistic import Features, LogisticModel
from duebook.operators.relations import payment_histories, streak_histories
from duebook.policy import MISS_CLUSTER_MONTHS, STREAK_RULE

PREDICTION_START_DATE = date(2025, 6, 1)

# Smooth each loan's miss rate with this many pseudo-instalments at the rule's base rate.
PRIOR_INSTALMENTS = 10


def build_instalment_history(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each payment of a known loan with its outcome, loan terms and prior history."""
    missed = col("missed")
    label = is_missed().alias("missed")
    histories = payment_histories(
        payments, label, "due_date", reach=MISS_CLUSTER_MONTHS
    )
    window = histories.window
    running_totals = {"earlier_emis": lit(1), "earlier_missed": missed.cast("int")}
    return (
        histories.look_back(
            recent_missed=count_if(missed).over(
                window.rowsBetween(-MISS_CLUSTER_MONTHS, -1)
            ),
            follows_miss=lag(missed, default=False).over(window),
            repeats_month=lag("month_number")
            .over(window)
            .eqNullSafe(col("month_number")),
        )
        .balance_before("streak_before", miss_streak_delta(missed), **running_totals)
        .join(
            loans.select("loan_id", "loan_category", "interest_rate", "tenure_months")
        )
    )


def train_next_miss_model(
    history_df: DataFrame,
    model_root: str,
    prediction_start: date = PREDICTION_START_DATE,
) -> None:
    """Train and save a missed-payment model on instalments due before ``prediction_start``.

    ``history_df`` is the output of ``build_instalment_history``.
    """
    train_df = history_df.filter(col("due_date") < prediction_start)
    model = LogisticModel.fit(
        train_df, _history_features(), col("missed"), RIDGE_PENALTY
    )
    model.save(history_df.sparkSession, model_root)


def score_next_miss_model(
    history_df: DataFrame,
    model_root: str,
    prediction_start: date = PREDICTION_START_DATE,
) -> DataFrame:
    """Predict the miss probability for instalments due on or after ``prediction_start``.

    Uses the saved model. ``history_df`` is the output of ``build_instalment_history``.
    """
    model = LogisticModel.load(history_df.sparkSession, model_root)
    predicted = model.probability(_history_features()).alias("predicted")
    scoring_df = history_df.filter(col("due_date") >= prediction_start)
    return scoring_df.select("emi_id", "streak_before", "missed", predicted)


def miss_rule_fit(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate the streak rule's base rate and step per loan category and default status.

    These are the intercept and slope of a least-squares fit of ``missed`` on ``streak_before``.
    If the streak is constant, the slope is null and the base rate is the observed miss rate.
    """
    segments_df = loans.select(
        "loan_id", "loan_category", is_defaulted().alias("defaulted")
    )
    streak = col("streak_before").cast("double")
    missed = col("missed").cast("double")
    row_count = count("*")
    streak_sum = F.sum(streak)
    miss_count = F.sum(missed)
    slope = try_divide(
        row_count * F.sum(streak * missed) - streak_sum * miss_count,
        row_count * F.sum(streak * streak) - streak_sum * streak_sum,
    )
    return (
        streak_histories(payments)
        .join(segments_df)
        .groupBy("loan_category", "defaulted")
        .agg(
            row_count.alias("total_emis"),
            ((miss_count - zero_if_null(slope) * streak_sum) / row_count).alias(
                "base_rate"
            ),
            slope.alias("streak_effect"),
        )
    )


def _history_features() -> Features:
    prior_misses = STREAK_RULE.base * PRIOR_INSTALMENTS
    instalment_count = col("earlier_emis") + PRIOR_INSTALMENTS
    smoothed_miss_rate = (col("earlier_missed") + prior_misses) / instalment_count
    follows_miss = col("follows_miss")
    repeats_month = col("repeats_month")
    return {
        **flatten(term_features()),
        "follows_miss": scaled_indicator(follows_miss),
        # A repeat posting for the same month usually has the same outcome as the previous one.
        "repeats_month": scaled_indicator(repeats_month, unit=0.25),
        "repeats_miss": scaled_indicator(repeats_month & follows_miss, unit=0.1),
        **threshold_indicators(col("streak_before"), "streak", 1, 2, 4, 8),
        "streak": bin_and_scale(
            log2(col("streak_before") + 1), 0, 2.5, step=0.5, unit=0.3
        ),
        "recent": bin_and_scale(
            col("recent_missed"), 0, MISS_CLUSTER_MONTHS, step=1, unit=1
        ),
        "own_rate": bin_and_scale(log2(smoothed_miss_rate), -7, -1, step=0.5, unit=1),
        "month": bin_and_scale(col("month_number"), 0, 60, step=12, unit=60),
    }
