"""Probability of default models, applied at disbursement and after the first instalments.

Models are trained on loans disbursed before a cut-off date. Later loans form the holdout set:
they are scored the same way and measure out-of-time performance.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from duebook.functions.lending import is_defaulted, is_late, is_missed
from duebook.models.features import (
    RIDGE_PENALTY,
    application_features,
    threshold_indicators,
    flatten,
    bin_and_scale,
)
from duebook.models.logistic import Features, LogisticModel
from duebook.operators.relations import join_customers
from duebook.policy import EARLY_MONTHS

HOLDOUT_START_DATE = date(2024, 1, 1)


def train_default_model(
    loans: DataFrame,
    customers: DataFrame,
    model_root: str,
    holdout_start: date = HOLDOUT_START_DATE,
) -> None:
    """Train and save a probability of default model using features known at disbursement."""
    features = flatten(application_features())
    _train(join_customers(loans, customers), features, model_root, holdout_start)


def score_default_model(
    loans: DataFrame,
    customers: DataFrame,
    model_root: str,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict default probability with the saved model for each loan with a known customer."""
    features = flatten(application_features())
    return _score(join_customers(loans, customers), features, model_root, holdout_start)


def default_reason_codes(
    loans: DataFrame, customers: DataFrame, model_root: str, num_reasons: int = 3
) -> DataFrame:
    """Return the attributes that most increase each loan's predicted probability of default.

    ``odds_factor_<n>`` is the default odds ratio for attribute ``reason_<n>``, relative to the
    average training loan. Remaining ranks are null if too few attributes increase the odds.
    Features of an unknown borrower are imputed with the training mean.
    """
    model = LogisticModel.load(loans.sparkSession, model_root)
    feature_groups = application_features()
    effects = (
        struct(
            exp(model.contribution(group)).alias("factor"), lit(name).alias("attribute")
        )
        for name, group in feature_groups.items()
    )
    scored_df = join_customers(loans, customers, "left").select(
        "loan_id",
        model.probability(flatten(feature_groups)).alias("predicted"),
        sort_array(array(*effects), asc=False).alias("effects"),
    )
    reason_cols = {}
    for rank in range(1, num_reasons + 1):
        effect = try_element_at("effects", lit(rank))
        adverse_effect = when(effect["factor"] > 1, effect)
        reason_cols[f"reason_{rank}"] = adverse_effect["attribute"]
        reason_cols[f"odds_factor_{rank}"] = adverse_effect["factor"]
    return scored_df.withColumns(reason_cols).drop("effects")


def train_early_behaviour_model(
    customers: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    model_root: str,
    holdout_start: date = HOLDOUT_START_DATE,
) -> None:
    """Train and save a default model on application data and the first three months of payments."""
    df = _with_early_payments(customers, loans, payments)
    _train(df, _early_features(), model_root, holdout_start)


def score_early_behaviour_model(
    customers: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    model_root: str,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Return the early miss count and default probability for each loan with a known customer."""
    df = _with_early_payments(customers, loans, payments)
    return _score(df, _early_features(), model_root, holdout_start, "early_missed")


def _with_early_payments(
    customers: DataFrame, loans: DataFrame, payments: DataFrame
) -> DataFrame:
    early_counts_df = (
        payments.filter(
            (col("month_number") <= EARLY_MONTHS) & (is_missed() | is_late())
        )
        .groupBy("loan_id")
        .agg(
            count_if(is_missed()).alias("early_missed"),
            count_if(is_late()).alias("early_late"),
        )
    )
    joined_df = join_customers(loans, customers).join(
        early_counts_df, "loan_id", "left"
    )
    return joined_df.fillna(0, ["early_missed", "early_late"])


def _early_features() -> Features:
    return {
        **flatten(application_features()),
        **threshold_indicators(col("early_missed"), "early_missed", 1),
        "early_misses": bin_and_scale(
            col("early_missed"), 0, EARLY_MONTHS, step=1, unit=0.25
        ),
        "early_delays": bin_and_scale(
            col("early_late"), 0, EARLY_MONTHS, step=1, unit=3
        ),
    }


def _train(
    df: DataFrame, features: Features, model_root: str, holdout_start: date
) -> None:
    train_df = df.filter(col("disbursed_date") < holdout_start)
    LogisticModel.fit(train_df, features, is_defaulted(), RIDGE_PENALTY).save(
        df.sparkSession, model_root
    )


def _score(
    df: DataFrame,
    features: Features,
    model_root: str,
    holdout_start: date,
    *extra_cols: str,
) -> DataFrame:
    model = LogisticModel.load(df.sparkSession, model_root)
    return df.select(
        "loan_id",
        *extra_cols,
        (col("disbursed_date") >= holdout_start).alias("held_out"),
        is_defaulted().alias("defaulted"),
        model.probability(features).alias("predicted"),
    )
