"""Refitting and recalibration of the fixed scorecard against observed defaults."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duebook.functions.numbers import first_match, safe_divide
from duebook.functions.scorecard import PROBABILITY_SCALE, scorecard_bands
from duebook.operators.measures import default_counts
from duebook.operators.rules.scoring import scorable_loans
from duebook.plans.sizing import collect_bounded, create_local_df
from duebook.plans.workspace import materialize
from duebook.policy import SCORECARD, Scorecard

MAX_NEWTON_STEPS = 200


def scorecard_refit(
    loans: DataFrame, customers: DataFrame, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Estimate each scorecard band's odds ratio by logistic regression with a unit ridge penalty.

    The scorecard's first category is the baseline. The result is empty unless there are both
    defaulted and non-defaulted loans. Spark counts loans per combination of bands, giving about a
    thousand groups regardless of book size. Fitting on those counts is equivalent to fitting on
    the individual loans.
    """
    attributes = scorecard_bands(scorecard)
    del attributes["loan_category"][scorecard.category_factors[0][0]]
    band_columns = [
        first_match((condition, name) for name, (condition, _) in bands.items()).alias(
            attribute
        )
        for attribute, bands in attributes.items()
    ]
    counts = default_counts(scorable_loans(loans, customers, scorecard), *band_columns)
    rows = collect_bounded(
        counts, math.prod(len(bands) + 1 for bands in attributes.values())
    )

    terms = [
        (attribute, name) for attribute, bands in attributes.items() for name in bands
    ]
    totals = np.array([row.total_loans for row in rows], dtype=float)
    defaults = np.array([row.defaults for row in rows], dtype=float)
    odds_ratios = []
    if 0 < defaults.sum() < totals.sum():
        design = [
            [1, *(row[attribute] == name for attribute, name in terms)] for row in rows
        ]
        weights = _fit_ridge_logistic(np.array(design, dtype=float), totals, defaults)
        names = ["intercept", *(name for _, name in terms)]
        odds_ratios = list(zip(names, np.exp(weights).tolist(), strict=True))
    return create_local_df(
        loans.sparkSession, odds_ratios, "term string, odds_ratio double"
    )


def scorecard_recalibration(
    loans: DataFrame, customers: DataFrame, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Calibrate scores to non-decreasing default rates using isotonic regression."""
    permille = (
        F.round(col("points") / (PROBABILITY_SCALE / 1000))
        .cast("int")
        .alias("score_permille")
    )
    counts = materialize(
        default_counts(scorable_loans(loans, customers, scorecard), permille)
    )
    observed = counts.withColumns(
        {
            "score": col("score_permille").cast("double"),
            "rate": safe_divide("defaults", "total_loans"),
        }
    )
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="total_loans",
        predictionCol="calibrated",
    )
    return (
        regression.fit(observed)
        .transform(observed)
        .select(*counts.columns, "calibrated")
    )


def _fit_ridge_logistic(
    design: np.ndarray, totals: np.ndarray, defaults: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by running Newton's method to convergence.

    A unit L2 penalty applies to every weight except the first, which is the intercept.
    """
    penalty = np.diag([0.0, *[1.0] * (design.shape[1] - 1)])
    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (totals * probabilities - defaults) + penalty @ weights
        hessian = (
            design.T * (totals * probabilities * (1 - probabilities))
        ) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        # Cap the step: the Hessian is reliable over about one unit of log odds, and larger steps
        # may overshoot.
        max_logit_change = np.abs(design @ step).max()
        weights -= step / max(max_logit_change, 1.0)
        if np.abs(step).max() < 1e-8:
            return weights
    raise ArithmeticError(
        f"The scorecard fit did not converge in {MAX_NEWTON_STEPS} steps"
    )
