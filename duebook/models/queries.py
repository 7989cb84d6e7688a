"""Entry points that run the ML analyses on the tables in a data folder.

Trained models are saved to ``target`` and loaded from there for scoring. By default, ``target`` is
a new directory under the session's shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.models import anomalies, defaults, misses, score_bands, scorecard, segments
from duebook.plans.workspace import new_scratch_path
from duebook.sources.folder import DataFolder
from duebook.sources.store import TableStore


def default_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each loan's default probability from the features known at disbursement."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "default-model")
    defaults.train_default_model(data.loans, data.customers, target)
    return defaults.score_default_model(data.loans, data.customers, target)


def default_reason_codes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the features that most increase each loan's predicted default probability."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "default-model")
    defaults.train_default_model(data.loans, data.customers, target)
    return defaults.default_reason_codes(data.loans, data.customers, target)


def early_behaviour_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each loan's default probability once its first three instalments are known."""
    book = DataFolder(spark, data_dir).book
    target = target or new_scratch_path(spark, "early-model")
    defaults.train_early_behaviour_model(*book, target)
    return defaults.score_early_behaviour_model(*book, target)


def next_miss_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each recent instalment's miss probability with a model trained on earlier ones."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "miss-model")
    # This intermediate table is never committed, so the model's store lists it as obsolete.
    history = misses.build_instalment_history(data.loans, data.payments)
    history = TableStore(spark, target).write("backgrounds", history)
    misses.train_next_miss_model(history, target)
    return misses.score_next_miss_model(history, target)


def miss_rule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base miss rate and its increase per streak step from the payment ledger."""
    data = DataFolder(spark, data_dir)
    return misses.miss_rule_fit(data.loans, data.payments)


def scorecard_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the default odds ratio of each scorecard band."""
    data = DataFolder(spark, data_dir)
    return scorecard.scorecard_refit(data.loans, data.customers)


def scorecard_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from scorecard scores to observed default rates."""
    data = DataFolder(spark, data_dir)
    return scorecard.scorecard_recalibration(data.loans, data.customers)


def learned_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the six credit score bands that best separate default rates."""
    data = DataFolder(spark, data_dir)
    return score_bands.learned_score_bands(data.loans, data.customers)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster borrowers into four segments by credit score, income and payment behaviour."""
    return segments.customer_segments(*DataFolder(spark, data_dir).book)


def payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose payment history is anomalous relative to comparable loans."""
    return anomalies.payment_anomalies(*DataFolder(spark, data_dir).book)
