"""Borrower segmentation with k-means clustering."""

from __future__ import annotations

import math
import warnings

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log,
    stddev_pop,
    struct,
)

from duebook.functions.numbers import safe_divide
from duebook.operators.measures import aggregate_payments_by_borrower
from duebook.plans.sizing import get_rows_per_split
from duebook.plans.workspace import materialize
from duebook.policy import LIMITS

FEATURE_COLUMNS = ("missed_share", "late_share", "credit_score", "log_income")

# K-means can converge on clusters of a few outliers. Try up to MAX_STARTS initialisations while
# the fraction of unexplained variance exceeds ACCEPTABLE_COST_RATIO.
MAX_STARTS = 5
ACCEPTABLE_COST_RATIO = 0.66
MAX_ITERATIONS = 100


def customer_segments(
    customers: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    k: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster borrowers with k-means on missed and late shares, credit score and log income.

    The four features are standardised first. Segments are numbered by ascending missed share.
    Emits a ``RuntimeWarning`` if the best fit has empty clusters, leaves too much variance
    unexplained or reaches the iteration limit.
    """
    borrowers = materialize(
        aggregate_payments_by_borrower(customers, loans, payments).select(
            "customer_id",
            safe_divide("missed_count", "total_emis").alias("missed_share"),
            safe_divide("late_count", "total_emis").alias("late_share"),
            "credit_score",
            log(greatest("monthly_income", lit(LIMITS.min_income))).alias("log_income"),
        )
    )
    stat_exprs = (struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    count, *feature_stats = borrowers.agg(F.count("*"), *stat_exprs).first()
    features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats, strict=True)
        if stddev
    ]
    segment = lit(1)
    if features:
        # K-means samples its initial centroids by row position, so deterministic partitioning and
        # ordering make it reproducible.
        num_partitions = math.ceil(
            count / get_rows_per_split(borrowers.sparkSession, count)
        )
        partitioned = borrowers.repartition(num_partitions, "customer_id")
        partitioned = partitioned.sortWithinPartitions("customer_id")
        vectors = partitioned.select(
            array_to_vector(array(*features)).alias("features")
        )
        segment = _nearest_centroid(
            features, _fit_centroids(vectors, k, count * len(features), seed)
        )
    return borrowers.select(
        "customer_id", "missed_share", "late_share", segment.alias("segment")
    )


def _fit_centroids(
    vectors: DataFrame, k: int, total_sum_squares: float, seed: int
) -> list[np.ndarray]:
    def evaluate(model: KMeansModel) -> tuple[int, float]:
        """Return the number of empty clusters and the fraction of unexplained variance."""
        num_nonempty = np.count_nonzero(model.summary.clusterSizes)
        return k - num_nonempty, model.summary.trainingCost / total_sum_squares

    models = []
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(k=k, seed=seed + attempt, maxIter=MAX_ITERATIONS, tol=5e-3)
        models.append(kmeans.fit(vectors))
        if evaluate(models[-1]) <= (0, ACCEPTABLE_COST_RATIO):
            break
    best = min(models, key=evaluate)
    num_empty, cost_ratio = evaluate(best)
    if (num_empty, cost_ratio) > (
        0,
        ACCEPTABLE_COST_RATIO,
    ) or best.summary.numIter >= MAX_ITERATIONS:
        details = f"{num_empty} unused, {cost_ratio:.0%} of variance left, {best.summary.numIter} steps"
        warnings.warn(
            f"K-means found no good segments: {details}", RuntimeWarning, stacklevel=3
        )
    return sorted(best.clusterCenters(), key=tuple)


def _nearest_centroid(features: list[Column], centroids: list[np.ndarray]) -> Column:
    """Return the 1-based index of the centroid nearest to the feature vector."""
    distances = array(
        *(
            sum(
                (value - float(mean)) ** 2
                for value, mean in zip(features, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    return array_position(distances, array_min(distances)).cast("int")
