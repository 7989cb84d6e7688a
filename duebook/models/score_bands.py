"""Optimal binning of credit scores by default rate."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from duebook.operators.measures import roll_up_default_counts, borrower_default_counts
from duebook.plans.sizing import collect_bounded, create_local_df
from duebook.plans.workspace import materialize

# The bands are guaranteed to reach at least this fraction of the optimal gain.
MIN_OPTIMALITY_RATIO = 0.99

# Each pass splits the bins that need refinement into roughly this many bins in total.
BINS_PER_PASS = 512

BANDS_SCHEMA = "band int, min_score int, max_score int, total_loans long, defaults long"


def learned_score_bands(
    loans: DataFrame, customers: DataFrame, num_bands: int = 6
) -> DataFrame:
    """Find contiguous score bands that maximise the between-band variance of default rates.

    Spark counts loans per score bin, and the optimal cuts between bins are computed from those
    counts. Bins are split and recounted while they are adjacent to a cut, or while a cut inside one
    could noticeably improve the gain. Bands are numbered from the highest scores to the lowest.
    """
    counts = materialize(
        roll_up_default_counts(
            borrower_default_counts(loans, customers), "credit_score"
        )
    )
    splits = {-np.inf, 0.0, np.inf}
    while True:
        bins = _collect_score_bins(counts, sorted(splits))
        totals = np.array([row.total_loans for row in bins])
        defaults = np.array([row.defaults for row in bins])
        splittable = np.flatnonzero([row.min_score < row.max_score for row in bins])
        cuts = find_optimal_cuts(totals, defaults, num_bands)
        adjacent_to_cuts = np.intersect1d(splittable, [*cuts, *np.subtract(cuts, 1)])
        if len(splittable):
            splittable = np.union1d(
                adjacent_to_cuts,
                _find_bins_to_refine(totals, defaults, splittable, num_bands),
            )
        if not len(splittable):
            break
        num_splits = 3 + BINS_PER_PASS // len(splittable)
        for i in splittable:
            splits.update(
                np.linspace(bins[i].min_score, bins[i].max_score, num_splits).tolist()
            )
    rows = [
        (
            band,
            bins[end - 1].min_score,
            bins[start].max_score,
            int(totals[start:end].sum()),
            int(defaults[start:end].sum()),
        )
        for band, (start, end) in enumerate(pairwise(cuts), start=1)
    ]
    return create_local_df(loans.sparkSession, rows, BANDS_SCHEMA)


def find_optimal_cuts(
    totals: np.ndarray, defaults: np.ndarray, num_bands: int
) -> list[int]:
    """Return the indices of the optimal band boundaries, including 0 and ``len(totals)``."""
    cuts = [len(totals)]
    for backpointers in _compute_best_gains(
        _cumulative_counts(totals, defaults), min(num_bands, len(totals))
    )[1][::-1]:
        cuts.append(int(backpointers[cuts[-1]]))
    return cuts[::-1]


def _cumulative_counts(totals: np.ndarray, defaults: np.ndarray) -> np.ndarray:
    """Return prefix sums of non-defaulted and defaulted loans over the bins, starting at zero."""
    return np.vstack(
        [[0.0, 0.0], np.column_stack([totals - defaults, defaults]).cumsum(axis=0)]
    )


def _compute_best_gains(
    points: np.ndarray, num_bands: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best cumulative gain and the previous cut for each band count and candidate cut.

    Each point holds the counts of non-defaulted and defaulted loans before a cut. A band's gain is
    the squared difference between its observed and expected defaults, divided by its loan count.
    """
    rate = points[-1, 1] / max(1, points[-1].sum())
    gains = np.full((num_bands + 1, len(points)), -np.inf)
    backpointers = np.zeros((num_bands, len(points)), int)
    gains[0, 0] = 0
    for end in range(1, len(points)):
        good, bad = (points[end] - points[:end]).T
        gain = (bad - rate * (good + bad)) ** 2 / np.maximum(good + bad, 1)
        candidates = gains[:-1, :end] + np.where(
            (good >= 0) & (bad >= 0), gain, -np.inf
        )
        gains[1:, end], backpointers[:, end] = candidates.max(
            axis=1
        ), candidates.argmax(axis=1)
    return gains, backpointers


def _find_bins_to_refine(
    totals: np.ndarray, defaults: np.ndarray, splittable: np.ndarray, num_bands: int
) -> np.ndarray:
    """Return the splittable bins where an interior cut could noticeably improve the best gain.

    The gain is convex, so its upper bound within a bin is given by a cut that separates all of the
    bin's defaulted loans from its non-defaulted loans, in either order.
    """
    edges = _cumulative_counts(totals, defaults)
    starts = edges[splittable]
    ends = edges[splittable + 1]
    corners = [np.where(mask, starts, ends) for mask in ([True, False], [False, True])]
    points = np.vstack([edges, *corners])
    order = np.argsort(points.sum(axis=1), kind="stable")
    prefix_gains = np.maximum.accumulate(
        _compute_best_gains(points[order], num_bands)[0]
    )
    suffix_gains = np.maximum.accumulate(
        _compute_best_gains(edges[-1] - points[order[::-1]], num_bands)[0]
    )
    total_gains = (prefix_gains + suffix_gains[::-1, ::-1]).max(axis=0)[
        np.argsort(order)
    ]
    upper_bounds = total_gains[len(edges) :].reshape(2, -1).max(axis=0)
    return splittable[
        MIN_OPTIMALITY_RATIO * upper_bounds
        > _compute_best_gains(edges, num_bands)[0][-1, -1] + 1e-9
    ]


def _collect_score_bins(counts: DataFrame, splits: list[float]) -> list[Row]:
    """Collect the counts and score range of each non-empty bin, highest scores first."""
    binned = Bucketizer(
        splits=splits, inputCol="credit_score", outputCol="run"
    ).transform(counts)
    totals = binned.groupBy("run").agg(
        F.min("credit_score").alias("min_score"),
        F.max("credit_score").alias("max_score"),
        F.sum("total_loans").alias("total_loans"),
        F.sum("defaults").alias("defaults"),
    )
    return sorted(collect_bounded(totals, len(splits)), reverse=True)
