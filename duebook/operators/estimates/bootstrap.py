"""Bootstrap confidence intervals for default rates, resampled by borrower."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    floor,
    greatest,
    lit,
    log,
    percentile,
    sequence,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from duebook.functions.numbers import safe_divide
from duebook.operators.measures import borrower_default_counts
from duebook.plans.sizing import repartition_for_fanout
from duebook.policy import MIN_CITY_LOANS


def default_rate_uncertainty(
    loans: DataFrame,
    customers: DataFrame,
    min_loans: int = MIN_CITY_LOANS,
    resamples: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Return each city's default rate with a bootstrap standard error and 95% confidence interval.

    Borrowers are resampled with all their loans, because a borrower's defaults are correlated. In a
    Poisson bootstrap each borrower is drawn Poisson(1) times, so m borrowers with the same loan and
    default counts are drawn Poisson(m) times in total. After the first aggregation, cost therefore
    scales with the number of distinct profiles, not borrowers. Draws are derived from hashes, so
    they are deterministic across reruns and task retries.
    """
    profile_cols = ["city", "total_loans", "defaults"]
    profiles = borrower_default_counts(loans, customers).groupBy(*profile_cols).count()

    def sum_loans(weight_col: str) -> Column:
        return F.sum(col("total_loans") * col(weight_col))

    def weighted_rate(weight_col: str) -> Column:
        return safe_divide(
            F.sum(col("defaults") * col(weight_col)), sum_loans(weight_col)
        )

    city_rates = (
        profiles.groupBy("city")
        .agg(
            sum_loans("count").alias("total_loans"),
            weighted_rate("count").alias("default_rate"),
        )
        .filter(col("total_loans") >= min_loans)
    )
    ci_bounds = percentile("rate", [0.025, 0.975])
    bootstrap_stats = (
        repartition_for_fanout(profiles.join(city_rates, "city", "left_semi"))
        .withColumn("stream", xxhash64(lit(seed), *profile_cols))
        .withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .withColumn("normal", standard_normal(xxhash64("stream", "resample")))
        .withColumn("drawn", poisson_count(col("count"), col("normal")))
        .groupBy("city", "resample")
        .agg(weighted_rate("drawn").alias("rate"))
        .groupBy("city")
        .agg(
            # Round off the trailing digits, which vary with floating-point summation order.
            F.round(F.stddev("rate"), 10).alias("std_error"),
            ci_bounds[0].alias("rate_low"),
            ci_bounds[1].alias("rate_high"),
        )
    )
    return city_rates.join(bootstrap_stats, "city")


def standard_normal(bits: Column) -> Column:
    """Convert 64 random bits to a standard normal value using the Box-Muller transform."""
    uniform = (shiftrightunsigned(bits, 32) + 0.5) / 2**32
    angle = bits.bitwiseAND(2**32 - 1) * (2 * math.pi / 2**32)
    return sqrt(-2 * log(uniform)) * cos(angle)


def poisson_count(mean: Column, z: Column) -> Column:
    """Approximate the Poisson count at the same quantile as the standard normal value ``z``.

    Uses the expansion in Giles, "Algorithm 955: Approximation of the inverse Poisson cumulative
    distribution function" (2016). The probability error is about 0.01 at a mean of 1 and decreases
    as the mean grows.
    """
    stddev = sqrt(mean)
    quantile = mean + stddev * z + (z * z + 2) * (1 / 6 - z / (72 * stddev))
    return greatest(floor(quantile), lit(0))
