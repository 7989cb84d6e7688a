"""Tests that approximate results stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import avg, lit, variance, xxhash64

from duebook import DataFolder
from duebook.operators.estimates import bootstrap, queries
from tests.builders import book, customer, loan
from tests.support import run_duckdb, to_tuples

RANK_ERROR = 0.005


def sorted_groups(data_dir: str, sql: str) -> dict[tuple, list]:
    """Run ``sql`` and return the last column's sorted values, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in to_tuples(run_duckdb(data_dir, sql)):
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_percentile(values: list, quantile: float, estimate: float) -> None:
    assert estimate in values
    assert bisect_left(values, estimate) / len(values) <= quantile + RANK_ERROR
    assert bisect_right(values, estimate) / len(values) >= quantile - RANK_ERROR


def test_ratio_percentiles_are_within_rank_error(spark, any_dir):
    ratios = sorted_groups(
        any_dir,
        """SELECT loan_category, loan_status = 'Defaulted', loan_amount / (12e0 * monthly_income)
        FROM loans JOIN customers USING (customer_id) WHERE monthly_income > 0""",
    )
    rows = to_tuples(queries.approx_ratio_percentiles(spark, any_dir))
    assert len(rows) == 6 * len(ratios)
    for category, defaulted, percentile, total, ratio in rows:
        assert total == len(ratios[category, defaulted])
        assert_percentile(ratios[category, defaulted], percentile / 100, ratio)


def test_lateness_percentiles_are_within_rank_error(spark, any_dir):
    delays = sorted_groups(
        any_dir,
        """SELECT strftime(due_date, '%Y-%m'), employment_type, days_late
        FROM emi_payments JOIN loans USING (loan_id) JOIN customers USING (customer_id)
        WHERE payment_status = 'Late' AND days_late IS NOT NULL""",
    )
    rows = to_tuples(queries.approx_lateness_percentiles(spark, any_dir))
    assert {row[:3] for row in rows} == {
        (*key, len(days)) for key, days in delays.items()
    }
    for month, employment, _, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert_percentile(delays[month, employment], quantile, estimate)


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_distinct_borrowers_with_misses_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    misses = sorted_groups(
        folder,
        """SELECT 12 * year(due_date) + month(due_date), customer_id
        FROM emi_payments JOIN loans USING (loan_id) WHERE payment_status = 'Missed'""",
    )
    rows = to_tuples(queries.approx_borrowers_with_misses(spark, folder))
    assert len(rows) == len(misses)
    for month_label, missed_emis, *estimates in rows:
        month_index = 12 * int(month_label[:4]) + int(month_label[5:])
        assert missed_emis == len(misses[month_index,])
        for window_months, estimate in zip((1, 6, math.inf), estimates, strict=True):
            window_ids = (
                ids
                for (month,), ids in misses.items()
                if 0 <= month_index - month < window_months
            )
            assert estimate == pytest.approx(
                len(set().union(*window_ids)), rel=0.05, abs=2
            )


def test_bootstrap_matches_analytic_standard_error(spark, large_sample_dir):
    counts_by_city = sorted_groups(
        large_sample_dir,
        """SELECT city, [count(*), count(*) FILTER (loan_status = 'Defaulted')]
        FROM loans JOIN customers USING (customer_id) GROUP BY city, customer_id""",
    )
    rows = to_tuples(queries.default_rate_uncertainty(spark, large_sample_dir))
    assert len(rows) == sum(
        sum(n for n, _ in counts) >= 30 for counts in counts_by_city.values()
    )
    for city, total, rate, std_error, low, high in rows:
        counts = counts_by_city[city,]
        assert (total, rate) == (
            sum(n for n, _ in counts),
            sum(d for _, d in counts) / total,
        )
        assert 0 <= low <= high <= 1
        if 30 <= sum(d > 0 for _, d in counts) <= len(counts) - 30:
            analytic_se = math.sqrt(sum((d - rate * n) ** 2 for n, d in counts)) / total
            assert std_error == pytest.approx(analytic_se, rel=0.15)
            assert analytic_se < rate - low < 3 * analytic_se
            assert analytic_se < high - rate < 3 * analytic_se


def test_bootstrap_does_not_depend_on_partitioning(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    baseline_df = bootstrap.default_rate_uncertainty(
        data.loans, data.customers, min_loans=1
    )
    repartitioned_df = bootstrap.default_rate_uncertainty(
        data.loans.repartition(5), data.customers, 1
    )
    assert sorted(to_tuples(baseline_df)) == sorted(to_tuples(repartitioned_df))


def test_single_borrower_city_has_zero_standard_error(spark):
    loans = [loan(n, 1, "Defaulted" if n < 10 else "Active") for n in range(40)]
    loan_book = book(spark, [customer(1)], loans)
    uncertainty_df = bootstrap.default_rate_uncertainty(
        loan_book.loans, loan_book.customers
    )
    assert to_tuples(uncertainty_df) == [("Pune", 40, 0.25, 0, 0.25, 0.25)]


@pytest.mark.parametrize("mean", [1, 4, 1_000_000])
def test_poisson_counts_have_expected_mean_and_variance(spark, mean):
    count = bootstrap.poisson_count(
        lit(mean), bootstrap.standard_normal(xxhash64("id"))
    )
    moments = spark.range(100_000).agg(avg(count), variance(count)).first()
    assert tuple(moments) == pytest.approx((mean, mean), rel=0.04)
