"""The lender's status values, product terms and fixed risk rules.

Operators take these as default arguments. To apply another lender's policy, pass different
instances of the same classes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# The as-of date of the loan book.
BOOK_DATE = date(2026, 6, 1)

# A loan's month is a fixed period, not a calendar month.
DAYS_PER_MONTH = 30

# A missed payment up to this month of a loan is an early warning.
EARLY_MONTHS = 3

# No loan is declared in default before this month.
FIRST_DEFAULT_MONTH = 3

# A cluster is at least MIN_CLUSTER_MISSES misses in MISS_CLUSTER_MONTHS consecutive instalments.
MISS_CLUSTER_MONTHS = 6
MIN_CLUSTER_MISSES = 2

# Minimum number of loans needed to report a city's default rate.
MIN_CITY_LOANS = 30

# Lower edges of the credit score bands used in reports.
SCORE_BAND_EDGES = (600, 650, 700, 750, 800)

ACTIVE = "Active"
CLOSED = "Closed"
DEFAULTED = "Defaulted"
LOAN_STATUSES = (ACTIVE, CLOSED, DEFAULTED)

ON_TIME = "On-Time"
LATE = "Late"
MISSED = "Missed"
PAYMENT_STATUSES = (ON_TIME, LATE, MISSED)


@dataclass(frozen=True)
class Product:
    """A loan category with its allowed principal range and tenures."""

    category: str
    amounts: tuple[int, int]
    tenures: tuple[int, ...]


@dataclass(frozen=True)
class Limits:
    """Expected values and ranges for the loan book. All ranges are inclusive."""

    ages: tuple[int, int] = (22, 60)
    min_income: int = 15_000
    credit_scores: tuple[int, int] = (300, 900)
    employment_types: tuple[str, ...] = ("Salaried", "Self-Employed", "Business Owner")
    interest_rates: tuple[float, float] = (7.5, 18.5)
    disbursed_dates: tuple[date, date] = (date(2021, 1, 1), date(2024, 12, 31))
    days_late: tuple[int, int] = (1, 20)
    products: tuple[Product, ...] = (
        Product("Home", (1_500_000, 6_000_000), (120, 180, 240)),
        Product("Auto", (300_000, 1_200_000), (36, 48, 60)),
        Product("Personal", (50_000, 800_000), (12, 24, 36)),
        Product("Education", (100_000, 2_000_000), (36, 60, 84)),
        Product("Business", (200_000, 3_000_000), (24, 36, 60)),
    )


@dataclass(frozen=True)
class Scorecard:
    """Weights of the fixed default-risk scorecard, as (threshold or value, weight) pairs.

    The probability of default is ``(base + ratio + score) * category + tenure + age + employment``,
    clamped to ``bounds``. Only the first matching pair in each group applies. Weights have a
    precision of four decimal places, and category factors two.
    """

    base: float = 0.06
    ratio_over: tuple[tuple[int, float], ...] = ((8, 0.18), (5, 0.10), (3, 0.05))
    score_under: tuple[tuple[int, float], ...] = ((600, 0.15), (700, 0.06))
    score_over: tuple[tuple[int, float], ...] = ((800, -0.05),)
    category_factors: tuple[tuple[str, float], ...] = (
        ("Home", 0.5),
        ("Auto", 0.9),
        ("Personal", 1.3),
        ("Education", 0.6),
        ("Business", 1.1),
    )
    tenure_from: tuple[int, float] = (60, 0.03)
    age_under: tuple[int, float] = (28, 0.04)
    employment: tuple[tuple[str, float], ...] = (
        ("Business Owner", 0.03),
        ("Salaried", -0.02),
    )
    bounds: tuple[float, float] = (0.01, 0.85)


@dataclass(frozen=True)
class RiskWeights:
    """Weights of a borrower's composite risk score, with a precision of two decimal places."""

    best_credit_score: int = 900
    per_point_below_best: float = 0.5
    per_percent_missed: float = 3


@dataclass(frozen=True)
class StreakRule:
    """The probability of missing an instalment: ``base + step * streak``, capped at 1.

    A loan that is known to default starts from ``defaulter_share`` of its scorecard value instead
    of ``base``.
    """

    base: float = 0.03
    step: float = 0.08
    defaulter_share: float = 0.5


LIMITS = Limits()
SCORECARD = Scorecard()
RISK_WEIGHTS = RiskWeights()
STREAK_RULE = StreakRule()
