"""Default analyses by months on book, which make loans of different ages comparable.

A defaulted loan's ledger ends when it defaults, so its last posted month is used as the default
month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    last_day,
    lit,
    product,
    sequence,
    when,
)

from duebook.functions.dates import loan_months_since, month_label
from duebook.functions.lending import is_defaulted
from duebook.functions.numbers import zero_if_null, rounded_percent
from duebook.operators.measures import default_counts, last_posted_months
from duebook.policy import BOOK_DATE


def vintage_default_curves(
    loans: DataFrame, payments: DataFrame, as_of: date = BOOK_DATE
) -> DataFrame:
    """Compute the cumulative default rate by disbursement month and months on book.

    Each curve ends at the age of a loan disbursed on the last day of the cohort month. A defaulted
    loan with no payments is treated as defaulting in month 0.
    """
    default_month = when(is_defaulted(), zero_if_null("last_month"))
    counts = default_counts(
        loans.join(last_posted_months(payments), "loan_id", "left"),
        last_day("disbursed_date").alias("cohort_end"),
        default_month.alias("default_month"),
    )
    cohort_age = loan_months_since("cohort_end", as_of)
    defaults_to_date = when(
        col("default_month") <= col("months_on_book"), col("defaults")
    )
    return (
        counts.filter(cohort_age >= 1)
        .withColumn("disbursed_month", month_label("cohort_end"))
        .withColumn("months_on_book", explode(sequence(lit(1), cohort_age)))
        .groupBy("disbursed_month", "months_on_book")
        .agg(
            F.sum("total_loans").alias("cohort_loans"),
            zero_if_null(F.sum(defaults_to_date)).alias("cumulative_defaults"),
        )
        .withColumn(
            "default_rate_pct", rounded_percent("cumulative_defaults", "cohort_loans")
        )
    )


def default_survival(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute monthly Kaplan-Meier estimates of default-free survival for each loan category.

    Non-defaulted loans are censored at their last posted month. Loans with no payments are
    excluded.
    """
    durations = loans.join(last_posted_months(payments), "loan_id")
    counts = default_counts(
        durations, "loan_category", col("last_month").alias("month_number")
    )
    category_window = Window.partitionBy("loan_category")
    at_risk = F.sum("total_loans").over(category_window.orderBy(desc("month_number")))
    monthly_survival = 1 - col("defaults") / col("at_risk")
    return counts.withColumn("at_risk", at_risk).select(
        "loan_category",
        "month_number",
        "at_risk",
        "defaults",
        (col("total_loans") - col("defaults")).alias("censored"),
        product(monthly_survival)
        .over(category_window.orderBy("month_number"))
        .alias("survival"),
    )
