"""Checks of the loan book against the lender's limits, formulas and consistency rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
)

from duebook.functions.lending import (
    differs_from_flat_rate,
    elapsed_months,
    is_defaulted,
    is_late,
    is_missed,
)
from duebook.functions.numbers import first_match, zero_if_null
from duebook.operators.audit.violations import count_violations, with_table_name
from duebook.operators.relations import join_loans
from duebook.plans.joins import skew_aware_join
from duebook.policy import (
    BOOK_DATE,
    DAYS_PER_MONTH,
    LIMITS,
    LOAN_STATUSES,
    ON_TIME,
    PAYMENT_STATUSES,
    Limits,
)
from duebook.sources.tables import CUSTOMERS, LOANS


def domain_violations(
    customers: DataFrame,
    loans: DataFrame,
    service_cities: DataFrame,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Count the rows with a disallowed value for each checked column of customers and loans.

    Amounts and tenures are validated against the product's terms, so they are skipped for an
    unknown category. An instalment may differ from the flat-rate formula by a cent.
    """
    city_lookup = service_cities.select("city", lit(True).alias("served"))
    joined = skew_aware_join(
        customers, city_lookup, ["city"], "left", row_id="customer_id"
    )
    customer_rules = {
        "age": ~col("age").between(*limits.ages),
        "monthly_income": col("monthly_income") < limits.min_income,
        "credit_score": ~col("credit_score").between(*limits.credit_scores),
        "employment_type": ~col("employment_type").isin(*limits.employment_types),
        "city": isnull("served"),
    }

    category = col("loan_category")
    amount = col("loan_amount")
    tenure = col("tenure_months")
    products = [(category == product.category, product) for product in limits.products]
    amount_checks = (
        (matches, amount.between(*product.amounts)) for matches, product in products
    )
    tenure_checks = (
        (matches, tenure.isin(*product.tenures)) for matches, product in products
    )
    loan_rules = {
        "loan_category": ~category.isin(
            [product.category for product in limits.products]
        ),
        "loan_amount": ~first_match(amount_checks),
        "tenure_months": ~first_match(tenure_checks),
        "interest_rate": ~col("interest_rate").between(*limits.interest_rates),
        "disbursed_date": ~col("disbursed_date").between(*limits.disbursed_dates),
        "emi_amount": differs_from_flat_rate(),
        "loan_status": ~col("loan_status").isin(*LOAN_STATUSES),
    }
    return with_table_name(
        CUSTOMERS.name, count_violations(joined, customer_rules)
    ).unionByName(with_table_name(LOANS.name, count_violations(loans, loan_rules)))


def payment_violations(
    loans: DataFrame, payments: DataFrame, limits: Limits = LIMITS
) -> DataFrame:
    """Count, per rule, the payments whose status, dates or amount contradict each other or the loan.

    A comparison with null does not count as a violation.
    """
    terms = loans.select(
        "loan_id",
        "tenure_months",
        "disbursed_date",
        col("emi_amount").alias("agreed_emi"),
    ).withColumn("known", lit(True))
    month = col("month_number").cast("long")
    days_late = col("days_late")
    on_time = col("payment_status") == ON_TIME
    rules = {
        "unknown_status": ~col("payment_status").isin(*PAYMENT_STATUSES),
        "missed_but_paid": is_missed()
        & (isnotnull("paid_date") | days_late.isNotNull()),
        "paid_incomplete": (on_time | is_late())
        & (isnull("paid_date") | days_late.isNull()),
        "days_late": (on_time & (days_late != 0))
        | (is_late() & ~days_late.between(*limits.days_late)),
        "paid_date": datediff("paid_date", "due_date") != days_late,
        "unknown_loan": isnull("known"),
        "month_number": col("known") & ~month.between(1, col("tenure_months")),
        "due_date": datediff("due_date", "disbursed_date") != month * DAYS_PER_MONTH,
        "emi_amount": col("emi_amount") != col("agreed_emi"),
    }
    return count_violations(join_loans(payments, terms, "left"), rules)


def schedule_reconciliation(
    loans: DataFrame, payments: DataFrame, as_of: date = BOOK_DATE
) -> DataFrame:
    """Find loans with missing, duplicate or unexpected instalments against those due by ``as_of``.

    A defaulted loan is expected to have instalments only up to the last one recorded. Each loan's
    posted months are stored in a bitmap of 64-bit words, which allows partial aggregation before
    the shuffle.
    """
    schedules = loans.select(
        "loan_id",
        elapsed_months(as_of).alias("elapsed"),
        is_defaulted().alias("defaulted"),
    )
    is_scheduled = col("month_number").between(1, col("elapsed"))
    bitmap_words = (
        join_loans(payments, schedules.drop("defaulted"))
        .withColumn("month", when(is_scheduled, col("month_number")))
        .groupBy("loan_id", _bitmap_word_index(zero_if_null("month")).alias("word"))
        .agg(
            bit_or(_bitmap_mask(col("month"))).alias("bits"),
            F.max("month").alias("last_month"),
            count("month").alias("scheduled_rows"),
            count("*").alias("rows"),
        )
    )
    posting_stats = bitmap_words.groupBy("loan_id").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("words"),
        F.max("last_month").alias("last_month"),
        F.sum(bit_count("bits")).alias("months"),
        F.sum(col("scheduled_rows") - bit_count("bits")).alias("repeated_rows"),
        F.sum(col("rows") - col("scheduled_rows")).alias("unexpected_rows"),
    )

    def is_absent(month: Column) -> Column:
        return (
            zero_if_null(try_element_at("words", _bitmap_word_index(month))).bitwiseAND(
                _bitmap_mask(month)
            )
            == 0
        )

    expected_months = coalesce(when(col("defaulted"), col("last_month")), "elapsed")
    missing_months = F.filter(sequence(lit(1), expected_months), is_absent)
    reconciled = schedules.join(posting_stats, "loan_id", "left").select(
        "loan_id",
        expected_months.alias("expected_months"),
        (expected_months - zero_if_null("months")).alias("missing_months"),
        array_min(missing_months).alias("first_missing_month"),
        zero_if_null("repeated_rows").alias("repeated_rows"),
        zero_if_null("unexpected_rows").alias("unexpected_rows"),
    )
    return reconciled.filter(
        greatest("missing_months", "repeated_rows", "unexpected_rows") > 0
    )


def _bitmap_word_index(month: Column) -> Column:
    return shiftright(month, 6)


def _bitmap_mask(month: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), month % 64)
