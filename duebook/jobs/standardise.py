"""Map labels to canonical values, ignoring differences in case, spacing, punctuation or encoding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    lower,
    reflect,
    regexp_replace,
    when,
)

from duebook.plans.joins import skew_aware_join
from duebook.plans.sizing import create_local_df
from duebook.policy import LIMITS, LOAN_STATUSES, PAYMENT_STATUSES
from duebook.sources.store import TableStore
from duebook.sources.tables import Book

LABEL_OUTCOMES = "label_outcomes"

ALLOWED_VALUES = {
    "employment_type": LIMITS.employment_types,
    "loan_category": [product.category for product in LIMITS.products],
    "loan_status": LOAN_STATUSES,
    "payment_status": PAYMENT_STATUSES,
}


def standardise_book(book: Book, service_cities: DataFrame, target: str) -> DataFrame:
    """Write the book with standardised text columns and return the outcome for each value.

    A value is ``valid`` if it is allowed for its column, or ``repaired`` if it matches exactly one
    allowed value after normalisation. Otherwise it is ``unresolved`` and left unchanged. Only
    distinct values are compared.
    """
    spark = book.loans.sparkSession
    store = TableStore(spark, target)
    allowed_pairs = [
        (column, value) for column, values in ALLOWED_VALUES.items() for value in values
    ]
    allowed_df = (
        create_local_df(spark, allowed_pairs, "column_name string, value string")
        .union(service_cities.select(lit("city"), "city"))
        .groupBy("column_name", _normalise_text("value").alias("spelling"))
        .agg(collect_set("value").alias("alike"))
    )
    value_count_dfs = (
        df.unpivot([], list(table.text_limits), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
        for table, df in book.tables()
    )
    is_repairable = (array_size("alike") == 1) & (col("spelling") != "")
    stored_value = when(is_repairable, get("alike", 0)).otherwise(col("raw_value"))
    outcome = when(array_contains("alike", col("raw_value")), "valid")
    outcome = outcome.when(is_repairable, "repaired").otherwise("unresolved")
    outcomes_df = store.write(
        LABEL_OUTCOMES,
        reduce(DataFrame.union, value_count_dfs)
        .withColumn("spelling", _normalise_text("raw_value"))
        .join(allowed_df, ["column_name", "spelling"], "left")
        .withColumns({"stored_value": stored_value, "outcome": outcome})
        .select("column_name", "raw_value", "stored_value", "outcome", "row_count"),
    )

    repairs_df = outcomes_df.filter(col("outcome") == "repaired")
    for table, source_df in book.tables():
        df = source_df
        for column in table.text_limits:
            mapping_df = repairs_df.filter(col("column_name") == column)
            mapping_df = mapping_df.select(
                col("raw_value").alias(column), "stored_value"
            )
            df = skew_aware_join(
                df, mapping_df, [column], "left", row_id=table.key, probe=source_df
            )
            df = df.withColumn(column, coalesce("stored_value", column)).select(
                table.columns
            )
        store.write(table.name, df)
    store.commit()
    return outcomes_df


def _normalise_text(column: str) -> Column:
    """Normalise a column to lowercase Unicode NFC, keeping only letters, marks and numbers."""
    # Spark has no built-in NFC function, so call its bundled ICU library.
    nfc_text = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), column, lit(False)
    )
    return regexp_replace(lower(nfc_text), r"[^\p{L}\p{M}\p{N}]", "")
