"""Builders for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebook.plans.sizing import create_local_df

SYLLABLES = "ba ce di fo gu ha ké li mo nu pa ri sö tu".split()
VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(SYLLABLES, repeat=size)
]

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = """id row key result numbers score offending PREDICTED licenses words root label length
    offset piece_key n_lines n_dropped kept selected size a.b""".split()

# Null, empty and whitespace-only texts, a null id, a duplicate row, and an id with two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b "),
    (None, "a row without an id"),
    (9004, "a row that comes twice"),
    (9004, "a row that comes twice"),
    (9005, "one text of this id"),
    (9005, "quite another \U0001f3e0 one"),
]


def generate_text(rng: Random, num_words: int, sentence_length: int = 0) -> str:
    """Generate ``num_words`` random words, with a full stop every ``sentence_length`` if set."""
    indexed_words = enumerate(rng.choices(VOCABULARY, k=num_words), start=1)
    return " ".join(
        word + "." * bool(sentence_length and i % sentence_length == 0)
        for i, word in indexed_words
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` words in the text with random vocabulary words."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, list(rows), "doc_id long, text string").coalesce(2)
    )
