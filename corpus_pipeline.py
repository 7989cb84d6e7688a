"""Clean a raw document corpus and pack it into training sequences.

Removes toxic documents, repeated lines, near duplicates and documents containing a benchmark item,
in that order, then tokenizes and packs the rest. Each stage is materialized as Parquet before the
next one starts::

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from duebook.llm.corpus import held_out, read_table
from duebook.llm.decontamination import drop_contaminated, with_long_lines
from duebook.llm.line_dedup import drop_repeated_lines
from duebook.llm.near_duplicates import drop_near_duplicates
from duebook.llm.packing import assemble_sequences, pack_pieces
from duebook.llm.tokens import TokenizerConfig, tokenize_pieces
from duebook.llm.toxicity import fit_toxicity, score_toxicity
from duebook.plans.workspace import materialize_as_parquet
from duebook.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags.

    Null and empty texts are retained.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    return (
        score_toxicity(_pack_rows(docs), model)
        .filter(col("predicted") == 0)
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents and recompute ``n_chars``.

    Each such line is kept in one document. Every row is retained, even if all its lines are
    removed. Null text becomes an empty string.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return (
        drop_repeated_lines(_pack_rows(docs)).select(row.alias("row")).select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity.

    Keeps the lowest id in each cluster and one copy of any duplicate row. Texts without words and
    rows without an id are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item or a long line from one.

    Individual lines are matched because line deduplication has already removed the inner lines of
    frequently copied items. Null and empty texts are retained.
    """
    return drop_contaminated(
        docs, with_long_lines(read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and assign their packed positions. Empty text is one token."""
    return pack_pieces(tokenize_pieces(docs, TokenizerConfig.standard()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the last stage changes the columns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as a struct.

    Nesting the row prevents columns added by the operators from overwriting the original ones.
    """
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("corpus", help="a folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    assemble_sequences(run(build_session(), arguments.corpus)).write.parquet(
        arguments.output
    )
