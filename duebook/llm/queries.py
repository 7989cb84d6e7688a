"""Run the corpus operators with production parameters on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline_outer, sha2, when

from duebook.llm.corpus import held_out, read_table
from duebook.llm.decontamination import (
    MIN_DISTINCTIVE_WORDS,
    MatchRule,
    find_contamination,
)
from duebook.llm.html_text import extract_main_text
from duebook.llm.licenses import scan_licenses
from duebook.llm.line_dedup import drop_repeated_lines
from duebook.llm.near_duplicates import find_near_duplicates
from duebook.llm.neighbours import find_nearest_neighbours
from duebook.llm.packing import pack_pieces
from duebook.llm.quality import fit_quality, score_quality
from duebook.llm.similarity import SimilarityConfig
from duebook.llm.tokens import TokenizerConfig, tokenize_pieces
from duebook.llm.toxicity import fit_toxicity, score_toxicity

QUERY_ID_STRIDE = 50


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full and partial matches of benchmark items in documents, with their positions."""
    documents = read_table(spark, data_dir, "documents")
    rule = MatchRule(passage_words=MIN_DISTINCTIVE_WORDS)
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"), rule)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and offending sentences. Training excludes held-out labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        documents, fit_toxicity(documents, labels.filter(~held_out()))
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "offending"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match. A document with no matches gets one row of null fields."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", inline_outer("licenses"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a checksum of its remaining text."""
    deduplicated_df = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    checksum = sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", checksum)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, SimilarityConfig(shingle_words=4))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = tokenize_pieces(
        read_table(spark, data_dir, "documents"), TokenizerConfig.standard()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade: 0 is low quality, 1 is good but toxic, 2 is clean.

    Training excludes held-out labels. A document is selected if its grade is likely to be above 0.
    """
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    model = fit_quality(
        documents, labels.filter(~held_out()).withColumn("grade", grade)
    )
    return score_quality(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")
