"""Tests that each pipeline stage removes exactly the test data injected for that stage."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from duebook.plans.sizing import create_local_df
from duebook.plans.workspace import materialize_as_parquet
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)

RANDOM = Random(12)
ITEM = generate_text(RANDOM, 30)
PASSAGE = generate_text(RANDOM, 60)
TOXIC_DOC_IDS = range(0, 100, 5)


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    """Return a directory containing a benchmark and toxicity labels for the first 80 documents."""
    labels_df = create_local_df(
        spark,
        [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(80)],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = create_local_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, corpus):
    # "Zorgle" is a placeholder for a toxic word.
    texts = [
        generate_text(RANDOM, 120, 8) + " Zorgle!" * (doc_id in TOXIC_DOC_IDS)
        for doc_id in range(100)
    ]
    texts[1:4] = [f"{text}\n{PASSAGE}" for text in texts[1:4]]
    texts[7], texts[9], texts[11] = (
        texts[6],
        replace_random_words(RANDOM, texts[8], 1),
        f"{texts[11]} {ITEM}",
    )
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]).withColumn(
        "n_chars", lit(0).cast("long")
    )
    snapshots = [docs_df.collect()]
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_as_parquet(stage(spark, docs_df, corpus), name)
        snapshots.append(docs_df.collect())

    id_counts = [Counter(row.doc_id for row in rows) for rows in snapshots]
    removed_ids = [
        set(before - after)
        for before, after in zip(id_counts, id_counts[1:], strict=False)
    ]
    assert removed_ids == [set(TOXIC_DOC_IDS), set(), {7, 9, 9004}, {11}, set()]
    assert [row.doc_id for row in snapshots[2] if PASSAGE in row.text] == [3]
    assert all(row.n_chars == len(row.text) for row in snapshots[4])
    assert {row[name] for row in snapshots[4] for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_empty_corpus_produces_no_sequences(spark, corpus):
    documents(spark, []).write.parquet(f"{corpus}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus).count() == 0
