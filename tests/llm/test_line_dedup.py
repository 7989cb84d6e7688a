"""Tests for line deduplication against reference SQL, with and without a broadcast index."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import sha2

from duebook.llm import queries
from duebook.llm.line_dedup import MAX_BROADCAST_BYTES, drop_repeated_lines
from duebook.llm.perfect_hash import PerfectHash
from duebook.registry import get_reference_sql
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_matches_sql, to_tuples

SQL = get_reference_sql("deduplicated_lines")
WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize(
    "broadcast_bytes", [MAX_BROADCAST_BYTES, -1]
)


@pytest.mark.parametrize("count", [0, 1, 64, 50_000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, size=(count, 2))
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.bits) <= 3.5 * count + 256
    assert perfect_hash.slots(keys + 1).max(initial=-1) < count


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(queries.deduplicated_lines(spark, sample_dir), sample_dir, SQL)


@WITH_AND_WITHOUT_BROADCAST
def test_handles_skew_and_edge_cases_across_shards(spark, tmp_path, broadcast_bytes):
    rng = Random(4)
    hot_line = "A line that nearly all documents hold"
    lines = [generate_text(rng, 5) for _ in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        "\xa0" + hot_line,
    ]
    lines += [hot_line, hot_line.upper(), f" \t{hot_line}\x0c\r"] * 20
    texts = ["\n".join(rng.choices(lines, k=7)) for _ in range(80)]
    texts.append("\n".join([*(generate_text(rng, 6) for _ in range(5_000)), hot_line]))
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, hot_line),
        (99, f"{hot_line}\n{hot_line}\n"),
        *[(7, "x" * 30)] * 3,
    ]
    docs_df = documents(spark, rows)
    docs_df.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))

    deduplicated_df = drop_repeated_lines(
        docs_df, shard_lines=30, max_broadcast_bytes=broadcast_bytes
    )
    assert deduplicated_df.columns == docs_df.columns
    digest = sha2("text", 256).alias("kept_sha256")
    passthrough_df = deduplicated_df.filter(
        "key = 'mine' AND numbers = 'mine' AND result = 'mine'"
    )
    assert_matches_sql(
        passthrough_df.select("doc_id", "n_lines", "n_dropped", digest), tmp_path, SQL
    )


@WITH_AND_WITHOUT_BROADCAST
def test_empty_input_returns_no_rows(spark, broadcast_bytes):
    deduplicated_df = drop_repeated_lines(
        documents(spark, []), max_broadcast_bytes=broadcast_bytes
    )
    assert to_tuples(deduplicated_df) == []
