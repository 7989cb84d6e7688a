"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from duebook.cli import SCORERS, main
from duebook.registry import get_all_queries, get_reference_sql
from tests.support import assert_matches_sql, assert_same_rows, to_tuples

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def duebook(capsys):
    def run_cli(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_prints_every_query_with_description(duebook):
    lines = [
        line.split() for line in duebook("list").splitlines() if line.startswith(" ")
    ]
    assert [words[0] for words in lines if len(words) > 3] == list(get_all_queries())


def test_run_writes_full_result(duebook, spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    duebook("run", "flat_rate_emi", "--data", sample_dir, "--output", output_path)
    assert_matches_sql(
        spark.read.parquet(output_path), sample_dir, get_reference_sql("flat_rate_emi")
    )


@pytest.mark.parametrize("query", SCORERS)
def test_saved_model_reproduces_training_scores(
    duebook, spark, awkward_dir, tmp_path, query
):
    model_path, fitted_path, scored_path = (
        str(tmp_path / name) for name in ("model", "fitted", "scored")
    )
    duebook(
        "run",
        query,
        "--data",
        awkward_dir,
        "--target",
        model_path,
        "--output",
        fitted_path,
    )
    duebook(
        "score",
        query,
        "--data",
        awkward_dir,
        "--model",
        model_path,
        "--output",
        scored_path,
    )
    assert_same_rows(
        to_tuples(spark.read.parquet(scored_path)),
        to_tuples(spark.read.parquet(fitted_path)),
    )


def test_show_prints_stored_tables(duebook, awkward_dir, tmp_path):
    duebook(
        "originate",
        "--data",
        awkward_dir,
        "--target",
        tmp_path,
        "--as-of",
        "2025-01-01",
    )
    duebook(
        "refresh-stats",
        "--data",
        awkward_dir,
        "--batch",
        "history",
        "--target",
        tmp_path,
    )
    assert "due_date" in duebook("show", "--store", tmp_path, "--table", "emi_schedule")
    assert "total_emis" in duebook("show", "--store", tmp_path, "--table", "loan_stats")
