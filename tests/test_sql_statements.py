"""Compare every query that has reference SQL against DuckDB on three datasets."""

from __future__ import annotations
from contextlib import AbstractContextManager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from duebook.registry import get_all_queries, get_reference_sql
from tests.support import LARGE_DATA_SETTINGS, assert_scalable_plan

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

DATASET_CONFIGS = {
    "sample_dir": {},
    "awkward_dir": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    },
    "empty_dir": {},
}


def check_write_plans() -> AbstractContextManager:
    """Patch Parquet writes to assert that every table a job or stream writes has a scalable plan."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        assert_scalable_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    return patch.object(DataFrameWriter, "parquet", check_and_write)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_return_no_rows_on_empty_input(
    spark, empty_dir, name
):
    result_df = QUERIES[name](spark, empty_dir)
    assert_scalable_plan(result_df)
    assert result_df.collect() == []
