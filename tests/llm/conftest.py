from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from duebook.session import session_settings


@pytest.fixture(scope="module")
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Reduce the shared session's shuffle partitions, as each costs a Python worker round trip."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark
