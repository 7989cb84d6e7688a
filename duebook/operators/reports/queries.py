"""Entry points that run the risk reports and summaries on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from duebook.sources.folder import DataFolder
