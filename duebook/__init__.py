"""Lending-portfolio analytics on Apache Spark.

The library operates on a loan *book*: borrowers, their loans and the ledger of monthly instalments.

* ``operators``: DataFrame transformations for reports, lending rules, audits and forecasts.
* ``models``: default and missed-payment prediction, segmentation and anomaly detection.
* ``jobs``: restartable batch jobs that load, merge, publish and report on a stored book.
* ``streaming``: stored tables and alerts updated from a live feed.
* ``sources``, ``plans``, ``functions``: the tables, skew-safe query patterns and column expressions
  used by the packages above.
"""

from duebook.sources.folder import DataFolder
from duebook.sources.tables import Book

__all__ = ["Book", "DataFolder"]
