"""Streaming jobs that maintain tables and alerts incrementally.

Events can arrive weeks late and must still be counted, so a watermark could never safely evict
streaming state. These jobs therefore keep no state in executors. Each micro-batch is reduced,
written to tables in a ``TableStore`` and committed together with its batch ID, which makes every
result independent of arrival order, batch sizes and restarts.

Every job has a ``start_...`` function, which returns the running query, and a ``read_...`` function
for its current result. Without an ``interval``, a job processes the available data and stops.
"""
