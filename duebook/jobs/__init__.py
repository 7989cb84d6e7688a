"""Batch jobs that write output. Each can be interrupted at any point and safely rerun.

Every job except ``export`` writes to a ``TableStore``. ``queries`` runs the jobs with a new output
folder under the session's shared folder and returns their results.
"""
