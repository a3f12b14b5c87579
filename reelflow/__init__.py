"""Cinema-ticketing warehouse on Spark: snapshots, change logs, quality gates and marts.

Subpackages: ``sources`` (reading and landing tables), ``functions`` (column
expressions), ``operators`` (relational helpers and change folding),
``plans`` (marts, checks, reconciliation, the hourly job and runnable jobs)
and ``streaming`` (change capture and streaming upserts).
"""
