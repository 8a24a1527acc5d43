"""Analytical queries and batch pipelines.

Each query is a function of DataFrames and parameters. Beside it, a
``run_*`` function of ``(spark, root)`` reads its tables from a dataset root
(see :mod:`fareway.sources.tables`) and applies the documented defaults.
Where plain SQL can state the answer, a ``*_SQL`` constant holds it, written
for DuckDB over views named like the tables; the tests compare the two.
"""
