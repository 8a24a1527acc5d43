"""fareway: load, clean, lay out and analyse taxi trip records on Spark.

The library is a set of plain functions that take and return DataFrames.
Sub-packages:

- ``functions``: column expressions (timestamp parsing, exact money, names).
- ``operators``: reusable relational steps (filters, lookups, merges,
  global ordering, validation, generators).
- ``sources``: readers, writers, JDBC and catalog tables.
- ``plans``: the analytical queries and batch pipelines built from the above.
- ``streaming``: resumable incremental loads on Structured Streaming.
"""

__version__ = "0.1.0"
