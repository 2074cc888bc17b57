"""shelfwise: retail and clickstream analytics as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions shared by the jobs (coded-text
  normalisation, exact half-up rounding, JSON payload fields).
- ``sources``: declared schemas, table loading, ingest and report export.
- ``operators``: the analytics themselves, pure functions from DataFrames
  to a DataFrame.
- ``plans``: runnable jobs of ``(spark, location)`` that read the tables,
  compose operators and write their outputs.
- ``streaming``: Structured Streaming jobs over the clickstream.
"""

__version__ = "0.1.0"
