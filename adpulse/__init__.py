"""adpulse: mobile-advertising log analytics on Spark DataFrames.

The package turns raw ad-exchange logs into typed tables, funnel reports,
dated per-user tag profiles and point-of-interest statistics.  Every job is a
declarative DataFrame plan, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans partial aggregation before each shuffle.

Layout:
  functions/  column expressions (lenient numbers, blank tests, geohash, JSON)
  sources/    readers and writers (text logs, dictionaries, JDBC, stores)
  operators/  DataFrame -> DataFrame building blocks (funnel, taggers, ...)
  plans/      the jobs: each reads a table folder and returns a DataFrame
  streaming/  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
