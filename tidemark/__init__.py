"""tidemark: incremental ingestion and change data capture on Apache Spark.

The library turns raw API payloads and change feeds into typed, current and
historical tables, and offers time-series and report queries on top of them.
Every operator takes and returns Spark DataFrames; the heavy work runs on
executors as built-in Spark expressions, joins, aggregations and windows.
"""

__all__ = ["session", "tables"]
