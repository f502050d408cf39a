"""keyflow: keyed-log analytics on Spark.

Reads keyed record logs (topics kept as Parquet tables in a record envelope), decodes
their JSON and CSV payloads with Spark's built-in functions, and computes per-author,
per-hour and per-talk results in batch or as Structured Streaming jobs whose result
tables stay readable while they run.
"""

__all__ = ["schemas", "session"]
