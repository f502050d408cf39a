"""Histories and latest states built from keyed logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordering import position_within


def _with_neighbour(rows: DataFrame, number: str, step: int, what: Column, name: str) -> DataFrame:
    """Add ``what`` of the row of the same key whose ``number`` is ``step`` further on; null if there is none."""
    other = rows.select(F.col("key").alias("_key"), (F.col(number) - step).alias("_number"), what.alias(name))
    return rows.join(other, F.col("key").eqNullSafe(F.col("_key")) & (F.col(number) == F.col("_number")), "left").drop("_key", "_number")


def versions(changes: DataFrame) -> DataFrame:
    """Version history per key from (key, value, offset, timestamp) change rows.

    Consecutive changes with the same value (null equal to null) merge into one
    version that starts at the first of them. Returns key, version, title,
    valid_from, valid_to (null for the last) and is_current.

    Changes, then versions, are numbered within their key and joined to the one before or after by that
    number, so a key that holds most of the log is spread over many tasks.
    """
    numbered = position_within(changes, ["key"], [F.col("offset"), F.col("timestamp")], "n")
    starts = _with_neighbour(numbered, "n", -1, F.struct("value"), "before").where(
        F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value")))
    found = position_within(starts.select("key", "value", "timestamp", "n"), ["key"], [F.col("n")], "version")
    return _with_neighbour(found, "version", 1, F.col("timestamp"), "valid_to").select(
        "key", F.col("version").cast("int").alias("version"), F.col("value").alias("title"),
        F.col("timestamp").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )
