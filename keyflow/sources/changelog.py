"""Changelog topics read as tables: the latest value per key, deletes applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(envelope: DataFrame) -> DataFrame:
    """Per key (UTF-8 text, exact), the record with the highest offset.

    A key stays in one partition, so offsets order its records. Returns key,
    value (text, null for a delete), topic, partition, offset and timestamp of the winner.
    One aggregate with partial aggregation: a hot key costs one buffer per task.
    """
    rec = envelope.select(
        F.col("key").cast("string").alias("key"),
        F.struct(
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        ).alias("rec"),
        F.struct("offset", "timestamp", "partition").alias("ord"),
    )
    return (
        rec.groupBy("key")
        .agg(F.max_by("rec", "ord").alias("rec"))
        .select("key", "rec.value", "rec.topic", "rec.partition", "rec.offset", "rec.timestamp")
    )


def changelog_table(envelope: DataFrame) -> DataFrame:
    """The live keys of a changelog topic: key, value. A null latest value deletes."""
    return latest_per_key(envelope).where(F.col("value").isNotNull()).select("key", "value")
