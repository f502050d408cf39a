"""Writing records to a topic table: envelope rows partitioned by topic partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordering import position_within
from keyflow.sinks.files import exists


def assign_partitions(df: DataFrame, n_partitions: int) -> DataFrame:
    """Partition by a hash of the record key, so equal keys share one partition.

    Rows are not shuffled by it: a hot key is a data property, and each write task
    simply writes its rows to the partition folders they belong to.
    """
    return df.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(n_partitions)).cast("int"))


def assign_offsets(df: DataFrame, order: list[Column], base: DataFrame | None = None) -> DataFrame:
    """Offsets 0.. without gaps within each partition, following ``order``; with
    ``base`` (partition, next_offset) they continue an existing topic."""
    numbered = position_within(df, ["partition"], order, "_pos")
    start = F.lit(0).cast("long")
    if base is not None:
        numbered = numbered.join(base, "partition", "left")
        start = F.coalesce(F.col("next_offset"), F.lit(0)).cast("long")
    return numbered.withColumn("offset", start + F.col("_pos") - 1).drop("_pos", "next_offset")


def end_offsets(topic: DataFrame) -> DataFrame:
    return topic.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))


def append_records(
    df: DataFrame, path: str, topic: str, n_partitions: int, order: list[Column]
) -> DataFrame:
    """Append keyed records (key, value, any extra columns) to the topic table at
    ``path`` and return the written rows with partition and offset."""
    spark = df.sparkSession
    base = None
    if exists(spark, path):  # the checkpoint keeps the ends as they were before this write
        base = end_offsets(spark.read.parquet(path)).checkpoint()
    rows = assign_offsets(assign_partitions(df, n_partitions), order, base)
    rows = rows.withColumn("topic", F.lit(topic)).withColumn("timestamp", F.current_timestamp())
    rows.write.mode("append").partitionBy("partition").parquet(path)
    topic_rows = spark.read.schema(rows.schema).parquet(path)
    if base is None:
        return topic_rows
    return topic_rows.join(base, "partition", "left").where(
        F.col("offset") >= F.coalesce("next_offset", F.lit(0))).select(*rows.columns)
