"""Ordering helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition there


def _sorted_once(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows range-partitioned and sorted, with their partition and their place in it.

    The checkpoint matters: range bounds come from samples, so computing the rows a second
    time could deal them out differently, and counts would no longer fit the rows.
    """
    placed = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    )
    return placed.select(
        *df.columns, F.shiftright("_at", _ROW_BITS).alias("_part"),
        F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_row"),
    )


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total ``order`` without a single-partition window.

    Adds each row's place in its range partition to the row count of all earlier
    partitions. Only one row per partition goes through the small prefix-sum step.
    """
    placed = _sorted_once(df, order)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (
        placed.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_before") + F.col("_row") + 1)
        .drop("_part", "_row", "_before")
    )


def first_n(df: DataFrame, order: list[Column], count: int | None) -> DataFrame:
    """The first ``count`` rows in ``order``; None keeps all rows, zero or less none."""
    if count is None:
        return df
    if count <= 0:
        return df.limit(0)
    return df.orderBy(*order).limit(count)


def position_within(
    df: DataFrame, group: list[str], order: list[Column], name: str = "position"
) -> DataFrame:
    """Number rows 1..n within each group in ``order``, skew-safe.

    Like ``global_position`` but per group: a group holding a large share of the
    rows is split over several range partitions, and the counts of the group's rows in
    earlier partitions are added. Ties in ``order`` are numbered in an arbitrary but
    gap-free way.
    """
    placed = _sorted_once(df, [*[F.col(g) for g in group], *order])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")).select(
        F.col("_part").alias("_in"), *[F.col(g).alias(f"_{g}") for g in group],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_before"))
    same = F.col("_part") == F.col("_in")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return placed.join(starts, same).withColumn(name, F.col("_before") + F.col("_row") + 1).select(*df.columns, name)
