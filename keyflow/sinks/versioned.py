"""Keyed tables updated by upsert, which rewrites only the parts of the table that change.

A table is cut into parts, by columns of its rows or by a hash of the key. Each upsert writes new files for
the parts that gain, lose or change a row, then commits a version: a list that names the folder of every
part, where unchanged parts keep the folder they have. Readers open the folders of the latest version, so a
failed write is never seen. An upsert that changes no row commits nothing. A table has one writer at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow.sinks.files import mark, names

PART = "_part"


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each part in the latest version, one entry for a part."""
    versions = names(spark, f"{root}/_versions")
    if not versions:
        return {}
    return dict(spark.read.parquet(f"{root}/_lists/{versions[-1]}").select("part", "folder").collect())


def _commit(spark: SparkSession, root: str, parts: dict[str, str]) -> None:
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    spark.createDataFrame(list(parts.items()), "part string, folder string").coalesce(1).write.parquet(f"{root}/_lists/{version}")
    mark(spark, f"{root}/_versions/{version}")


def _read(spark: SparkSession, root: str, parts: dict[str, str], schema: StructType) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/data").parquet(
        *[f"{root}/data/{folder}/{PART}={part}" for part, folder in parts.items()]).select(*schema.names)


def upsert(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    key: list[str],
    order: str,
    payload: str,
    partition_by: str | None = None,
    parts: int = 64,
) -> DataFrame:
    """Merge ``rows`` (key columns, ``payload`` struct, ``order`` struct) into the
    table at ``root``; per key the row with the greatest ``order`` wins.

    The table's parts are the values of the payload's field ``partition_by``, or ``parts`` ranges of the
    key's hash. Returns the new version: key columns, the payload struct and the order struct.
    """
    part = F.pmod(F.xxhash64(*key), F.lit(parts)) if partition_by is None else F.col(f"{payload}.{partition_by}")
    winners = rows.groupBy(*key).agg(F.max_by(F.struct(payload, order), order).alias("_w")).select(
        *key, f"_w.{payload}", f"_w.{order}")
    winners = winners.withColumn(PART, F.coalesce(part.cast("string"), F.lit("none")))
    held = current_parts(spark, root)
    touched: set[str] = set()
    if held:
        known = _read(spark, root, held, winners.schema).select(
            *[F.col(k).alias(f"_held_{k}") for k in key], F.col(order).alias("_held"), F.col(PART).alias("_from"))
        same_key = [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in key]
        # Only keys, orders and parts of the table are read to find the rows that change it.
        winners = winners.join(known, same_key, "left").where(F.col("_from").isNull() | (F.col(order) > F.col("_held"))).select(
            *winners.columns, "_from").checkpoint()
        moved = winners.select(F.explode(F.array(PART, "_from")).alias("part")).where("part is not null").distinct()
        touched = {r["part"] for r in moved.collect()}  # one row for a part
        kept = _read(spark, root, {p: f for p, f in held.items() if p in touched}, winners.drop("_from").schema)
        winners = winners.drop("_from").unionByName(kept.join(winners.select(*key), key, "left_anti"))
    if touched or not held:
        folder = f"write=w{uuid.uuid4().hex}"
        winners.write.partitionBy(PART).parquet(f"{root}/data/{folder}")
        new = {n.removeprefix(f"{PART}="): folder for n in names(spark, f"{root}/data/{folder}") if n.startswith(PART)}
        held = {p: f for p, f in held.items() if p not in touched} | new
        _commit(spark, root, held)
    return _read(spark, root, held, winners.schema).drop(PART)
