"""Result tables kept current by a streaming query, readable while it runs.

Each finished micro-batch writes the rows whose value changed, under its batch id,
then commits the batch. A row whose key left the result is written as a
tombstone. Reading takes, per key, the row of the latest committed batch and drops
tombstones; a batch that is still being written, or that failed, is never seen.
A retried batch id replaces its earlier attempt, so it never duplicates.

A commit is an empty file that names the batch and the folder of its rows. ``compact`` writes the
current state as a snapshot and starts a new folder of commits. Readers open the newest snapshot and
the batches committed after it by name, so a read of a long-running job lists two folders of commits
and opens no older batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sinks.files import mark, names

TOMBSTONE = "_deleted"
_ID = 12  # digits of the batch id that an attempt's name starts with


def _write(rows: DataFrame, batch_id: int, root: str) -> str:
    attempt = f"{batch_id:0{_ID}d}-{time.time_ns():020d}-{uuid.uuid4().hex}"
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{root}/data/attempt={attempt}")
    return attempt


def _periods(spark: SparkSession, root: str) -> list[str]:
    """The folders of commits, each named by the snapshot that it follows."""
    return ["start", *names(spark, f"{root}/_snapshots")]


def write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch of changed rows and commit it."""
    attempt = _write(batch, batch_id, root)
    mark(batch.sparkSession, f"{root}/_commits/{_periods(batch.sparkSession, root)[-1]}/{attempt}")


def _attempts(spark: SparkSession, root: str, before: int | None = None) -> tuple[int | None, list[str]]:
    """The id of the latest committed batch (below ``before``) and the attempts that a reader merges.

    A batch that was being written while a snapshot was taken is committed to the period before it,
    so the last two periods count.
    """
    periods = _periods(spark, root)
    snapshot = periods[-1] if len(periods) > 1 else None
    covered = int(snapshot[:_ID]) if snapshot else -1
    latest = {}
    for period in periods[-2:]:
        for name in names(spark, f"{root}/_commits/{period}"):
            if covered < int(name[:_ID]) and (before is None or int(name[:_ID]) < before):
                latest[int(name[:_ID])] = max(name, latest.get(int(name[:_ID]), ""))
    last = max(latest, default=covered)
    return (last if last >= 0 else None), [*([snapshot] if snapshot else []), *latest.values()]


def committed_rows(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """All rows a reader merges: the newest snapshot, if any, and the latest attempt
    of every committed batch after it (below ``before``)."""
    _, attempts = _attempts(spark, root, before)
    return spark.read.parquet(*[f"{root}/data/attempt={a}" for a in attempts]) if attempts else None


def changed_rows(batch: DataFrame, batch_id: int, root: str, key: list[str]) -> DataFrame:
    """The rows of a micro-batch that differ from the state before it.

    Left out are rows equal to the current row of their key and tombstones of keys that have none. A
    retried batch is compared with the state before its first attempt.
    """
    values = F.struct(*[c for c in batch.columns if c not in key])
    gone = F.col(TOMBSTONE) if TOMBSTONE in batch.columns else F.lit(False)
    rows = committed_rows(batch.sparkSession, root, batch_id)
    if rows is None:
        return batch.where(~gone)
    held = _live(_latest(rows, key)).select(*[F.col(k).alias(f"_held_{k}") for k in key], values.alias("_held"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in key]
    return batch.join(held, same_key, "left").where(
        ~values.eqNullSafe(F.col("_held")) & ~(gone & F.col("_held").isNull())).select(*batch.columns)


def read_current(spark: SparkSession, root: str, key: list[str], schema: str) -> DataFrame:
    """The current state: per key the row of the latest committed batch, without
    tombstones. ``schema`` (DDL) gives the columns when nothing is committed yet."""
    rows = committed_rows(spark, root)
    if rows is None:
        return spark.createDataFrame([], schema)
    return _live(_latest(rows, key)).select(*[c.split(" ")[0] for c in schema.split(", ")])


def _live(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col(TOMBSTONE)) if TOMBSTONE in rows.columns else rows


def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key the row of the highest batch id, tombstones kept."""
    payload = [c for c in rows.columns if c not in key and c != "batch_id"]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*payload), "batch_id").alias("_row")).select(*key, "_row.*")


def compact(spark: SparkSession, root: str, key: list[str]) -> int | None:
    """Snapshot the current state at the latest committed batch; returns its id.

    Safe while the writing query runs: the snapshot covers only batches committed
    before it, and batches committed later are still read on top of it.
    """
    last, attempts = _attempts(spark, root)
    if last is None or attempts == _periods(spark, root)[-1:]:  # nothing was committed since the newest snapshot
        return last
    rows = spark.read.parquet(*[f"{root}/data/attempt={a}" for a in attempts])
    mark(spark, f"{root}/_snapshots/{_write(_live(_latest(rows, key)), last, root)}")
    return last
